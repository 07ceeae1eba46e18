"""Nearest vectors through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector goes to one leaf. A
query walks the tree best bin first: a priority queue holds the branches by
their distance, and the nearest one is opened next, until enough leaves are
visited. How many are enough is calibrated on the sample, by widening the
visits until the wanted recall against brute force is reached. Vectors and
queries then meet leaf by leaf; a large leaf is cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bailwatch.session import ship_package, store

SAMPLE_VECTORS = 20_000
"""The tree is fitted on about as many vectors."""
BRANCHES = 8
LEAF_VECTORS = 48
CALIBRATION_QUERIES = 300
WANTED_RECALL = 0.995
BLOCK_VECTORS = 4096
NEIGHBOURS = 5


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@dataclass
class KMeansTree:
    """``centres[n]`` are the centres of node n's branches and ``branches[n]``
    what they lead to: a node, or leaf l as -1 - l."""

    centres: list[np.ndarray] = field(default_factory=list)
    branches: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1

    @classmethod
    def fit(cls, vectors: np.ndarray, seed: int = 7) -> KMeansTree:
        """Fit on unit vectors and calibrate the number of leaf visits."""
        tree, random = cls(), np.random.default_rng(seed)
        tree._grow(vectors, random)
        tree._calibrate(vectors, random)
        return tree

    def _grow(self, vectors: np.ndarray, random: np.random.Generator) -> int:
        different = np.unique(vectors, axis=0) if len(vectors) > LEAF_VECTORS else vectors[:0]
        if len(different) <= BRANCHES:
            self.leaves += 1
            return -self.leaves
        centres = different[random.choice(len(different), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == b].sum(axis=0) for b in range(BRANCHES)])
            norms = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
            centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
        nearest = (vectors @ centres.T).argmax(axis=1)
        node = len(self.centres)
        self.centres.append(centres)
        self.branches.append([])
        if np.bincount(nearest, minlength=BRANCHES).max() == len(vectors):
            self.leaves += 1  # the centres do not tell these vectors apart
            self.branches[node] = [-self.leaves] * BRANCHES
        else:
            self.branches[node] = [self._grow(vectors[nearest == b], random) for b in range(BRANCHES)]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        at = np.zeros(len(vectors), np.int64) if self.centres else np.full(len(vectors), -1)
        while len(inner := np.unique(at[at >= 0])):
            for node in inner:
                here = np.flatnonzero(at == node)
                best = (vectors[here] @ self.centres[node].T).argmax(axis=1)
                at[here] = np.array(self.branches[node])[best]
        return -1 - at

    def leaves_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order of a unit vector."""
        queue, seen = [(-1.0, 0 if self.centres else -1)], set()
        while queue:
            _, at = heappop(queue)
            if at >= 0:
                for nearness, branch in zip(self.centres[at] @ query, self.branches[at]):
                    heappush(queue, (-float(nearness), branch))
            elif at not in seen:
                seen.add(at)
                yield -1 - at

    def _calibrate(self, vectors: np.ndarray, random: np.random.Generator) -> None:
        queries = random.choice(len(vectors), min(CALIBRATION_QUERIES, len(vectors)), replace=False)
        leaf = self.leaf_of(vectors)
        needed = []
        for q in queries:
            nearness = vectors @ vectors[q]
            nearness[q] = -2
            order = {x: i for i, x in enumerate(self.leaves_by_distance(vectors[q]), 1)}
            needed += [order[x] for x in leaf[np.argsort(-nearness)[:NEIGHBOURS]]]
        self.visits = int(np.quantile(needed, WANTED_RECALL, method="higher"))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the vectors that have a direction: not null, all
    components finite, not all zero."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("vector"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors by cosine of every row of ``vec_id,
    embedding`` for which ``is_query`` holds.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``, ties to the smaller
    vec_id. A query is no candidate of its own; if there are fewer than ``k``
    candidates, all are returned. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those of another length than
    most. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    result = "query_id long, rank int, vec_id long, score double"
    good = usable(vectors)
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], result)
    good = good.where(F.size("vector") == length["n"])
    share = min(1.0, SAMPLE_VECTORS / length["count"])
    sample = good.where(F.pmod(F.xxhash64(F.lit("tree"), "vec_id"), F.lit(1 << 30)) <= share * (1 << 30))
    tree = KMeansTree.fit(unit_rows(_matrix(sample.orderBy("vec_id").select("vector").toArrow()["vector"])))

    @F.arrow_udf("int")
    def leaf(rows: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(unit_rows(_matrix(rows))), pa.int32())

    placed = store(good.select("vec_id", "vector", leaf("vector").alias("leaf"), is_query.alias("is_query")), "vector_leaves")
    # one number for each leaf; their count is bounded by the sample
    filled = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}

    @F.arrow_udf("array<int>")
    def visited(rows: pa.Array) -> pa.Array:
        out = []
        for query in unit_rows(_matrix(rows)):
            chosen, reached = [], 0
            for at, x in enumerate(tree.leaves_by_distance(query)):
                if at >= tree.visits and reached > k:
                    break
                chosen.append(x)
                reached += filled.get(x, 0)
            out.append(chosen)
        return pa.array(out, pa.list_(pa.int32()))

    blocks = spark.createDataFrame([(x, -(-n // BLOCK_VECTORS)) for x, n in filled.items()], "leaf int, blocks long")
    rows = placed.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    queries = (placed.where("is_query").select("vec_id", "vector", F.explode(visited("vector")).alias("leaf"))
               .join(F.broadcast(blocks), "leaf").select("vec_id", "vector", "leaf", "blocks")
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, wanted = found["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(wanted):
            given, query = _matrix(found["vector"]), _matrix(asked["query"])
            norms, units = np.sqrt((given * given).sum(axis=1)), unit_rows(given)
            for q, row, near in zip(wanted, query, unit_rows(query) @ units.T):
                near[ids == q] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -2.0
                close = np.flatnonzero(near >= max(least - 1e-9, -2.0))
                # summed row by row, so equal vectors get equal scores
                score = (given[close] * row).sum(axis=1) / (norms[close] * np.sqrt((row * row).sum()))
                best = np.lexsort((ids[close], -score))[:k]
                out.append((np.full(len(best), q), ids[close][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = rows.select("leaf", "block", "vec_id", "vector").groupBy("leaf", "block").cogroup(
        queries.toDF("query_id", "query", "at_leaf", "blocks", "at_block").groupBy("at_leaf", "at_block")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
