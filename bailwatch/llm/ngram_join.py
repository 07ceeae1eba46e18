"""Near duplicates by an exact Jaccard join on word shingles.

Three steps find every link without comparing all documents:

1. Texts with the same shingle set fold into one set.
2. Sets that can link share a signature. Cut by hash into more parts than two
   linked sets can have different elements, both have an equal part; a part's
   signature is the hash of its elements. Sets with an equal signature form a
   candidate group around the smallest of them.
3. Each group's texts meet once, and a prefix tree of their ordered shingles
   links them (``prefix_tree``). Groups too large for one task are cut into
   blocks, and every pair of blocks meets. Where links are counted, a pair
   that meets in several groups counts in the first of them only.

Links join into components. Sets are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.llm.prefix_tree import count_links, link_sets
from bailwatch.llm.textbytes import mix, shingles
from bailwatch.operators.components import smallest_reachable
from bailwatch.session import release_shuffles, ship_package, store

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
CLASS_RATIO = 1.4
SCHEMES = 8
RARE_SCHEMES = 2
COMMON_TEXTS = 500
"""A shingle in more different texts than this is common. Estimated from one
text in 50; what is called common changes the candidates, never the links."""
SAMPLED_ONE_IN = 50
MOST_COMMON = 1 << 20
LIST_SIGNATURES = 1 << 19
SPREAD_TEXTS = 2000
BLOCK_SHINGLES = 1 << 20
BLOCK_SETS = 4000


def set_name(elements: np.ndarray) -> np.uint64:
    """A hash of a set of 64-bit hashes, whatever their order."""
    return mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], np.uint64))[0]


@lru_cache(maxsize=None)
def _size_class(n: int) -> tuple[int, int]:
    """First and last size of the class that holds ``n``; classes grow by a ratio."""
    low = 1
    while (following := max(low + 1, int(low * CLASS_RATIO))) <= n:
        low = following
    return low, following - 1


@lru_cache(maxsize=None)
def _classes(n: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """For each size class a set of ``n`` elements can have a partner in that
    is no smaller: its first size, how many elements two linked sets of the
    class can have different, and the number of parts."""
    out, size = [], n
    while size <= n * 100 // percent:
        low, high = _size_class(size)
        most = 2 * high * (100 - percent) // (100 + percent)
        out.append((low, most, most + 1 + most // 5))
        size = high + 1
    return tuple(out)


def common_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """The sorted hashes of shingles that many different texts have."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingles(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays([_longs(s)], ["shingle"])

    some = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED_ONE_IN)) == 0).distinct()
    found = (some.mapInArrow(spread, "shingle long").groupBy("shingle").count()
             .where(F.col("count") > COMMON_TEXTS // SAMPLED_ONE_IN).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON))
    return np.sort(found.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def signatures(elements: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a set of sorted 64-bit hashes. Two different sets with
    100 * intersection >= percent * union have one in common.

    The first cuts leave out elements that are ``common``, since a part made of
    them alone is equal in texts that have little else in common. Sets differ no
    more without them. A set with too few others is cut with all its elements.

    Parts with few elements tell little and are left out as long as an equal
    part with more is certain to remain; otherwise the set is cut once more by
    another hash, and only the last cut keeps all parts.
    """
    found = []
    few = 1 if percent >= 85 else 0
    cuts = [elements] * SCHEMES
    if common is not None and len(common):
        at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        cuts = [elements[common[at] != elements]] * RARE_SCHEMES + cuts
    for low, most, parts in _classes(len(elements), percent):
        if not most:
            continue  # only equal sets link
        for scheme, cut in enumerate(cuts):
            if scheme:
                cut = np.sort(mix(cut + np.uint64(scheme)))
            width = 2**64 // parts + 1
            edges = np.searchsorted(cut, np.arange(parts, dtype=np.uint64) * np.uint64(width))
            sums = np.zeros(len(cut) + 1, np.uint64)
            np.cumsum(mix(cut + np.uint64(1)), out=sums[1:])
            ends = np.append(edges[1:], len(cut))
            sizes = ends - edges
            salt = (np.uint64(low) << np.uint64(32)) + np.uint64(scheme << 24) + np.arange(parts, dtype=np.uint64)
            names = mix(sums[ends] - sums[edges] + mix(salt))
            clear = int((sizes <= few).sum()) < parts - most
            found.append(names if scheme == len(cuts) - 1 and not clear else names[sizes > few])
            if clear:
                break
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, name`` of every document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_name(s)) for s in shingles(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                 _longs(np.array([name for _, name in found], np.uint64))], ["doc_id", "n_shingles", "name"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, name long")


def candidate_groups(documents: DataFrame, words: int, percent: int, lists: int) -> DataFrame:
    """``(hub, name)``: the sets that share a signature with set ``hub``, which
    is the smallest name there. Signatures travel as lists, ``lists`` of them,
    since single rows would weigh several times as much."""
    common = common_shingles(documents, words)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SPREAD_TEXTS) for b in batches for i in range(0, len(b), SPREAD_TEXTS)):
            marks, names = [], []
            for s in shingles(batch.column("text"), words):
                own = signatures(s, percent, common)
                marks.append(own)
                names.append(np.full(len(own), set_name(s)))
            marks, names = np.concatenate(marks or [np.zeros(0, np.uint64)]), np.concatenate(names or [np.zeros(0, np.uint64)])
            order = np.lexsort((names, marks))
            marks, names = marks[order], names[order]
            new = np.ones(len(marks), bool)  # a copied text says nothing new
            new[1:] = (marks[1:] != marks[:-1]) | (names[1:] != names[:-1])
            marks, names = marks[new], names[new]
            at = (marks // np.uint64(2**64 // lists + 1)).astype(np.int64)
            used, starts = np.unique(at, return_index=True)
            offsets = pa.array(np.append(starts, len(at)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.ListArray.from_arrays(offsets, _longs(marks)),
                 pa.ListArray.from_arrays(offsets, _longs(names))], ["list", "marks", "names"])

    def gather(table: pa.Table) -> pa.Table:
        marks, names = (np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[x].chunks])
                        for x in ("marks", "names"))
        order = np.lexsort((names, marks))
        marks, names = marks[order], names[order]
        starts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
        hubs = np.repeat(names[starts], np.diff(np.append(starts, len(marks))))
        pairs = np.unique(np.stack([hubs, names])[:, hubs != names], axis=1)
        return pa.table({"hub": pa.array(pairs[0]), "name": pa.array(pairs[1])})

    texts = documents.select("text").where("text is not null")
    return (texts.mapInArrow(spread, "list long, marks array<long>, names array<long>")
            .groupBy("list").applyInArrow(gather, "hub long, name long").distinct())


def verified_links(documents: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int,
                   counted: bool = False) -> DataFrame:
    """``(a, b)`` links between set names, enough to join every component.

    If ``counted``, a third column ``links`` adds up, over all rows of ``a``, to
    the documents with other sets that link with it; ``b`` may then be ``a``.
    """
    members = groups.union(groups.select("hub", F.col("hub").alias("name")).distinct())
    # one document stands for all with the same set
    chosen = sets.groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                       F.count("*").alias("copies"))
    if counted:
        chosen = chosen.join(members.groupBy("name").agg(F.collect_list("hub").alias("hubs")), "name")
    members = members.join(chosen, "name")
    blocks = members.groupBy("hub").agg(F.sum("n_shingles").alias("all"), F.count("*").alias("sets")).select(
        "hub", F.greatest(F.ceil(F.col("all") / BLOCK_SHINGLES), F.ceil(F.col("sets") / BLOCK_SETS)).alias("blocks"))
    block = F.pmod(F.xxhash64("name"), F.col("blocks"))
    cells = (members.join(blocks, "hub").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"row": F.least("block", "other"), "column": F.greatest("block", "other")}))
    carried = ["hub", "row", "column", "name"]
    if counted:
        # two sets meet before in a smaller hub of both, and those of one block in the cell of that block alone
        before = F.filter("hubs", lambda hub: hub < F.col("hub"))
        alone = F.when(F.col("row") == F.col("column"), F.array().cast("array<long>")).otherwise(F.array("block"))
        cells, carried = cells.withColumn("met", F.concat(before, alone)), [*carried, "copies", "met"]
    cells = cells.select(*carried, F.col("doc_id").alias("member"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    met = cells.join(texts, F.col("member") == F.col("doc_id")).select(*carried, "text")

    def link(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        found = link_sets(list(shingles(table["text"], words)), percent)
        other = found != np.arange(len(found))
        return pa.table({"a": pa.array(names[other]), "b": pa.array(names[found[other]])})

    def count(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        found, links = count_links(list(shingles(table["text"], words)), percent, table["copies"].to_numpy(),
                                   table["met"].to_pylist())
        some = links > 0
        return pa.table({"a": pa.array(names[some]), "b": pa.array(names[found[some]]), "links": pa.array(links[some])})

    cell = met.groupBy("hub", "row", "column")
    if counted:
        return cell.applyInArrow(count, "a long, b long, links long")
    return cell.applyInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                    counted: bool = False) -> DataFrame:
    """Components of the documents of ``doc_id, text`` under near duplication.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    sets of ``words``-word shingles, A-Z lower-cased. A shorter text has its
    whole word sequence as its one shingle; a null text or one without words
    has none and links with nothing. Returns ``doc_id, n_shingles,
    component_id`` (the smallest doc_id reachable by links, itself included) and, if ``counted``, ``n_links``, the
    number of other documents it links with. Components alone take less work.
    Ids are expected to be unique; other columns are ignored; an empty table
    gives an empty result.
    """
    ship_package(documents.sparkSession)
    sets = store(shingle_sets(documents, words), "shingle_sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    lists = max(16, total // LIST_SIGNATURES)
    groups = store(candidate_groups(documents, words, percent, lists), "candidates")
    release_shuffles(documents.sparkSession)  # the signatures, before texts move
    filled = sets.where("n_shingles > 0")
    links = verified_links(documents, filled, groups, words, percent, counted)
    if counted:
        links = store(links, "links")
    linked = smallest_reachable(links)
    release_shuffles(documents.sparkSession)
    first = filled.groupBy("name").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    component = F.coalesce("b", "name")
    named = first.join(linked, F.col("name") == F.col("a"), "left").select(
        "name", component.alias("component"), "first_id", "copies")
    extra = []
    if counted:
        others = links.groupBy(F.col("a").alias("name")).agg(F.sum("links").alias("links"))
        named = named.join(others, "name", "left").withColumn(
            "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        extra = ["n_links"]
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("members"))
    # documents alone in their component need no lookup; the key is renamed by a
    # hash so that the rows of one large component can be split
    joined = named.join(ids.where("members > 1"), "component").select(
        F.xxhash64("name").alias("key"), F.col("name").alias("of"), "component_id", *extra)
    return (sets.withColumn("key", F.xxhash64("name"))
            .join(joined.withColumnRenamed("key", "of_key"),
                  (F.col("key") == F.col("of_key")) & (F.col("name") == F.col("of")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in extra)))


def keep_first_of_each(documents: DataFrame) -> DataFrame:
    """The documents left when one of each component of near duplicates stays,
    the one with the smallest id; all columns are kept. Ids may be null or
    repeated; only rows equal in both id and text stay or go together."""
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates(documents.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = documents.select(row.alias("row"), "doc_id")
    members = store(found.join(ids, "row"), "near_copies")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select(F.col("first.row").alias("row"))
    dropped = members.join(first, "row", "left_anti").select(F.col("row").alias("dropped"))
    rows = documents.select(F.struct("*").alias("row"), row.alias("key"))
    return rows.join(dropped, F.col("key") == F.col("dropped"), "left_anti").select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of documents that share nine tenths of their 3-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90, counted=True)
