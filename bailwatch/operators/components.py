"""Connected components by alternating stars.

Edges are rewired until every node points at the smallest node of its
component. One step links each node's larger neighbours to its smallest
neighbour, the other links its smaller neighbours to it; both keep the
components and together shorten paths by a constant factor, so the number of
rounds grows with the logarithm of the longest chain. Each round is stored in
the shared work folder and the one before is removed, so lineage stays one
round long and a lost executor costs at most one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bailwatch.operators.joins import spread_join
from bailwatch.session import discard, store

_log = logging.getLogger(__name__)


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one, itself included.

    Edges hold the larger node first. The smallest node of a large component
    has most of its edges, so they are spread."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "b")
    return spread_join(edges, least, "b", ["a"], "left").select("a", F.coalesce("m", "b").alias("b")).distinct()


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    moved = edges.join(least, F.col("a") == F.col("n")).where("b != m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(a, b)`` for every node ``a`` of ``edges`` (long columns ``a, b``) that
    is not the smallest of its component, with that smallest node ``b``."""
    larger_first = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = store(larger_first.distinct(), "components")
    mark, rounds = _fingerprint(current), 0
    while mark[0]:
        following = store(_smaller_neighbours(_towards_smallest(current)), "components")
        discard(current)
        current, before, mark = following, mark, _fingerprint(following)
        rounds += 1
        if mark == before:
            break
    _log.info("connected components settled after %d rounds", rounds)
    return current


def connected_components(nodes: DataFrame, members: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """``(node, label)`` for every distinct node of ``nodes``: two nodes get
    the same long ``label`` exactly when a chain of shared keys links them.

    ``nodes`` has the nodes in column ``node`` (any type); ``members`` has
    ``(node, key)`` rows. A node without keys is its own component.
    """
    ids = store(nodes.select(F.col(node).alias("_node")).distinct()
                .withColumn("_n", F.monotonically_increasing_id()), "component_nodes")
    links = store(members.select(F.col(node).alias("_node"), F.col(key).alias("_k")).distinct()
                  .join(ids, "_node").select("_n", "_k"), "component_links")
    # the members of a key are linked through the smallest of them
    hubs = links.groupBy("_k").agg(F.min("_n").alias("b"))
    found = smallest_reachable(spread_join(links, hubs, "_k", ["_n"]).select(F.col("_n").alias("a"), "b"))
    discard(links)
    return (ids.join(found, F.col("_n") == F.col("a"), "left")
            .select(F.col("_node").alias(node), F.coalesce("b", "_n").alias("label")))
