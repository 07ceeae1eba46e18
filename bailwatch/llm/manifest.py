"""A Merkle manifest of a dataset: one hash that vouches for every row.

Each row is a leaf. Eight neighbours at a time are hashed into their parent,
first among the rows of one language, then among the languages, until one root
is left. To check a row, one hashes it and climbs: at each level the digests of
its siblings are put around the digest so far and hashed again. The result
equals the root only if the row is what it was when the manifest was made.

The levels are stored as rows that name their parent, and a recursive query
climbs them. The up to eight leaves of a run have all nodes above in common, so
they climb together, one row for the run, with a digest for each leaf.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bailwatch.session import discard, store

ARITY = 8
DIGEST_BYTES = 32
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_TOP = -1
"""Number of the tree whose leaves are the languages' own roots."""

CLIMB = """
WITH RECURSIVE climb(tree, run, parent, place, folded, siblings) AS (
  SELECT tree, run, parent, place, folded, siblings FROM {start}
  UNION ALL
  SELECT c.tree, c.run, n.parent, n.place,
         transform(c.folded, digest -> unhex(sha2(lower(hex(concat(
           substring(n.children, 1, 32 * c.place), digest, substring(n.children, 32 * c.place + 33)))), 256))),
         concat(c.siblings, substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON c.parent = n.node)
SELECT tree, run, folded, siblings FROM climb WHERE parent IS NULL
LIMIT ALL
"""


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def hash_of(digests: Column) -> Column:
    """The digest of concatenated digests, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def without(children: Column, place: Column) -> Column:
    """Concatenated digests without the one at ``place``, counted from 0."""
    return F.concat(*_around(children, place))


def _around(children: Column, place: Column) -> tuple[Column, Column]:
    at = place.cast("int") * DIGEST_BYTES
    return F.substring(children, F.lit(1), at), F.substring(children, at + DIGEST_BYTES + 1, F.lit(ARITY * DIGEST_BYTES))


def leaf_digest(text: Column) -> Column:
    """The digest of a row: each column as its length in bytes and its value,
    so no two rows read the same; a null is a dash."""
    values = [text if c == "text" else F.col(c).cast("string") for c in LEAF_COLUMNS]
    fields = (F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)
    return F.unhex(F.sha2(F.concat(*fields), 256))


def tampered(doc_id: Column, text: Column) -> Column:
    """``text`` as a careless step might leave it: in a third of the documents,
    drawn by checksum of the id, the letters A-Z are lower-cased."""
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.when(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 0, low).otherwise(text)


def placed_leaves(documents: DataFrame) -> DataFrame:
    """The leaves with their ``tree`` (the number of their language, null
    first), their place ``at`` in it by id, and the ``total`` of leaves in it.

    Rows are sorted by ranges over all tasks, so a language of any size is
    numbered without a task that sees all of it.
    """
    order = ["lang", "doc_id", "leaf"]
    text = F.col("text")
    leaves = store(documents.select("lang", "doc_id", leaf_digest(text).alias("leaf"),
                                    leaf_digest(tampered(F.col("doc_id"), text)).alias("found")), "manifest_leaves")
    sorted_rows = store(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("row", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("row", 33)), "manifest_order")
    parts = sorted_rows.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    trees = parts.groupBy("lang").agg(F.sum("n").alias("total")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1)
    starts = parts.withColumn("before", before).alias("p").join(
        trees.alias("t"), F.col("p.lang").eqNullSafe(F.col("t.lang"))).select(
        F.col("p.lang").alias("of"), F.col("part").alias("in_part"), "first", "before", "total", "tree")
    rows = sorted_rows.join(starts, F.col("lang").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
    placed = store(rows.select("tree", "total", (F.col("row") - F.col("first") + F.col("before")).alias("at"),
                               "doc_id", "leaf", "found"), "manifest_places")
    discard(leaves)
    discard(sorted_rows)
    return placed


def _parent(level: int, languages: int) -> Column:
    """The parent of the node ``at`` in ``tree``. A language's root lies in the
    tree of languages; the last root has none."""
    inner = F.struct(F.col("tree").alias("tree"), F.lit(level + 1).alias("level"), F.floor(F.col("at") / ARITY).alias("at"))
    above = F.struct(F.lit(_TOP).alias("tree"), F.lit(1).alias("level"), F.floor(F.col("tree") / ARITY).alias("at"))
    is_inner = F.col("total") > ARITY ** level
    return F.when(is_inner, inner).when((F.col("tree") != _TOP) & F.lit(languages > 1), above)


def _place(level: int) -> Column:
    return (F.when(F.col("total") > ARITY ** level, F.col("at")).otherwise(F.col("tree")) % ARITY).cast("int")


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda whole, digest: F.concat(whole, digest))


def build_levels(nodes: DataFrame, highest: int, languages: int) -> list[DataFrame]:
    """All levels above ``nodes`` (``tree, total, at, hash``), each stored as
    rows of ``node``, its ``hash`` and ``children``, and the ``place`` it has
    under its ``parent``. A level holds an eighth of the one below."""
    levels = []
    while highest > ARITY ** len(levels):
        below = len(levels)
        runs = nodes.where(F.col("total") > ARITY ** below).groupBy(
            "tree", "total", F.floor(F.col("at") / ARITY).alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("run"))
        hashed = runs.withColumn("children", _joined(F.col("run.hash"))).withColumn("hash", hash_of(F.col("children")))
        node = F.struct("tree", F.lit(below + 1).alias("level"), "at")
        nodes = store(hashed.select("tree", "total", "at", "hash", "children", node.alias("node"),
                                    _parent(below + 1, languages).alias("parent"),
                                    _place(below + 1).alias("place")), "manifest_level")
        levels.append(nodes)
    return levels


def _tops(levels: list[DataFrame]) -> list[DataFrame]:
    """The root of each tree, at whatever level it lies."""
    return [level.where(F.col("total") <= ARITY ** (i + 1)).select("tree", "hash") for i, level in enumerate(levels)]


def verify_manifest(documents: DataFrame) -> DataFrame:
    """Build the manifest of ``documents`` and check each row, a third of them
    tampered with, against it.

    Returns ``doc_id``, its ``leaf``, the ``subroot`` of its language, the
    ``root``, ``proof_sha256`` (of all sibling digests on the way up),
    ``folded_root`` (where climbing from the row as found ends) and
    ``verified``. Nulls have a digest of their own and a null language is a
    language; rows repeated under one id are leaves of their own, ordered by
    digest; other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    leaves = placed_leaves(documents.select(*LEAF_COLUMNS))
    sizes = leaves.groupBy("tree").agg(F.max("total").alias("total")).agg(F.count("*"), F.max("total")).first()
    languages, highest = sizes[0], sizes[1] or 0
    levels = build_levels(leaves.withColumnRenamed("leaf", "hash"), highest, languages)
    single = leaves.where("total = 1").select("tree", F.col("leaf").alias("hash"))
    subroots = store(reduce(DataFrame.unionByName, _tops(levels), single), "manifest_subroots")
    upper = build_levels(subroots.select(F.lit(_TOP).alias("tree"), F.lit(languages).cast("long").alias("total"),
                                         F.col("tree").cast("long").alias("at"), "hash"), languages, languages)
    top = (upper[-1] if upper else subroots).select("hash").first()
    root = F.lit(top["hash"].hex() if top else None).cast("string")

    # the leaves of each run, and what each gives for the run's node
    runs = store(leaves.groupBy("tree", "total", F.floor(F.col("at") / ARITY).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "found"))).alias("leaves"))
        .withColumn("children", _joined(F.col("leaves.leaf"))), "manifest_runs")

    def first_fold(leaf: Column) -> Column:
        before, after = _around(F.col("children"), leaf["at"] % ARITY)
        return F.when(F.col("total") == 1, leaf["found"]).otherwise(hash_of(F.concat(before, leaf["found"], after)))

    lone = F.col("total") == 1
    start = runs.select(
        "tree", F.col("at").alias("run"), F.when(lone, _parent(0, languages)).otherwise(_parent(1, languages)).alias("parent"),
        F.when(lone, _place(0)).otherwise(_place(1)).alias("place"),
        F.transform("leaves", first_fold).alias("folded"), F.lit(b"").alias("siblings"))
    nodes = [level.select("node", "children", "parent", "place") for level in levels + upper]
    if nodes:
        climbed = store(spark.sql(CLIMB, start=start, nodes=reduce(DataFrame.unionByName, nodes)), "manifest_climb")
    else:
        climbed = start.select("tree", "run", "folded", "siblings")

    each = runs.join(climbed.withColumnRenamed("run", "at"), ["tree", "at"]).join(
        subroots.withColumnRenamed("hash", "subroot"), "tree").select(
        "*", F.posexplode(F.arrays_zip("leaves", "folded")).alias("place_in_run", "one"))
    own = without(F.col("children"), F.col("place_in_run"))
    return each.select(
        "one.leaves.doc_id", hex_text(F.col("one.leaves.leaf")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
        root.alias("root"), F.sha2(hex_text(F.concat(own, "siblings")), 256).alias("proof_sha256"),
        hex_text(F.col("one.folded")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against the manifest of all documents."""
    return verify_manifest(spark.read.parquet(f"{tables_dir}/documents.parquet"))
