"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words from its weight. A budget above the
source's own size is met with complete passes over the source first; only
the rest is sampled. The sample is weighted and without replacement
(Efraimidis and Spirakis): a document with quality weight w draws the key
-ln(u) / w, and documents are taken in key order until their summed sizes
reach the budget.

No source is ever sorted as a whole. Sizes are summed per source and range of
keys; the prefix sum over these ranges finds the one range in which the budget
ends, and only its documents are ordered. The result per source is a cut (a
key and a document), which then decides every row on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from bailwatch.llm.textbytes import count_letters, count_words
from bailwatch.session import ship_package, store

CYCLE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_PASSES = 3
KEY_RANGES = 4096
SEED = 17


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text; null counts as empty."""
    return pa.array(count_words(texts), pa.int64())


@F.arrow_udf(DoubleType())
def letter_share(texts: pa.Array) -> pa.Array:
    """A quality weight from 0.5 to 1, growing with the share of letters
    (any byte outside ASCII counts as one) among the bytes of the text."""
    letters, size = count_letters(texts)
    return pa.array(0.5 + 0.5 * letters / np.maximum(size, 1), pa.float64())


def sampling_key(doc_id: Column, weight: Column, seed: int = SEED) -> Column:
    """-ln(u) / weight with u in (0, 1) drawn from the document id, so a rerun
    draws the same; null or non-positive weights count as the smallest."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(draw) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-6))


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES,
                   cycle: tuple[float, ...] = CYCLE_WEIGHTS) -> DataFrame:
    """``(source, source_size)`` with each source's ``target`` words.

    Sources in code-point order, null last, weigh ``cycle`` repeated and share
    the summed size of all. No target exceeds ``max_passes`` times its
    source; what is above is shared again by weight. That fixed point gives
    every source min(cap, level * weight): with sources ordered by cap /
    weight, the level follows from the summed caps before and weights after.
    The input has one row per source, so its windows stay small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    table = (sizes.withColumn("weight", F.element_at(weights, (F.pmod(place, F.lit(len(cycle))) + 1).cast("int")))
             .withColumn("cap", F.col("source_size") * F.lit(float(max_passes))))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    whole = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - before) / after
    table = table.withColumn("level", level)
    # levels fall after the first source that its share does not fill, which sets the level
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return table.withColumn("level", F.max(fits).over(whole)).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def source_cuts(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source its complete ``passes`` and the cut of the sampled rest.

    ``docs`` has ``source, doc_id, size, key``. Documents up to ``(cut_key,
    cut_id)`` in key order fit the budget and are taken once more; ``gap`` is
    what they leave of it.
    """
    span = (F.col("key") / (F.col("key") + 1) * KEY_RANGES).cast("int")
    ranges = docs.groupBy("source", span.alias("span")).agg(F.sum("size").alias("span_size"))
    run = Window.partitionBy("source").orderBy("span")
    ranges = ranges.withColumn("before", F.sum("span_size").over(run) - F.col("span_size"))
    budget = targets.where("source_size > 0").withColumn(
        "passes", F.floor(F.col("target") / F.col("source_size") + 1e-12)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
    last = (ranges.join(budget, ranges["source"].eqNullSafe(budget["source"]))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("span_size")))
            .select(budget["source"].alias("of"), F.col("span").alias("in_span"), "before", "passes", "rest"))
    # one range of each source is ordered document by document
    near = docs.withColumn("span", span).join(
        last, F.col("source").eqNullSafe(F.col("of")) & (F.col("span") == F.col("in_span")))
    near = near.groupBy("source", "rest", "before", "key", "doc_id").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id"))
    cut = (near.withColumn("upto", upto).where("upto <= rest")
           .groupBy("source").agg(F.max(F.struct("key", "doc_id", "upto")).alias("cut")))
    # without such a document the cut lies at the start of the range
    start = F.col("in_span") / F.lit(float(KEY_RANGES))
    return (last.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("of", "passes", F.coalesce("cut.key", start / (1 - start)).alias("cut_key"),
                    F.col("cut.doc_id").alias("cut_id"),
                    (F.col("rest") - F.coalesce("cut.upto", "before")).alias("gap")))


def _in_cut() -> Column:
    upto = (F.col("key") < F.col("cut_key")) | (
        (F.col("key") == F.col("cut_key")) & (F.col("doc_id") <= F.col("cut_id")))
    return F.coalesce(upto, F.lit(False))


def mixing_plan(docs: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Targets and cuts of every source of ``docs`` (``source, doc_id, size,
    key``), one stored row per source. Of the documents behind the cut, the
    one whose size comes nearest to the gap closes it, if that helps."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, max_passes), "mixing_targets")
    cuts = store(source_cuts(docs, targets), "mixing_cuts")
    behind = docs.where("size > 0").join(cuts, F.col("source").eqNullSafe(F.col("of"))).where(~_in_cut())
    closing = (behind.withColumn("miss", F.abs(F.col("size") - F.col("gap"))).where("miss < gap")
               .groupBy("source").agg(F.min(F.struct("miss", "key", "doc_id")).alias("closing"))
               .select(F.col("source").alias("closed"), F.col("closing.doc_id").alias("closing_id"),
                       F.col("closing.key").alias("closing_key")))
    return store(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                 .join(closing, F.col("source").eqNullSafe(F.col("closed")), "left")
                 .drop("of", "closed", "gap"), "mixing_plan")


def copies_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the plan's columns of their source and ``copies``.

    The plan has one row per source. Spark sends it to every task when its
    stored size is small and else splits the rows of a large source.
    """
    plan = plan.withColumnRenamed("source", "plan_source")
    closing = (F.col("key") == F.col("closing_key")) & F.col("doc_id").eqNullSafe(F.col("closing_id"))
    sampled = _in_cut() | F.coalesce(closing, F.lit(False))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .withColumn("copies", (F.coalesce("passes", F.lit(0)) + F.when(F.col("passes").isNull(), 0)
                                   .otherwise(sampled.cast("int"))).cast("int")))


def _sized(documents: DataFrame) -> DataFrame:
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "source", word_count("text").alias("size"),
                            letter_share("text").alias("weight")).select(
        "doc_id", "source", "size", sampling_key(F.col("doc_id"), F.col("weight")).alias("key"))


def mix_report(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document of ``doc_id, source, text``.

    Returns ``doc_id, size, source_size, target, taken``. Null and empty texts
    have size 0 and nothing is taken of them; a null source is a source of its
    own. Rows repeated under one id are taken or left together; other columns
    are ignored; an empty table gives an empty result.
    """
    docs = store(_sized(documents), "mixing_sizes")
    return copies_taken(docs, mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, all columns kept, each as
    many times as the mix takes it (documents without words never). Rows
    repeated under one id are taken alike; an empty table stays empty."""
    docs = store(_sized(documents), "mixing_sizes")
    plan = mixing_plan(docs)
    ids = documents.select("doc_id", "source", letter_share("text").alias("weight"),
                           word_count("text").alias("size"), F.struct("*").alias("row"))
    keyed = ids.withColumn("key", sampling_key(F.col("doc_id"), F.col("weight")))
    mixed = copies_taken(keyed, plan).where("copies > 0 and size > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents to the source weights takes of each."""
    return mix_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
