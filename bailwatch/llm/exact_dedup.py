"""Exact deduplication by content-defined chunk recipes.

Each text is cut into chunks at boundaries its own content sets, so copies of
a text give the same chunks. Each distinct chunk gets a short identifier, and
a text becomes its recipe: the ordered list of its chunk identifiers. Texts
are equal when their recipes are, so grouping moves recipes, a few bytes per
kilobyte of text, and never whole documents. Only the chunks travel once, and
only one copy from each task, to verify that no identifier stands for two
different contents; if one does, the next stronger identifier is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.session import release_shuffles, store

# A chunk ends after the first end of a sentence or line from 512 characters
# on, and at 4,096 characters where there is none.
CHUNK = r"(?s).{512,4096}?(?<=[.!?\n])(?=\s|$)|.{1,4096}"

# Identifiers of a chunk, from short to certain.
IDENTIFIERS: tuple[Callable[[Column], Column], ...] = (
    lambda chunk: F.xxhash64(chunk),
    lambda chunk: F.sha2(chunk, 256),
    lambda chunk: chunk,
)


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text again. A null
    or empty text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK), F.lit(0))


def identifier_is_exact(documents: DataFrame, identify: Callable[[Column], Column]) -> bool:
    """Whether no two different chunks of ``documents`` share an identifier."""
    each = documents.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    shared = (each.groupBy(identify(F.col("chunk")).alias("id"))
              .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
              .where("low != high"))
    exact = shared.isEmpty()
    release_shuffles(documents.sparkSession)  # all chunks moved
    return exact


def duplicate_groups(documents: DataFrame,
                     identifiers: Sequence[Callable[[Column], Column]] = IDENTIFIERS) -> DataFrame:
    """Group the rows of ``documents`` (``doc_id, text``) by equal text.

    Returns one row per row: ``doc_id``, ``keep_id`` (the largest doc_id of
    the group, whose row stays), ``group_size`` (rows), ``kept`` and
    ``text_sha256``. Texts are compared as they are; a null text counts as
    empty, and empty texts are equal. Rows repeated under one id are kept or
    dropped together. A null id is never kept beside others. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    identify = next(i for i in identifiers if identifier_is_exact(rows, i))
    recipes = store(rows.select("doc_id", F.transform(chunks(F.col("text")), identify).alias("recipe"),
                                F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # joined on a key of its own, so the rows of one large group can be split
    key = F.xxhash64("recipe")
    copied = groups.where("group_size > 1").select(
        key.alias("group_key"), F.col("recipe").alias("group_recipe"), "keep_id", "group_size")
    joined = recipes.withColumn("key", key).join(
        copied, (F.col("key") == F.col("group_key")) & (F.col("recipe") == F.col("group_recipe")), "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns: that with
    the largest id, or one of them. Ids may be null or repeated; no other row
    depends on them. An empty table stays empty."""
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text")
    groups = duplicate_groups(rows.select("doc_id", "text"))
    ids = store(groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
                .where("n_kept < n or n > 1"), "copied_ids")
    all_go = F.col("doc_id").isNotNull() & (F.col("n_kept") == 0)
    gone = ids.where(all_go).select(F.col("doc_id").alias("gone_id"))
    kept = rows.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti").select("doc_id", "row")
    several = ids.where(~all_go).select(F.col("doc_id").alias("several_id"))
    if not several.isEmpty():
        # ids of more than one row, or null: here the text decides with the id
        of_several = F.col("doc_id").eqNullSafe(F.col("several_id"))
        stay = groups.where("kept").join(several, of_several, "left_semi").select(
            F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_sha"))
        judged = (rows.join(several, of_several, "left_semi")
                  .select("doc_id", "row", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
                  .join(stay, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("sha") == F.col("stay_sha")), "left_semi")
                  .dropDuplicates(["doc_id", "sha"]))
        kept = kept.join(several, of_several, "left_anti").unionByName(judged.drop("sha"))
    return kept.select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which row stays."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
