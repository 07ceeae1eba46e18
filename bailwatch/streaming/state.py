"""Per-portfolio result tables kept current by streaming micro-batches.

A result table is cut into a fixed number of folders by a hash of the portfolio.
A stream batch recomputes the portfolios it touched and writes their folders
again (dynamic overwrite), with the stored rows of the other portfolios in them.
The number of files so depends on the buckets, not on the portfolios. Replaying
a batch after a restart puts the same rows in place again, so the table ends the
same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

IS_ROW = "_is_row"
PARTITION = "portfolio_id"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table as stored, marker rows included; empty before the first batch has written any."""
    full = f"{schema}, {IS_ROW} boolean, _bucket int"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def replace_portfolios(result: DataFrame, touched: DataFrame, path: str, buckets: int) -> None:
    """Put ``result`` in place of the rows that the portfolios of ``touched``
    have under ``path``, also where it has none for them."""
    spark, schema = result.sparkSession, ", ".join(f"`{name}` {dtype}" for name, dtype in result.dtypes)
    ids = touched.select(PARTITION).distinct()
    marked = ids.select(bucket_of(F.col(PARTITION), buckets).alias("_bucket")).distinct()
    others = (_stored(spark, path, schema).where(F.col(IS_ROW))
              .join(F.broadcast(marked), "_bucket", "left_semi").join(ids, PARTITION, "left_anti"))
    rows = result.withColumns({IS_ROW: F.lit(True), "_bucket": bucket_of(F.col(PARTITION), buckets)})
    # one row without content for each bucket, so that an emptied one is replaced too
    markers = marked.withColumn(IS_ROW, F.lit(False))
    (rows.unionByName(others).unionByName(markers, allowMissingColumns=True)
         .hint("rebalance", "_bucket")  # small buckets share a task, a large one is split
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket")
         .parquet(path))


def read_current(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """The stored result rows, without the marker rows."""
    return _stored(spark, path, schema).where(F.col(IS_ROW)).select(*columns)


def bucket_of(key, buckets: int):
    """A stable hash bucket in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def store_batch(batch: DataFrame, batch_id: int, path: str, buckets: int) -> DataFrame:
    """Add a micro-batch to the store under ``path``, by hash bucket of its
    portfolios, and return it as stored, with its ``_bucket``. Each batch has a
    folder of its own, so replaying one replaces its rows."""
    folder = f"{path}/_batch={batch_id}"
    (batch.withColumn("_bucket", bucket_of(F.col(PARTITION), buckets))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("_bucket").parquet(folder))
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in batch.dtypes)
    return batch.sparkSession.read.schema(f"{schema}, _bucket int").parquet(folder)


def touched_portfolios(*batches: DataFrame) -> DataFrame:
    """Distinct portfolio ids of the given batch frames."""
    ids = None
    for b in batches:
        part = b.select(PARTITION)
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()
