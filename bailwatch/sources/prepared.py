"""Tables laid out for what is read from them every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DUE_SCHEMA = ("portfolio_id string, mandate_id string, lease_type string, tenant string, address string, end_date date, "
              "as_of date")


def write_due_index(due_leases: DataFrame, path: str) -> None:
    """Store due leases (``due_calendar`` rows) in one folder per day."""
    due_leases.hint("rebalance", "as_of").write.mode("overwrite").partitionBy("as_of").parquet(path)


def read_due_index(spark: SparkSession, path: str, as_of: Column) -> DataFrame:
    """The leases due on ``as_of``; only that day's folder is read."""
    return spark.read.schema(DUE_SCHEMA).parquet(path).where(F.col("as_of") == as_of).drop("as_of")


def store_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """``df`` as a new table of the catalog, dealt into ``buckets`` by ``keys``
    and sorted by them. Tables dealt alike are joined on these keys without
    moving a row."""
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)
