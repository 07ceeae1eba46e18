"""Sheet tables filled from workbooks, portfolio by portfolio.

A table is cut into folders by a hash of the portfolio, so a load rewrites only
the folders of the portfolios it covers. Spark swaps these in when the write
commits; a load that fails leaves the table as it was and can be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
_BUCKET = "bucket"


def bucket_of(portfolio: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(portfolio), F.lit(buckets)).cast("int")


def replace_portfolios(rows: DataFrame, covered: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Make ``rows`` all that the table at ``path`` holds of the portfolios in
    ``covered``; other portfolios keep their rows. ``buckets`` must stay the
    same for one table.

    A folder left without any portfolio is replaced by a single row of nulls,
    since Spark replaces only folders that get a row; table readers skip it.
    """
    spark = rows.sparkSession
    new = rows.withColumn(_BUCKET, bucket_of("portfolio_id", buckets))
    # makes the folder on the first load and adds nothing later
    new.limit(0).write.mode("append").partitionBy(_BUCKET).parquet(path)
    touched = covered.select(bucket_of("portfolio_id", buckets).alias(_BUCKET)).distinct()
    before = spark.read.schema(new.schema).parquet(path).join(F.broadcast(touched), _BUCKET, "left_semi")
    kept = before.join(covered.select("portfolio_id"), "portfolio_id", "left_anti").where(
        F.col("portfolio_id").isNotNull())
    after = new.unionByName(kept)
    emptied = before.select(_BUCKET).distinct().join(after.select(_BUCKET).distinct(), _BUCKET, "left_anti")
    (after.unionByName(emptied, allowMissingColumns=True).hint("rebalance", _BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_BUCKET).parquet(path))


def read_portfolios(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table filled by :func:`replace_portfolios`; none before the first load."""
    stored = f"{schema}, {_BUCKET} int"
    # makes the folder on the first load and adds nothing later
    spark.createDataFrame([], stored).write.mode("append").partitionBy(_BUCKET).parquet(path)
    return spark.read.schema(stored).parquet(path).where("portfolio_id is not null").drop(_BUCKET)
