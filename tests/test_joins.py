"""Joins whose keys are very unevenly filled."""

import pytest
from pyspark.sql import functions as F

from bailwatch.operators.joins import spread_join

PLAIN = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_frequent_key_are_spread(spark, how):
    # key 0 has two thirds of the rows, keys from 900 on have no partner
    big = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000).alias("k"), "id")
    small = spark.range(900).select(F.col("id").alias("k"), (F.col("id") * 7).alias("v"))
    before = {name: spark.conf.get(name) for name in PLAIN}
    for name, value in PLAIN.items():
        spark.conf.set(name, value)
    try:
        joined = spread_join(big, small, "k", ["id"], how, frequent_rows=100)
        tasks = joined.where("k = 0").select(F.spark_partition_id()).distinct().count()
        got = sorted(map(tuple, joined.select("k", "id", "v").collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks > 1
    assert got == sorted(map(tuple, big.join(small, "k", how).select("k", "id", "v").collect()))
