"""Daily runs and streams over tables and folders as they lie on a cluster."""

import datetime as dt
import os
import random
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bailwatch.jobs import digests, leases, streams
from bailwatch.operators import components
from bailwatch.plans import analytics

DAY = dt.date(2025, 6, 2)


def _rows(df):
    return Counter(tuple(sorted(r.asDict().items())) for r in df.collect())


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables, tmp_path_factory):
    """The small tables, each stored as a folder of several part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("address_sheet", "register_sheet", "provenance", "workbook_files"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_sheet_stream_reads_files_and_folders(spark, small_tables, folder_tables, tmp_path):
    expected = _rows(leases.expiry_watchlist(spark, small_tables, DAY))
    assert expected
    for i, tables in enumerate((small_tables, folder_tables)):
        assert _rows(streams.watchlist_stream_from_sheets(spark, tables, DAY, str(tmp_path / str(i)))) == expected


def test_landing_stream_reads_files_and_folders(spark, small_tables, folder_tables, tmp_path):
    one, many = (_rows(streams.workbook_landing_stream(spark, tables, DAY, work_dir=str(tmp_path / str(i))))
                 for i, tables in enumerate((small_tables, folder_tables)))
    assert one and one == many


def test_long_shuffled_chain_settles_in_few_rounds(spark, caplog):
    order = list(range(5000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    with caplog.at_level("INFO", logger=components.__name__):
        found = components.smallest_reachable(edges).collect()
    assert {r["a"] for r in found} == set(range(1, 5000)) and {r["b"] for r in found} == {0}
    rounds = int(caplog.messages[-1].split(" after ")[1].split()[0])
    assert rounds < 30


def test_a_run_without_a_day_is_for_today(spark, small_tables, tmp_path):
    sent = digests.sheets_reminder_run(spark, small_tables, outbox_dir=str(tmp_path / "b"), report_dir=str(tmp_path / "r"))
    assert {r["as_of"] for r in sent.select("as_of").distinct().collect()} <= {dt.date.today(), dt.date.today() - dt.timedelta(1)}


def test_few_tenants_are_counted_exactly(spark):
    leases_ = spark.range(400_000).select(
        (F.col("id") / 4).cast("long").cast("string").alias("portfolio_id"), F.concat(F.lit("T"), "id").alias("tenant"))
    wrong = analytics.approx_distinct_tenants(leases_).where("n_tenants != 4")
    assert wrong.count() == 0


def test_next_application_finds_the_same_folder(tmp_path):
    code = ("from bailwatch.session import *; s = build_session('local[1]', extra_conf={'spark.checkpoint.dir': '%s'});"
            "print('AT', work_folder(s, 'streams', scope='x'))" % tmp_path)
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    found = {subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True)
             .stdout.split("AT ")[1] for _ in range(2)}
    assert len(found) == 1
