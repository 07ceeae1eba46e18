"""Comparing exports, rents at notice and loading workbooks into sheet tables.
All names, addresses and amounts are made up for the tests."""

import datetime as dt
from collections import Counter

from bailwatch.jobs import digests, exports
from bailwatch.sources.ingest import replace_portfolios

DAY = dt.date(2025, 6, 2)
FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def landing(spark, folder, files):
    """A stored listing of ``{path below the root: (day of June 2025, content)}``."""
    rows = [(f"/baux/{path}", dt.datetime(2025, 6, day), len(content), bytearray(content))
            for path, (day, content) in files.items()]
    spark.createDataFrame(rows, FILE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/workbook_files.parquet")
    return str(folder)


def test_replacing_portfolios_leaves_others_and_clears_emptied_ones(spark, tmp_path):
    path = str(tmp_path / "t")

    def load(rows, covered):
        replace_portfolios(spark.createDataFrame(rows, "portfolio_id string, n int"),
                           spark.createDataFrame([(p,) for p in covered], "portfolio_id string"), path, buckets=4)
        stored = spark.read.parquet(path).where("portfolio_id IS NOT NULL")
        return sorted((r.portfolio_id, r.n) for r in stored.collect())

    assert load([("a", 1), ("a", 2), ("b", 3)], ["a", "b"]) == [("a", 1), ("a", 2), ("b", 3)]
    assert load([("a", 9)], ["a", "c"]) == [("a", 9), ("b", 3)]
    assert load([], ["a"]) == [("b", 3)]
    assert load([], ["b"]) == []
    assert load([("b", 5)], ["b"]) == [("b", 5)]


def test_catch_up_equals_daily_runs(spark, small_tables, tmp_path):
    for preset in ("as_written", "intended"):
        first = dt.date(2025, 5, 31)
        days = [first + dt.timedelta(d) for d in range(3)]
        got = digests.digest_catch_up(spark, small_tables, days[0], days[-1], preset=preset,
                                      outbox_dir=str(tmp_path / preset))
        want = Counter()
        for day in days:
            want.update(map(tuple, digests.reminder_digest(spark, small_tables, day, preset=preset).collect()))
        assert Counter(map(tuple, got.collect())) == want
