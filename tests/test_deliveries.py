"""Runs and their messages: what readers see after reruns and failures, and
messages in parts. All leases, names and addresses beyond the tables are made up."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bailwatch.jobs import digests

DAY = dt.date(2025, 6, 2)
ADDRESS = [(1, [None, "12", None, None, None, None, "1 rue Haute"])]
REGISTER = [(1, ["12", None, None, "ANNE"] + [None] * 13 + ["1", None, "01/06/2025"])]


def _bag(df):
    return sorted(map(str, df.collect()))


def _without(spark, tables, target, portfolio):
    for name in ("address_sheet", "register_sheet", "provenance"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        rows.where(F.col("portfolio_id") != portfolio).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_a_portfolio_that_left_the_input_is_gone_after_a_rerun(spark, small_tables, tmp_path):
    where = {"outbox_dir": str(tmp_path / "b"), "report_dir": str(tmp_path / "r")}
    gone = min(r["portfolio_id"] for r in digests.sheets_reminder_run(spark, small_tables, DAY, **where).collect())
    fewer = _without(spark, small_tables, tmp_path / "tables", gone)
    assert _bag(digests.sheets_reminder_run(spark, fewer, DAY, **where)) == _bag(digests.reminder_digest(spark, fewer, DAY))
    days = {"first_day": DAY, "last_day": DAY + dt.timedelta(1), "outbox_dir": str(tmp_path / "c")}
    digests.digest_catch_up(spark, small_tables, **days)
    assert gone not in {r["portfolio_id"] for r in digests.digest_catch_up(spark, fewer, **days).collect()}


@pytest.mark.parametrize("max_bytes", [100_000, 3000, 900])
def test_parts_hold_every_lease_once_and_fit(spark, small_tables, tmp_path, max_bytes):
    whole = {r["portfolio_id"]: r for r in digests.reminder_digest(spark, small_tables, DAY).collect()}
    parts = defaultdict(list)
    for r in digests.deliverable_reminders(spark, small_tables, DAY, max_bytes=max_bytes, outbox_dir=str(tmp_path / "b"),
                                           report_dir=str(tmp_path / "r")).orderBy("part_no").collect():
        parts[r["portfolio_id"]].append(r)
    assert parts.keys() == whole.keys()

    def tables(html):
        return [re.findall("<tr>.*?</tr>", t) for t in html.split("<tbody>")[1:]]

    for portfolio, rows in parts.items():
        full = whole[portfolio]
        assert [r["part_no"] for r in rows] == list(range(1, len(rows) + 1))
        assert {r["n_parts"] for r in rows} == {len(rows)} and {r["has_due"] for r in rows} == {full["has_due"]}
        joined = [sum((tables(r["html_body"])[t] for r in rows), []) for t in range(2)]
        assert joined == tables(full["html_body"])
        assert [sum(r[n] for r in rows) for n in ("n_due", "n_watch")] == [len(t) for t in joined]
        sizes = [len(r["html_body"].encode()) for r in rows]
        assert all(size <= max_bytes or r["n_due"] + r["n_watch"] < 2 for size, r in zip(sizes, rows))
        if len(full["html_body"].encode()) <= max_bytes:
            assert len(rows) == 1 and rows[0]["html_body"] == full["html_body"]
        else:
            frame = len(re.sub("<tr>.*?</tr>", "", full["html_body"]).encode())
            text = len(full["html_body"].encode()) - frame
            fewest = max(1, -(-text // max(max_bytes - frame, 1)))
            assert len(rows) <= 4 * min(fewest, sum(map(len, joined)))
