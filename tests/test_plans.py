"""Physical plans of the daily queries: no Python evaluation, every window
partitioned, no fill over an unbounded-following frame, and the scans read
only the columns they use."""

import contextlib
import datetime as dt
import io
import re

import pytest

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF, digests, leases, sheet_views
from bailwatch.plans import digest


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


DAILY = {
    "address_book": leases.address_book,
    "expiry_watchlist": leases.expiry_watchlist,
    "due_today_intended": leases.due_today_intended,
    "reminder_digest": digests.reminder_digest,
}


@pytest.mark.parametrize("name", sorted(DAILY))
def test_daily_plan_shape(spark, small_tables, name):
    text = plan_text(DAILY[name](spark, small_tables))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    windows = [line for line in text.splitlines() if "windowspecdefinition" in line]
    assert windows
    for line in windows:
        assert not re.search(r"\], \[\], \[", line), line
        assert not (re.search(r"\bfirst\(", line) and "unboundedfollowing" in line), line
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        assert "content" not in schema
        assert len(schema.split(",")) <= 6


def test_register_scan_reads_only_used_columns(spark, small_tables):
    text = plan_text(leases.lease_register(spark, small_tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        names = {f.split(":")[0] for f in schema.split(",")}
        assert names <= {"portfolio_id", "row_no", "c0", "c3", "c17", "c19"}


def test_address_lines_move_once_by_mandate(spark, small_tables):
    text = plan_text(leases.address_book(spark, small_tables))
    moves = [line for line in text.splitlines() if "hashpartitioning" in line and "mandate_id" in line]
    assert len(moves) == 1


def test_ranking_does_not_rebuild_the_watchlist(spark, small_tables):
    text = plan_text(sheet_views.sort_by_end_date(spark, small_tables))
    assert "rank" in text and "register_sheet" not in text and "address_sheet" not in text


def test_message_parts_do_not_rebuild_the_leases(spark, small_tables):
    m, provenance = digests._inputs(spark, small_tables, "as_written")
    text = plan_text(digest.message_parts(m.joined(), provenance, m.rejected(), as_date(DEFAULT_AS_OF), "a@b.c", "d@e.f", 5000))
    assert "provenance" in text and "address_sheet" not in text


def _joined_leases(spark):
    # made-up leases: one ended long ago, one whose commercial notice date falls within the days below
    rows = [("agency", "101", "1", "Tenant A", "1 rue Haute", dt.date(2015, 1, 31)),
            ("agency", "102", "4", "Tenant B", "2 rue Haute", dt.date(2015, 1, 31)),
            ("agency", "103", "1", "Tenant C", "3 rue Haute", dt.date(2025, 6, 3) - dt.timedelta(days=913)),
            ("agency", "104", "1", "Tenant D", "4 rue Haute", dt.date(2025, 9, 1))]
    return spark.createDataFrame(rows, "portfolio_id string, mandate_id string, type_code string, tenant string, "
                                       "address string, end_date date")


def test_a_range_of_days_holds_one_message_of_a_portfolio_at_a_time(spark):
    provenance = spark.createDataFrame([("agency", "made-up.xlsx", dt.date(2025, 6, 1))],
                                       "portfolio_id string, source_path string, source_date date")
    rejected = spark.createDataFrame([], "portfolio_id string")
    days = [as_date(dt.date(2025, 6, d)) for d in (2, 4)]
    text = plan_text(digest.digest_range(_joined_leases(spark), provenance, rejected, *days, "a@b.c", "d@e.f"))
    generated = [part for part in text.split("\n\n") if re.search(r"^\(\d+\) Generate", part, re.M)]
    assert generated
    assert not any("texts#" in part for part in generated)


def test_a_range_of_days_keeps_only_the_texts_it_shows(spark):
    days = [as_date(dt.date(2025, 6, d)) for d in (2, 4)]
    (found,) = digest.end_date_texts(_joined_leases(spark), *days).collect()
    shown = [(t.watch_all is not None, t.watch_std is not None) for t in found.texts]
    assert shown == [(False, True), (True, True), (True, False)]
