"""Leases, tenants and addresses over time, against brute force on the small
tables and on made-up exports."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bailwatch.jobs import exports, leases, tenants
from bailwatch.functions.text import name_key
from bailwatch.plans import tenants as tenant_plan
from bailwatch.sources.sheets import SheetTables

DAY = dt.date(2025, 6, 2)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_followed_leases(spark, small_tables):
    register = defaultdict(list)
    for r in leases.lease_register(spark, small_tables).collect():
        register[r.portfolio_id, r.mandate_id].append((r.end_date, r.tenant))
    want = Counter()
    for r in leases.join_lease_address(spark, small_tables).collect():
        notice = r.end_date + dt.timedelta(913 if r.type_code == "4" else -243)
        later = [x for x in register[r.portfolio_id, r.mandate_id] if x[0] > r.end_date]
        if later and notice <= DAY:
            same = r.tenant is not None and name_key(r.tenant) in {name_key(t) for _, t in later if t is not None}
            want[r.portfolio_id, r.row_no, r.mandate_id, r.tenant, r.end_date, min(later)[0], same] += 1
    assert len(want) > 10
    assert _bag(tenants.followed_leases(spark, small_tables, DAY).drop("lease_type")) == want


def test_expired_tenants_lose_their_names_and_nothing_else(spark, small_tables, tmp_path):
    keep_from = dt.date(2022, 1, 1)
    rows = tenants.expired_tenant_erasure(spark, small_tables, keep_from, str(tmp_path)).collect()
    sheet = {(r.portfolio_id, r.row_no): r for r in SheetTables(spark, small_tables).register_sheet.collect()}
    assert len(rows) == len(sheet)
    by_portfolio = defaultdict(list)
    for (portfolio, row_no), r in sheet.items():
        by_portfolio[portfolio].append(r)
    ends = defaultdict(list)
    for portfolio_rows in by_portfolio.values():
        tenant = None
        for r in sorted(portfolio_rows, key=lambda r: -r.row_no):
            tenant = r.c3 if r.c3 is not None else tenant
            if r.c0 is not None and tenant is not None:
                try:
                    end = dt.datetime.strptime(r.c19 or "", "%d/%m/%Y").date() if re.fullmatch(
                        r"\d{1,2}/\d{1,2}/\d{4}", r.c19 or "") else None
                except ValueError:
                    end = None
                ends[name_key(tenant)].append(end)
    expired = {key for key, days in ends.items() if all(d is not None and d < keep_from for d in days)}
    assert 0 < len(expired) < len(ends)
    for r in rows:
        old = sheet[r.portfolio_id, r.row_no]
        assert r.erased == (old.c3 is not None and name_key(old.c3) in expired)
        assert (r.c0, r.c17, r.c19) == (old.c0, old.c17, old.c19)
        assert r.c3 == ("Locataire effacé" if r.erased else old.c3)
    assert spark.read.parquet(f"{tmp_path}/register_sheet.parquet").count() == len(rows)


@pytest.fixture(scope="module")
def dated_exports(spark, tmp_path_factory):
    """Made-up address lists: portfolio P loses most mandates on the third day
    and has them back on the fourth; Q has one empty export."""
    lists = {("P", 1): {"1": "1 rue A", "2": "2 rue A", "3": "3 rue A"}, ("P", 2): {"1": "1  RUE a", "2": "2 rue B", "3": "3 rue A"},
             ("P", 3): {"1": "1 rue A"}, ("P", 4): {"1": "1 rue A", "2": "2 rue B", "3": "3 rue A", "4": "4 rue A"},
             ("Q", 1): {"9": "9 rue Q"}, ("Q", 2): {}}
    rows = []
    for (portfolio, day), book in lists.items():
        date = dt.date(2025, 1, day)
        rows.append((portfolio, date, 0, None, f"Edité le {date:%d/%m/%Y} - Page 1"))
        rows += [(portfolio, date, i, mandate, line) for i, (mandate, line) in enumerate(book.items(), 1)]
    root = str(tmp_path_factory.mktemp("exports"))
    spark.createDataFrame(rows + rows[:4], "portfolio_id string, export_date date, row_no long, c1 string, c6 string"
                          ).write.parquet(f"{root}/address_exports.parquet")
    return root


def test_address_history(spark, dated_exports):
    d = [dt.date(2025, 1, i) for i in range(5)[1:]]
    got = _bag(exports.address_history(spark, dated_exports).select(
        "portfolio_id", "mandate_id", "valid_from", "valid_to", "address", "n_exports"))
    assert got == Counter([
        ("P", "1", d[0], None, "1 rue A", 4), ("P", "2", d[0], d[1], "2 rue A", 1), ("P", "2", d[1], d[2], "2 rue B", 1),
        ("P", "2", d[3], None, "2 rue B", 1), ("P", "3", d[0], d[2], "3 rue A", 2), ("P", "3", d[3], None, "3 rue A", 1),
        ("P", "4", d[3], None, "4 rue A", 1), ("Q", "9", d[0], d[1], "9 rue Q", 1)])


def test_export_gate_holds_back_lossy_lists(spark, dated_exports, tmp_path):
    d = [dt.date(2025, 1, i) for i in range(5)[1:]]
    got = _bag(exports.address_export_gate(spark, dated_exports, target_dir=str(tmp_path)))
    assert got == Counter([
        ("P", d[0], "accepted", 3, 0, 0, False), ("P", d[1], "accepted", 3, 3, 0, False), ("P", d[2], "held", 1, 3, 2, False),
        ("P", d[3], "accepted", 4, 3, 0, True), ("Q", d[0], "accepted", 1, 0, 0, True), ("Q", d[1], "held", 0, 1, 1, False)])
    book = spark.read.parquet(f"{tmp_path}/address_book.parquet")
    assert {(r.portfolio_id, r.mandate_id) for r in book.collect()} == {("P", "1"), ("P", "2"), ("P", "3"), ("P", "4"), ("Q", "9")}
    assert spark.read.parquet(f"{tmp_path}/held_exports.parquet").count() == 3


@pytest.mark.parametrize("preset", ["as_written", "intended"])
def test_the_due_index_gives_the_day_from_its_folder(spark, small_tables, tmp_path, preset):
    index, direct = str(tmp_path / "index"), leases.due_today if preset == "as_written" else leases.due_today_intended
    due = leases.lease_register(spark, small_tables).where("end_date < '2025-06-02' and type_code = '1'").agg(F.max("end_date")).first()[0]
    leases.build_due_index(spark, small_tables, index, due - dt.timedelta(5), due + dt.timedelta(5), preset)
    for day in (due, due + dt.timedelta(1)):
        got = leases.due_index_lookup(spark, small_tables, day, preset, index)
        assert _bag(got) == _bag(direct(spark, small_tables, day))
        assert "PartitionFilters: [isnotnull(as_of" in got._jdf.queryExecution().toString()
    assert _bag(leases.due_index_lookup(spark, small_tables, due, preset, index))


def test_bucketed_tables_join_without_a_shuffle(spark, small_tables):
    joined = leases.bucketed_lease_address(spark, small_tables, buckets=4)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert _bag(joined) == _bag(leases.join_lease_address(spark, small_tables))


def test_lines_without_a_name_are_spread_over_tasks(spark):
    """A made-up register in which one line in ten names a tenant."""
    rows = [("P", i, f"M{i}" if i % 10 == 0 else None, f"Tenant {i}" if i % 10 == 0 else None, "H",
             "01/01/2010" if i % 10 == 0 else None) for i in range(800)]
    sheet = spark.createDataFrame(rows, "portfolio_id string, row_no long, c0 string, c3 string, c17 string, c19 string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        cleaned = tenant_plan.erase_expired_tenants(sheet, F.lit("2020-06-02").cast("date"))
        tasks = cleaned.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_if("erased").alias("n_erased")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t["n"] for t in tasks) == 800 and sum(t["n_erased"] for t in tasks) == 80
    assert max(t["n"] for t in tasks) < 250
