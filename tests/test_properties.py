"""Properties over the small tables: order and partitioning of the input do
not matter, portfolios never mix, the watchlist only grows, and as written
the due list is part of the watchlist with no commercial lease."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF
from bailwatch.plans.leases import LeaseModel
from bailwatch.sources.sheets import SheetTables


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_input_order_and_partitioning_do_not_matter(spark, small_tables):
    t = SheetTables(spark, small_tables)
    day = as_date(DEFAULT_AS_OF)
    plain = LeaseModel(t.address_sheet, t.register_sheet)
    shuffled = LeaseModel(t.address_sheet.repartition(7, F.rand(3)),
                          t.register_sheet.repartition(5, F.rand(4)).orderBy(F.rand(5)))
    assert bag(plain.watchlist(day)) == bag(shuffled.watchlist(day))
    assert bag(plain.address_book()) == bag(shuffled.address_book())


def test_portfolios_never_mix(spark, small_tables):
    t = SheetTables(spark, small_tables)
    day = as_date(DEFAULT_AS_OF)
    full = LeaseModel(t.address_sheet, t.register_sheet).watchlist(day)
    biggest = (t.register_sheet.groupBy("portfolio_id").count()
               .orderBy(F.desc("count"), "portfolio_id").first()["portfolio_id"])
    alone = LeaseModel(t.address_sheet.where(F.col("portfolio_id") == biggest),
                       t.register_sheet.where(F.col("portfolio_id") == biggest)).watchlist(day)
    assert bag(alone) == bag(full.where(F.col("portfolio_id") == biggest))


def test_watchlist_only_grows(spark, small_tables):
    t = SheetTables(spark, small_tables)
    m = LeaseModel(t.address_sheet, t.register_sheet)
    days = [dt.date(2015, 1, 1), dt.date(2024, 6, 15), DEFAULT_AS_OF, dt.date(2030, 1, 1)]
    bags = [bag(m.watchlist(as_date(d))) for d in days]
    for earlier, later in zip(bags, bags[1:]):
        assert not (earlier - later)


def test_due_today_as_written_is_part_of_the_watchlist(spark, small_tables):
    t = SheetTables(spark, small_tables)
    m = LeaseModel(t.address_sheet, t.register_sheet)
    for d in (DEFAULT_AS_OF, dt.date(2025, 1, 1), dt.date(2026, 3, 1)):
        day = as_date(d)
        due = bag(m.due(day))
        assert not (due - bag(m.watchlist(day)))
        assert all(r[2] != "4 Commercial" for r in due)


def test_tiny_buckets_give_the_same_rows(spark, odd_tables):
    # buckets of 8 rows force every fill and concatenation across buckets
    t = SheetTables(spark, odd_tables)
    day = as_date(DEFAULT_AS_OF)
    default = LeaseModel(t.address_sheet, t.register_sheet)
    tiny = LeaseModel(t.address_sheet, t.register_sheet, bucket_bits=3)
    assert bag(tiny.address_book()) == bag(default.address_book())
    assert bag(tiny.watchlist(day)) == bag(default.watchlist(day))
