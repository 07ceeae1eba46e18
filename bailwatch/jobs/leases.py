"""Jobs over the sheet tables: rebuilt addresses and leases, the watchlist
and the day's due leases."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF
from bailwatch.plans import calendar
from bailwatch.plans import leases as plan
from bailwatch.session import work_folder
from bailwatch.sources import prepared
from bailwatch.sources.sheets import SheetTables

DEFAULT_BUCKETS = 64
DEFAULT_INDEX_DAYS = 30


def model(spark: SparkSession, tables_dir: str, preset: str = "as_written") -> plan.LeaseModel:
    t = SheetTables(spark, tables_dir)
    return plan.LeaseModel(t.address_sheet, t.register_sheet, preset)


def address_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One address per mandate, under the established rules."""
    return model(spark, tables_dir).address_book()


def address_book_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One address per mandate, keeping real lines that contain 'nan'."""
    return model(spark, tables_dir, "intended").address_book()


def lease_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lease of every portfolio that is not rejected."""
    return model(spark, tables_dir).leases().select(*plan.LEASE_COLUMNS)


def join_lease_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases with their mandate's address."""
    return model(spark, tables_dir).joined()


def expiry_watchlist(spark: SparkSession, tables_dir: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Leases that have reached their notice date on ``as_of`` (as written)."""
    return model(spark, tables_dir).watchlist(as_date(as_of))


def expiry_watchlist_intended(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The watchlist under the intended address and null handling."""
    return model(spark, tables_dir, "intended").watchlist(as_date(as_of))


def due_today(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Leases whose alert falls exactly on ``as_of`` (as written)."""
    return model(spark, tables_dir).due(as_date(as_of))


def due_today_intended(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Leases whose end date or notice date is ``as_of``, commercial included."""
    return model(spark, tables_dir, "intended").due(as_date(as_of))


def due_index_lookup(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, preset: str = "as_written",
                     index_dir: str | None = None) -> DataFrame:
    """The leases due on ``as_of``, from an index with a folder per day.

    A daily run passes the folder of an index built earlier and reads one day of
    it, whatever the number of leases. Without ``index_dir`` an index of the
    coming days is built first.
    """
    if index_dir is None:
        index_dir = work_folder(spark, f"due_index_{preset}", unique=True)
        build_due_index(spark, tables_dir, index_dir, as_of, as_of + dt.timedelta(DEFAULT_INDEX_DAYS), preset)
    return prepared.read_due_index(spark, index_dir, as_date(as_of))


def build_due_index(spark: SparkSession, tables_dir: str, index_dir: str, first_day: dt.date, last_day: dt.date,
                    preset: str = "as_written") -> None:
    """Write the leases due on each day of a range under ``index_dir``; do so
    after each new export."""
    joined = model(spark, tables_dir, preset).joined()
    prepared.write_due_index(calendar.due_calendar(joined, as_date(first_day), as_date(last_day), preset), index_dir)


def bucketed_lease_address(spark: SparkSession, tables_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Leases with their addresses, from two tables dealt by portfolio and
    mandate, so that this join and later ones on these keys move no rows."""
    m, run = model(spark, tables_dir), uuid.uuid4().hex
    keys = ["portfolio_id", "mandate_id"]
    leases = prepared.store_bucketed(m.leases(), f"leases_{run}", keys, buckets)
    book = prepared.store_bucketed(m.address_book(), f"addresses_{run}", keys, buckets)
    return plan.join_lease_address(leases.hint("merge"), book)
