"""Jobs about tenants over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF
from bailwatch.jobs.leases import model
from bailwatch.plans import tenants as plan
from bailwatch.session import work_folder
from bailwatch.sources.sheets import REGISTER_COLUMNS, SheetTables, table_path

DEFAULT_KEEP_FROM = dt.date(2020, 6, 2)


def followed_leases(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Watchlist leases that a later lease of their mandate has replaced, so
    that staff can close reminders that never stop by themselves."""
    m = model(spark, tables_dir)
    return plan.followed_leases(m.leases(), m.joined(), as_date(as_of))


def expired_tenant_erasure(spark: SparkSession, tables_dir: str, keep_from: dt.date = DEFAULT_KEEP_FROM,
                           target_dir: str | None = None) -> DataFrame:
    """Write the register sheet without the names of tenants whose leases all
    ended before ``keep_from``, for the daily runs to read under ``target_dir``.
    Returns its rows and which of them lost a name."""
    target_dir = target_dir or work_folder(spark, "erased_registers", unique=True)
    cleaned = table_path(target_dir, "register_with_marks")
    plan.erase_expired_tenants(SheetTables(spark, tables_dir).register_sheet, as_date(keep_from)).write.parquet(cleaned)
    rows = spark.read.parquet(cleaned)
    rows.select(*REGISTER_COLUMNS).write.parquet(table_path(target_dir, "register_sheet"))
    return rows
