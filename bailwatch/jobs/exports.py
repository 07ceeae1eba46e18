"""Jobs that compare the exports of a portfolio or check their age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF
from bailwatch.jobs.leases import model
from bailwatch.plans import exports as plan
from bailwatch.session import store, work_folder
from bailwatch.sources import outbox
from bailwatch.sources import workbooks as wb
from bailwatch.sources.sheets import SheetTables, read_table, table_path

DEFAULT_MAX_AGE = 90
DEFAULT_MAX_LOSS = 5


def stale_exports(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Portfolios whose register export is too old for relevant reminders."""
    provenance = SheetTables(spark, tables_dir).provenance
    return plan.stale_exports(provenance, model(spark, tables_dir).joined(), as_date(as_of), max_age)


def _address_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "address_exports", ("portfolio_id", "export_date", "row_no", "c1", "c6"))


def mandate_address_changes(spark: SparkSession, tables_dir: str, preset: str = "as_written") -> DataFrame:
    """Mandates whose address was rewritten from one address list to the next."""
    return plan.mandate_address_changes(_address_exports(spark, tables_dir), preset)


def address_history(spark: SparkSession, tables_dir: str, preset: str = "as_written") -> DataFrame:
    """Every address each mandate ever had, with the dates between which it was valid."""
    return plan.address_history(_address_exports(spark, tables_dir), preset)


def address_export_gate(spark: SparkSession, tables_dir: str, max_loss: float = DEFAULT_MAX_LOSS,
                        preset: str = "as_written", target_dir: str | None = None) -> DataFrame:
    """Publish each portfolio's newest trustworthy address list.

    Under ``target_dir``, ``address_book`` gets the addresses of the current
    exports and ``held_exports`` the unchanged rows of those held back. Returns
    the verdict on every export.
    """
    target_dir = target_dir or work_folder(spark, "published_addresses", scope=tables_dir)
    exports = _address_exports(spark, tables_dir)
    books = store(plan.export_books(exports, preset), "export_books")
    gate = store(plan.export_gate(exports, books, max_loss), "export_gate")
    export = ["portfolio_id", "export_date"]
    current = books.join(gate.where("is_current").select(*export), export, "left_semi")
    current.select("portfolio_id", "mandate_id", "address", "export_date").write.mode("overwrite").parquet(
        table_path(target_dir, "address_book"))
    exports.join(gate.where("status = 'held'").select(*export), export, "left_semi").write.mode("overwrite").parquet(
        table_path(target_dir, "held_exports"))
    return gate


def register_changes(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                     report_dir: str | None = None) -> DataFrame:
    """Mandates that gained, lost, renewed or changed leases between the two
    latest register workbooks of a portfolio. Portfolios that cannot be compared
    go to the report of the day (today unless given)."""
    report_dir = report_dir or work_folder(spark, "reports_register_changes", scope=tables_dir)
    files = SheetTables(spark, tables_dir).workbook_files
    found = wb.discover(files)
    chosen = plan.latest_two(found.where(F.col("kind") == wb.REGISTER))
    scanned = store(wb.scan(chosen, files), "register_changes")
    marked = wb.positional(scanned.join(chosen.select("path", "export"), "path").withColumn(
        "portfolio_id", F.struct("portfolio_id", "export")))
    registers = wb.register_sheet(marked)
    skipped = plan.incomparable(wb.unreadable(scanned), registers)
    day = as_date(as_of or dt.date.today())
    outbox.write_report(skipped.withColumn("as_of", day), report_dir, day)
    return plan.register_changes(registers, skipped)
