"""Jobs producing reminder messages and the outbox from the sheet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.functions.dates import as_date
from bailwatch.functions.html import MESSAGE_PARTS
from bailwatch.functions.leases import preset as to_preset
from bailwatch.jobs import (DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, DEFAULT_RECIPIENT,
                           DEFAULT_SENDER)
from bailwatch.plans import digest as plan
from bailwatch.plans.leases import LeaseModel
from bailwatch.session import work_folder
from bailwatch.sources import outbox
from bailwatch.sources.sheets import SheetTables

DEFAULT_MAX_BYTES = 100_000


def _inputs(spark: SparkSession, tables_dir: str, preset: str):
    t = SheetTables(spark, tables_dir)
    m = LeaseModel(t.address_sheet, t.register_sheet, preset)
    return m, t.provenance


def reminder_digest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT,
                    preset: str = "as_written") -> DataFrame:
    """One message per kept portfolio; as written every message is sent."""
    m, provenance = _inputs(spark, tables_dir, preset)
    return plan.digest(m.joined(), provenance, m.rejected(), as_date(as_of), sender, recipient,
                       m.preset)


def reminder_digest_intended(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                             sender: str = DEFAULT_SENDER,
                             recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """Messages under the intended rules, sent only when due or on the 1st."""
    return reminder_digest(spark, tables_dir, as_of, sender, recipient, "intended")


def has_due_flag(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 preset: str = "as_written") -> DataFrame:
    """Per kept portfolio: is anything due on ``as_of``, and how many leases."""
    m, provenance = _inputs(spark, tables_dir, preset)
    return plan.due_flags(m.joined(), provenance, m.rejected(), as_date(as_of), m.preset)


def send_gate(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
              preset: str = "as_written") -> DataFrame:
    """Per kept portfolio: does its message go out on ``as_of``."""
    flags = has_due_flag(spark, tables_dir, as_of, preset)
    return plan.send_gate(flags, as_date(as_of), to_preset(preset).always_send)


def html_table(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each kept portfolio's watchlist rendered as one HTML table."""
    m, provenance = _inputs(spark, tables_dir, "as_written")
    return plan.html_table(m.joined(), provenance, m.rejected(), as_date(as_of))


def rejection_report(m: LeaseModel, as_of) -> DataFrame:
    """Rejected portfolios with the reason, for the run report."""
    detail = F.format_string("row %d: end date '%s' is not a real d/M/yyyy date (%d such rows)",
                             F.col("first_row_no"), F.col("bad_value"), F.col("n_bad"))
    return m.rejected().select("portfolio_id", as_date(as_of).alias("as_of"),
                               F.lit("unparsable end date").alias("reason"), detail.alias("detail"))


def sheets_reminder_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                        sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT,
                        preset: str = "as_written", outbox_dir: str | None = None,
                        report_dir: str | None = None) -> DataFrame:
    """Daily run over the sheet tables: write the day's messages to the
    outbox and the skipped portfolios to the report, then return that day's
    messages as stored."""
    outbox_dir = outbox_dir or work_folder(spark, "outbox", scope=tables_dir)
    report_dir = report_dir or work_folder(spark, "reports", scope=tables_dir)
    m, provenance = _inputs(spark, tables_dir, preset)
    as_of = as_of or dt.date.today()
    day = as_date(as_of)
    outbox.write_report(rejection_report(m, as_of), report_dir, day)
    outbox.write_outbox(plan.digest(m.joined(), provenance, m.rejected(), day, sender, recipient,
                                    m.preset).drop("text_body"), outbox_dir, days=spark.range(1).select(day.alias("as_of")))
    return outbox.read_outbox(spark, outbox_dir, day)


def sheets_reminder_run_intended(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date | None = None, sender: str = DEFAULT_SENDER,
                                 recipient: str = DEFAULT_RECIPIENT,
                                 outbox_dir: str | None = None,
                                 report_dir: str | None = None) -> DataFrame:
    """The daily sheet run under the intended rules (gated messages)."""
    return sheets_reminder_run(spark, tables_dir, as_of, sender, recipient, "intended",
                               outbox_dir or work_folder(spark, "outbox_intended", scope=tables_dir),
                               report_dir or work_folder(spark, "reports_intended", scope=tables_dir))


def deliverable_reminders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT,
                          max_bytes: int = DEFAULT_MAX_BYTES, preset: str = "as_written",
                          outbox_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """The daily run with messages that mail systems accept: each portfolio's
    message comes in numbered parts of at most ``max_bytes``. Returns the day's
    parts as stored."""
    outbox_dir = outbox_dir or work_folder(spark, f"outbox_parts_{preset}", scope=tables_dir)
    report_dir = report_dir or work_folder(spark, f"reports_parts_{preset}", scope=tables_dir)
    m, provenance = _inputs(spark, tables_dir, preset)
    as_of = as_of or dt.date.today()
    day = as_date(as_of)
    outbox.write_report(rejection_report(m, as_of), report_dir, day)
    parts = plan.message_parts(m.joined(), provenance, m.rejected(), day, sender, recipient, max_bytes, m.preset)
    outbox.write_outbox(parts.drop("text_body"), outbox_dir, days=spark.range(1).select(day.alias("as_of")))
    return outbox.read_outbox(spark, outbox_dir, day, outbox.PARTS_SCHEMA)


def outbox_roundtrip(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT,
                     outbox_dir: str | None = None) -> DataFrame:
    """Write the day's digest into an outbox folder and read the whole
    outbox back."""
    outbox_dir = outbox_dir or work_folder(spark, "outbox_roundtrip", unique=True)
    outbox.write_outbox(reminder_digest(spark, tables_dir, as_of, sender, recipient).drop("text_body"), outbox_dir,
                        days=spark.range(1).select(as_date(as_of).alias("as_of")))
    return outbox.read_outbox(spark, outbox_dir)


def digest_catch_up(spark: SparkSession, tables_dir: str, first_day: dt.date = DEFAULT_FIRST_DAY,
                    last_day: dt.date = DEFAULT_LAST_DAY, sender: str = DEFAULT_SENDER,
                    recipient: str = DEFAULT_RECIPIENT, preset: str = "as_written",
                    outbox_dir: str | None = None) -> DataFrame:
    """The messages of every day of a range, written in one job.

    Every written (day, portfolio) partition is replaced, never appended, so
    a catch-up interrupted and started again ends with the same outbox as
    one uninterrupted run.
    """
    outbox_dir = outbox_dir or work_folder(spark, f"outbox_catch_up_{preset}", scope=tables_dir)
    m, provenance = _inputs(spark, tables_dir, preset)
    first, last = as_date(first_day), as_date(last_day)
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("as_of"))
    outbox.write_outbox(plan.digest_range(m.joined(), provenance, m.rejected(), first, last, sender,
                                          recipient, m.preset).drop("text_body"), outbox_dir, days=days)
    stored = outbox.read_outbox(spark, outbox_dir)
    return stored.where((F.col("as_of") >= first) & (F.col("as_of") <= last))


def digest_template(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    parts: tuple[str, ...] = MESSAGE_PARTS) -> DataFrame:
    """The message text of each kept portfolio on ``as_of``, with the wording
    ``parts`` around its due table, watchlist table and source note."""
    m, provenance = _inputs(spark, tables_dir, "as_written")
    out = plan.digest(m.joined(), provenance, m.rejected(), as_date(as_of), DEFAULT_SENDER,
                      DEFAULT_RECIPIENT, m.preset, parts)
    return out.select("portfolio_id", "as_of", "text_body", "has_due")


def tenant_watchlist_digest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """One message per tenant with all of its watchlist leases, whatever the
    portfolio."""
    watchlist = _inputs(spark, tables_dir, "as_written")[0].watchlist(as_date(as_of))
    return plan.tenant_messages(watchlist, as_date(as_of), sender, recipient)
