"""Jobs exposing single cleaning steps and data-quality views of the sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.functions import dates
from bailwatch.functions.dates import (as_date, format_dash, format_slash, is_valid_day_first,
                                       parse_day_first)
from bailwatch.functions.leases import decode_lease_type as decode_code
from bailwatch.functions.leases import ADDRESS_NOISE_AS_WRITTEN, due_by_code, is_commercial, notice_date
from bailwatch.functions.text import cast_to_text as text_or_nan
from bailwatch.jobs import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from bailwatch.plans import audits, calendar
from bailwatch.plans import leases as plan
from bailwatch.session import work_folder
from bailwatch.sources.kept_fill import KeptFill
from bailwatch.sources.sheets import SheetTables


def _tables(spark: SparkSession, tables_dir: str) -> SheetTables:
    return SheetTables(spark, tables_dir)


def _model(spark: SparkSession, tables_dir: str, preset: str = "as_written") -> plan.LeaseModel:
    t = _tables(spark, tables_dir)
    return plan.LeaseModel(t.address_sheet, t.register_sheet, preset)


# ------------------------------------------------------------ single steps

def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandate numbers carried down onto following address lines."""
    return audits.forward_fill(_tables(spark, tables_dir).address_sheet)


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants taken from the nearest register row at or after each row."""
    return audits.backward_fill(_tables(spark, tables_dir).register_sheet)


def kept_forward_fill(spark: SparkSession, tables_dir: str, kept_dir: str | None = None) -> DataFrame:
    """The rows of ``forward_fill``, from a table under ``kept_dir`` that each
    run brings up to date: only ranges of rows with new ones are filled again."""
    kept = KeptFill(spark, kept_dir or work_folder(spark, "kept_mandates", unique=True), "c1", ["c6"])
    kept.add(_tables(spark, tables_dir).address_sheet)
    return kept.read("c1_filled").select("portfolio_id", "row_no", "c1_filled", "c6")


def kept_backward_fill(spark: SparkSession, tables_dir: str, kept_dir: str | None = None) -> DataFrame:
    """The rows of ``backward_fill``, kept like those of ``kept_forward_fill``."""
    kept = KeptFill(spark, kept_dir or work_folder(spark, "kept_tenants", unique=True), "c3", ["c0"], "backward")
    kept.add(_tables(spark, tables_dir).register_sheet)
    return kept.read("c3_filled").select("portfolio_id", "row_no", "c0", "c3_filled")


def ordered_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mandate block's lines joined in sheet order."""
    return audits.block_concat(_tables(spark, tables_dir).address_sheet)


def group_concat_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block line with the comma-joined text of its whole block."""
    return audits.block_concat_transform(_tables(spark, tables_dir).address_sheet)


def cast_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type cell as text, a missing one as 'nan'."""
    sheet = _tables(spark, tables_dir).register_sheet
    return sheet.select("portfolio_id", "row_no", text_or_nan("c17").alias("text"))


def null_matching_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address cells with report noise nulled."""
    return audits.noise_cells(_tables(spark, tables_dir).address_sheet)


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows carrying both a mandate number and an end date."""
    return _tables(spark, tables_dir).register_sheet.where(plan.keyed_dated())


def _distinct_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).register_sheet.dropDuplicates(["portfolio_id", "row_no"])


def decode_lease_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type codes replaced by their labels; other values unchanged."""
    rows = _distinct_register(spark, tables_dir).where(F.col("c0").isNotNull())
    return rows.select("portfolio_id", "row_no", "c17",
                       decode_code("c17").alias("lease_type"))


def parse_date_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End dates parsed strictly day first, with a validity flag."""
    rows = _distinct_register(spark, tables_dir).where(plan.keyed_dated())
    return rows.select("portfolio_id", "row_no", "c19", is_valid_day_first("c19").alias("valid"),
                       parse_day_first("c19").alias("end_date"))


def parse_date_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End dates read leniently (day first or ISO), anything else null."""
    rows = _distinct_register(spark, tables_dir).where(F.col("c19").isNotNull())
    return rows.select("portfolio_id", "row_no", "c19", dates.parse_date_lenient("c19").alias("end_date"))


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease end dates in the two display formats."""
    leases = _model(spark, tables_dir).leases()
    return leases.select("portfolio_id", "row_no", "end_date",
                         format_dash("end_date").alias("end_dash"),
                         format_slash("end_date").alias("end_slash"))


def notice_date_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lease's notice date."""
    leases = _model(spark, tables_dir).leases()
    return leases.select("portfolio_id", "row_no", "type_code", "end_date",
                         notice_date("type_code", "end_date").alias("notice_date"))


def notice_filter_commercial(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Joined leases minus commercial ones not yet at end date + 913 days."""
    day = as_date(as_of)
    joined = _model(spark, tables_dir).joined()
    early = is_commercial("type_code") & (day < F.date_add("end_date", 913))
    return joined.where(~early)


def notice_filter_standard(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Joined leases minus non-commercial ones not yet at end date - 243 days."""
    day = as_date(as_of)
    joined = _model(spark, tables_dir).joined()
    early = ~is_commercial("type_code") & (day < F.date_add("end_date", -243))
    return joined.where(~early)


def trigger_day_filter(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Joined leases whose end date or notice date is exactly ``as_of``."""
    return _model(spark, tables_dir).joined().where(due_by_code("type_code", "end_date",
                                                                as_date(as_of)))


def sort_by_end_date(spark: SparkSession, tables_dir: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Watchlist rows ranked per portfolio, latest end date first."""
    return plan.sort_by_end_date(_model(spark, tables_dir).watchlist(as_date(as_of)))


# --------------------------------------------------------- quality views

def erased_address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real address lines lost to the 'nan' rule, with their mandate."""
    return audits.erased_address_lines(_tables(spark, tables_dir).address_sheet)


def unknown_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or unknown type codes per portfolio."""
    return audits.unknown_type_codes(_model(spark, tables_dir).leases())


def repeated_mandates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandates with several leases."""
    return audits.repeated_mandates(_model(spark, tables_dir).leases())


def rejected_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolios whose register holds an unparsable end date."""
    return _model(spark, tables_dir).rejected()


def leases_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases the address join drops."""
    m = _model(spark, tables_dir)
    return plan.leases_without_address(m.leases(), m.address_book())


def addresses_without_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-book mandates no lease refers to."""
    m = _model(spark, tables_dir)
    return audits.addresses_without_lease(m.address_book(), m.leases(), m.rejected())


def borrowed_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases whose tenant was taken from past another keyed row."""
    return audits.borrowed_tenants(_tables(spark, tables_dir).register_sheet)


def register_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row of each portfolio accounted for."""
    m = _model(spark, tables_dir)
    return audits.register_row_audit(m.register_sheet, m.leases(), m.address_book())


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows delivered more than once, per sheet and portfolio."""
    t = _tables(spark, tables_dir)
    return audits.redelivered_rows(t.address_sheet, "address").unionByName(
        audits.redelivered_rows(t.register_sheet, "register"))


def expiry_month_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases ending per calendar month and portfolio."""
    return audits.expiry_month_histogram(_model(spark, tables_dir).leases())


# ------------------------------------------------------------- calendar

def portfolio_expiry_summary(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio deadline counts on ``as_of``."""
    day = as_date(as_of)
    written = _model(spark, tables_dir)
    intended = _model(spark, tables_dir, "intended")
    return calendar.portfolio_expiry_summary(written.joined(), intended.due(day), day)


def upcoming_notices(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     days: int = 60) -> DataFrame:
    """Notice and end events within the next ``days`` days."""
    return calendar.upcoming_notices(_model(spark, tables_dir).joined(), as_date(as_of), days)


def watchlist_entries(spark: SparkSession, tables_dir: str, day1: dt.date = DEFAULT_FIRST_DAY,
                      day2: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Leases entering the watchlist after ``day1``, up to ``day2``."""
    return calendar.watchlist_entries(_model(spark, tables_dir).joined(), as_date(day1),
                                      as_date(day2))


def due_calendar(spark: SparkSession, tables_dir: str, first_day: dt.date = DEFAULT_FIRST_DAY,
                 last_day: dt.date = DEFAULT_LAST_DAY, preset: str = "as_written") -> DataFrame:
    """The due leases of every day of a range."""
    m = _model(spark, tables_dir, preset)
    return calendar.due_calendar(m.joined(), as_date(first_day), as_date(last_day), m.preset)


def notice_backlog_age(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Watchlist leases bucketed by days past their notice date."""
    return calendar.notice_backlog_age(_model(spark, tables_dir).joined(), as_date(as_of))


def notice_month_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          months: int = 12) -> DataFrame:
    """Notice dates of the coming ``months`` months, counted per portfolio
    and month."""
    return calendar.notice_month_forecast(_model(spark, tables_dir).joined(), as_date(as_of),
                                          months)


# ------------------------------------------------------------ address steps

def pair_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows as (mandate cell, line) pairs once noise is nulled and
    rows without a line are dropped, copies collapsed."""
    sheet = _tables(spark, tables_dir).address_sheet.dropDuplicates(["portfolio_id", "row_no"])
    return (plan.null_noise_cells(sheet, ADDRESS_NOISE_AS_WRITTEN)
            .where(F.col("c6").isNotNull()))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address lines with their carried-down mandate; lines before the first
    mandate, which have none, are dropped."""
    return plan.keyed_address_lines(_tables(spark, tables_dir).address_sheet).drop("line_range")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined leases reduced to the displayed columns, in display order,
    with the raw type code."""
    joined = _model(spark, tables_dir).joined()
    return joined.select("portfolio_id", "mandate_id", "type_code", "tenant", "address",
                         "end_date")


def as_of_calendar(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The run day of every portfolio, its day of month and whether it is the
    first of the month (the day the intended rules always send)."""
    day = as_date(as_of)
    return _tables(spark, tables_dir).provenance.select(
        "portfolio_id", day.alias("as_of"), F.dayofmonth(day).alias("day_of_month"),
        (F.dayofmonth(day) == 1).alias("is_first_of_month"))
