"""Rebuild addresses and leases from sheet rows, join them, and select the
leases that have reached their notice date.

All functions are lazy DataFrame transformations; nothing is collected.
Every window, group and join is scoped by ``portfolio_id``, so portfolios
never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bailwatch.functions.dates import is_valid_day_first, parse_day_first
from bailwatch.functions.leases import (AS_WRITTEN, Preset, due_by_code, due_by_label, lease_type,
                                        on_watchlist, preset as to_preset)
from bailwatch.functions.text import null_if_contains
from bailwatch.operators.fill import DEFAULT_BUCKET_BITS, fill_nulls
from bailwatch.operators.ordering import ordered_concat, rank_by_day
from bailwatch.session import store

LEASE_COLUMNS = ["portfolio_id", "row_no", "mandate_id", "tenant", "type_code", "end_date"]
JOINED_COLUMNS = ["portfolio_id", "row_no", "mandate_id", "type_code", "tenant", "address",
                  "end_date"]
WATCHLIST_COLUMNS = ["portfolio_id", "mandate_id", "lease_type", "tenant", "address", "end_date"]
TIE_BREAK = ["mandate_id", "lease_type", "tenant", "address"]


# ---------------------------------------------------------------- addresses

def null_noise_cells(sheet: DataFrame, noise: tuple[str, ...]) -> DataFrame:
    """Null out address cells containing report noise (page headers and, as
    written, the letters 'nan')."""
    return sheet.select("portfolio_id", "row_no",
                        null_if_contains("c1", noise).alias("c1"),
                        null_if_contains("c6", noise).alias("c6"))


def keyed_address_lines(sheet: DataFrame, p: Preset | str = AS_WRITTEN,
                        bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Address lines with the mandate they belong to and their ``line_range``.

    Noise cells are nulled, rows without an address line dropped, and each
    remaining line takes the last mandate number at or before it; lines
    before the first mandate are dropped. A mandate line whose own address
    cell is empty therefore loses its number, and its next lines join the
    previous mandate.
    """
    p = to_preset(p)
    rows = null_noise_cells(sheet, p.address_noise).where(F.col("c6").isNotNull())
    filled = fill_nulls(rows, {"mandate_id": "c1"}, partition_by="portfolio_id",
                        order_by="row_no", direction="forward", bucket_bits=bucket_bits, range_column="line_range")
    return (filled.where(F.col("mandate_id").isNotNull())
            .select("portfolio_id", "row_no", "mandate_id", "c6", "line_range"))


def address_book(sheet: DataFrame, p: Preset | str = AS_WRITTEN,
                 bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One address per ``(portfolio_id, mandate_id)``: its lines joined by one
    space in sheet order; separate blocks of one mandate merge."""
    lines = keyed_address_lines(sheet, p, bucket_bits)
    return ordered_concat(lines, ["portfolio_id", "mandate_id"], "c6", ["row_no"], " ",
                          alias="address", bucket_bits=bucket_bits, range_column="line_range")


# ------------------------------------------------------------------ leases

def keyed_dated(c0: str = "c0", c19: str = "c19") -> Column:
    return F.col(c0).isNotNull() & F.col(c19).isNotNull()


def register_rows(sheet: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Distinct register rows with ``tenant`` filled from the nearest row at
    or after each row naming one, and ``rejected`` true on every row of a
    portfolio holding a keyed row whose end date does not parse."""
    bad = keyed_dated() & ~is_valid_day_first("c19")
    return fill_nulls(sheet, {"tenant": "c3"}, partition_by="portfolio_id", order_by="row_no",
                      direction="backward", any_in_group={"rejected": bad},
                      bucket_bits=bucket_bits)


def lease_register(sheet: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per lease: keyed rows with an end date, of portfolios that are
    not rejected; end dates parsed day first."""
    rows = register_rows(sheet, bucket_bits)
    return (rows.where(keyed_dated() & ~F.col("rejected"))
            .select("portfolio_id", "row_no", F.col("c0").alias("mandate_id"), "tenant",
                    F.col("c17").alias("type_code"),
                    # guarded by the filter above, so a header row is never parsed
                    parse_day_first("c19").alias("end_date")))


def bad_date_rows(sheet: DataFrame) -> DataFrame:
    """Distinct keyed register rows whose end date is not a real d/M/yyyy date."""
    bad = sheet.where(keyed_dated() & ~is_valid_day_first("c19"))
    return bad.dropDuplicates(["portfolio_id", "row_no"])


def rejected_portfolios(sheet: DataFrame) -> DataFrame:
    """Portfolios whose run stops on an unparsable end date, with the first
    failing row, its value and the number of failing rows."""
    return (bad_date_rows(sheet).groupBy("portfolio_id")
            .agg(F.min("row_no").alias("first_row_no"),
                 F.min_by("c19", "row_no").alias("bad_value"),
                 F.count(F.lit(1)).alias("n_bad")))


# ------------------------------------------------------------ join, select

def join_lease_address(leases: DataFrame, book: DataFrame) -> DataFrame:
    """Attach each lease to its mandate's address (exact text keys); leases
    without an address are dropped."""
    return leases.join(book, ["portfolio_id", "mandate_id"], "inner").select(*JOINED_COLUMNS)


def leases_without_address(leases: DataFrame, book: DataFrame) -> DataFrame:
    return leases.join(book, ["portfolio_id", "mandate_id"], "left_anti").select(*LEASE_COLUMNS)


def addresses_without_lease(book: DataFrame, leases: DataFrame) -> DataFrame:
    mandates = leases.select("portfolio_id", "mandate_id")
    return book.join(mandates, ["portfolio_id", "mandate_id"], "left_anti")


def with_lease_type(joined: DataFrame, p: Preset | str = AS_WRITTEN) -> DataFrame:
    return joined.withColumn("lease_type", lease_type("type_code", to_preset(p)))


def expiry_watchlist(joined: DataFrame, as_of: Column, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """Leases that have reached their notice date on ``as_of``; no cut-off,
    so long-expired leases stay."""
    p = to_preset(p)
    kept = joined.where(on_watchlist("type_code", "end_date", as_of))
    return with_lease_type(kept, p).select(*WATCHLIST_COLUMNS)


def due_condition(p: Preset, as_of: Column, code: Column | str = "type_code",
                  end: Column | str = "end_date") -> Column:
    """Whether a joined lease is due on ``as_of`` under a preset."""
    if p.due_by_code:
        return due_by_code(code, end, as_of)
    return on_watchlist(code, end, as_of) & due_by_label(end, as_of)


def due_today(joined: DataFrame, as_of: Column, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """Leases whose alert falls exactly on ``as_of``.

    As written, the due rows are watchlist rows whose end date or end date
    minus 243 days is ``as_of``; commercial leases never qualify. Intended,
    the lease's own end date or notice date counts, watchlist or not.
    """
    p = to_preset(p)
    return with_lease_type(joined.where(due_condition(p, as_of)), p).select(*WATCHLIST_COLUMNS)


def sort_by_end_date(watchlist: DataFrame) -> DataFrame:
    """Watchlist rows numbered per portfolio, latest end date first, then
    mandate, type, tenant and address (nulls first). The watchlist is stored, as
    counting and numbering both read it."""
    return rank_by_day(store(watchlist, "watchlist"), ["portfolio_id"], "end_date", TIE_BREAK, rank="rank").select(
        *WATCHLIST_COLUMNS, "rank")


class LeaseModel:
    """The rebuilt tables of one set of sheets, shared by the queries."""

    def __init__(self, address_sheet: DataFrame, register_sheet: DataFrame,
                 p: Preset | str = AS_WRITTEN, bucket_bits: int = DEFAULT_BUCKET_BITS):
        self.address_sheet = address_sheet
        self.register_sheet = register_sheet
        self.preset = to_preset(p)
        self.bucket_bits = bucket_bits

    def address_book(self) -> DataFrame:
        return address_book(self.address_sheet, self.preset, self.bucket_bits)

    def leases(self) -> DataFrame:
        return lease_register(self.register_sheet, self.bucket_bits)

    def rejected(self) -> DataFrame:
        return rejected_portfolios(self.register_sheet)

    def joined(self) -> DataFrame:
        return join_lease_address(self.leases(), self.address_book())

    def watchlist(self, as_of: Column) -> DataFrame:
        return expiry_watchlist(self.joined(), as_of, self.preset)

    def due(self, as_of: Column) -> DataFrame:
        return due_today(self.joined(), as_of, self.preset)
