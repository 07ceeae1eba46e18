"""Date parsing and display expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day first, one or two digits for day and month, four for the year, nothing
# else around them.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

DASH_FORMAT = "dd-MM-yyyy"
"""Display format of end dates in the watchlist table."""

SLASH_FORMAT = "dd/MM/yyyy"
"""Display format of the source file date."""

ISO_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Strict ``d/M/yyyy`` parse: null unless the text has exactly that
    shape and names a real calendar date (``31/02/2021`` gives null)."""
    col = _col(c)
    return F.when(col.rlike(DAY_MONTH_YEAR), F.try_to_date(col, "d/M/yyyy"))


def is_valid_day_first(c: Column | str) -> Column:
    """True when :func:`parse_day_first` gives a date; false for null text."""
    return F.coalesce(parse_day_first(c).isNotNull(), F.lit(False))


def parse_date_lenient(c: Column | str) -> Column:
    """Day-first ``d/M/yyyy`` or ISO ``yyyy-MM-dd`` text as a date, anything
    else null. Never fails."""
    col = _col(c)
    iso = F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
    return F.coalesce(parse_day_first(col), iso)


def format_dash(c: Column | str) -> Column:
    return F.date_format(_col(c), DASH_FORMAT)


def format_slash(c: Column | str) -> Column:
    return F.date_format(_col(c), SLASH_FORMAT)


def format_iso(c: Column | str) -> Column:
    return F.date_format(_col(c), ISO_FORMAT)


def as_date(value) -> Column:
    """A date literal or column; strings are read as ISO dates."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("date")
    return F.lit(value)
