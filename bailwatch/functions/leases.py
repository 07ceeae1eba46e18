"""Lease rules: type labels, notice dates and the day's triggers.

Every rule takes ``as_of`` as a Column, so the same expression serves a run
for one day (a literal) and a replay over many days (a column).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bailwatch.functions.text import MISSING_TEXT, cast_to_text

# The 18 lease type codes of the register export and their display labels,
# in the export's own order.
LEASE_TYPE_LABELS = {
    "0": "0 Code Civil ICC",
    "1": "1 Loi Quillot 3 ans",
    "2": "2 Loi Quillot 6 ans",
    "3": "3 Meublé",
    "4": "4 Commercial",
    "5": "5 Professionnel",
    "6": "6 Loi de 48",
    "7": "7 Bail de 6 ans",
    "8": "8 Bail Mehaignerie 3 ans",
    "9": "9 Bail Mehaignerie 8 ans",
    "A": "A Bail Mehaignerie 6 ans",
    "B": "B Bail Loi 06.07.89 3 ans",
    "C": "C Bail Loi 06.07.89 6 ans",
    "D": "D Bail Loi 07.89 3 ans 1/6",
    "E": "E Bail comm. Dg Non Revisable",
    "F": "F Bail SRU",
    "G": "G Bail Derog. (art L.145-5 cc)",
    "H": "H Code Civil IRL",
}

COMMERCIAL_CODE = "4"

# Notice offsets in whole days. Commercial leases are flagged three years
# less six months after their end (1095 - 182 days); all other leases eight
# months before it (243 days).
COMMERCIAL_NOTICE_DAYS = 913
STANDARD_NOTICE_DAYS = -243

# Noise found in address exports: repeated page headers, and the text a
# missing cell becomes once cast to text.
HEADER_NOISE = ("Indicatif", "Entré le")
ADDRESS_NOISE_AS_WRITTEN = HEADER_NOISE + (MISSING_TEXT,)


@dataclass(frozen=True)
class Preset:
    """A rule set for rebuilding and alerting.

    ``as_written`` keeps the established behaviour that existing outboxes
    were built with: 'nan' anywhere in an address line erases it, a missing
    type reads 'nan', the day's trigger compares the decoded label with the
    commercial code (so commercial leases are never due) and every message
    is sent. ``intended`` applies the rules as documented: only page-header
    noise is erased, a missing type stays missing, commercial leases alert at
    their end and notice dates, and a message goes out when something is due
    or on the first of the month.
    """

    name: str
    address_noise: tuple[str, ...]
    missing_type_as_text: bool
    due_by_code: bool
    always_send: bool


AS_WRITTEN = Preset("as_written", ADDRESS_NOISE_AS_WRITTEN, True, False, True)
INTENDED = Preset("intended", HEADER_NOISE, False, True, False)
PRESETS = {p.name: p for p in (AS_WRITTEN, INTENDED)}


def preset(name: str | Preset) -> Preset:
    if isinstance(name, Preset):
        return name
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown preset {name!r}; use one of {sorted(PRESETS)}") from None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_map() -> Column:
    pairs = []
    for code, label in LEASE_TYPE_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def is_known_code(code: Column | str) -> Column:
    return F.coalesce(_col(code).isin(list(LEASE_TYPE_LABELS)), F.lit(False))


def decode_lease_type(code: Column | str) -> Column:
    """Label of a code; whole value, case-sensitive; other values unchanged."""
    col = _col(code)
    return F.coalesce(F.try_element_at(label_map(), col), col)


def lease_type(code: Column | str, p: Preset) -> Column:
    """The displayed type under a preset: as written, a missing code first
    becomes the text 'nan'."""
    col = _col(code)
    return decode_lease_type(cast_to_text(col) if p.missing_type_as_text else col)


def is_commercial(code: Column | str) -> Column:
    """Exactly the commercial code; null, ' 4' or '4.0' are not."""
    return _col(code).eqNullSafe(COMMERCIAL_CODE)


def notice_days(code: Column | str) -> Column:
    return F.when(is_commercial(code), F.lit(COMMERCIAL_NOTICE_DAYS)).otherwise(
        F.lit(STANDARD_NOTICE_DAYS))


def notice_date(code: Column | str, end: Column | str) -> Column:
    """End date plus 913 days for a commercial lease, minus 243 otherwise."""
    return F.date_add(_col(end), notice_days(code))


def on_watchlist(code: Column | str, end: Column | str, as_of: Column) -> Column:
    """The lease has reached its notice date on ``as_of``."""
    return as_of >= notice_date(code, end)


def due_by_code(code: Column | str, end: Column | str, as_of: Column) -> Column:
    """``as_of`` is the end date or the notice date of the lease's own type."""
    end = _col(end)
    return (end == as_of) | (notice_date(code, end) == as_of)


def due_by_label(end: Column | str, as_of: Column) -> Column:
    """The trigger under the established rules: it compares the decoded label
    with the commercial code, which never matches, so every lease gets the
    standard rule."""
    end = _col(end)
    return (end == as_of) | (F.date_add(end, F.lit(STANDARD_NOTICE_DAYS)) == as_of)


def entered_on(code: Column | str, end: Column | str) -> Column:
    """First day the lease is on the watchlist: its notice date."""
    return notice_date(code, end)
