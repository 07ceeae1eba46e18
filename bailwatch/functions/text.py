"""Text cleaning and rendering expressions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bailwatch.session import ship_package

MISSING_TEXT = "nan"
"""How a missing cell reads once the export is cast to text."""

NULL_DISPLAY = "NaN"
"""How a missing value shows in a rendered table cell."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_to_text(c: Column | str) -> Column:
    """A cell as text, with a missing value as the three letters ``nan``."""
    return F.coalesce(_col(c).cast("string"), F.lit(MISSING_TEXT))


def contains_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """True when the text holds any of ``patterns`` (exact code points)."""
    col = _col(c)
    test = None
    for p in patterns:
        hit = col.contains(p)
        test = hit if test is None else (test | hit)
    return test if test is not None else F.lit(False)


def null_if_contains(c: Column | str, patterns: Iterable[str]) -> Column:
    """Null out a cell whose text contains any of ``patterns``.

    Matching is case-sensitive on exact code points, so a decomposed accent
    or another letter case does not match. Nulls stay null.
    """
    col = _col(c)
    patterns = list(patterns)
    if not patterns:
        return col
    return F.when(~contains_any(col, patterns), col)


def html_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for HTML cell text (``&`` first)."""
    col = _col(c)
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    col = F.replace(col, F.lit("<"), F.lit("&lt;"))
    return F.replace(col, F.lit(">"), F.lit("&gt;"))


def display_cell(c: Column | str) -> Column:
    """Escaped cell text, with a null shown as ``NaN``."""
    return F.coalesce(html_escape(c), F.lit(NULL_DISPLAY))


def name_key(text: str | None) -> str | None:
    """Comparison key of a name: NFC, white space runs made one space,
    trimmed, lower-cased. Case, spacing and accent encoding then agree."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@F.pandas_udf(StringType())
def _name_key_udf(texts: pd.Series) -> pd.Series:
    return texts.map(name_key, na_action="ignore")


def tenant_key(c: Column | str) -> Column:
    """Column form of :func:`name_key`.

    Spark has no Unicode normalization function, so this runs in an
    Arrow-batched pandas UDF; :func:`with_name_key` keeps most rows on the
    JVM.
    """
    ship_package()
    return _name_key_udf(_col(c))


# Characters Python's str.split() treats as white space, within Latin-1.
LATIN1_SPACE_RUN = r"[\t\n\x0B\x0C\r\x1C-\x1F \x85\xA0]+"
BEYOND_LATIN1 = r"[^\x00-\xFF]"


def latin1_name_key(c: Column | str) -> Column:
    """:func:`name_key` for text made of Latin-1 characters only, with
    built-in functions: such text is already in NFC (combining marks lie
    beyond Latin-1), and its lower case is the same in Java and Python."""
    return F.lower(F.trim(F.regexp_replace(_col(c), LATIN1_SPACE_RUN, " ")))


def with_name_key(df: DataFrame, source: str, key: str) -> DataFrame:
    """``df`` with column ``key`` = :func:`name_key` of column ``source``.

    Rows whose text is all Latin-1 (and null rows) are keyed by built-in
    expressions; only the text of the others, such as decomposed accents,
    passes through the pandas UDF, which sees null elsewhere. The input is
    read once.
    """
    plain = F.coalesce(~F.col(source).rlike(BEYOND_LATIN1), F.lit(True))
    others = tenant_key(F.when(~plain, F.col(source)))
    return df.withColumn(key, F.when(plain, latin1_name_key(source)).otherwise(others))


def _accented_letters() -> tuple[str, str]:
    """The lower-case accented Latin letters, and the plain letter of each."""
    plain = {chr(c): unicodedata.normalize("NFKD", chr(c))[0]
             for c in (*range(0xE0, 0x250), *range(0x1E00, 0x1F00)) if chr(c).islower()}
    plain = {letter: base for letter, base in plain.items() if base != letter and base.isascii()}
    return "".join(plain), "".join(plain.values())


def folded_text(c: Column | str) -> Column:
    """Lower-case text without accents or punctuation, white space single;
    the ligatures œ and æ read oe and ae."""
    text = F.regexp_replace(F.translate(F.lower(_col(c)), *_accented_letters()), r"\p{Mn}+", "")
    text = F.replace(F.replace(text, F.lit("œ"), F.lit("oe")), F.lit("æ"), F.lit("ae"))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
