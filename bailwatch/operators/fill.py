"""Forward and backward fill that stays parallel inside one huge group.

A fill ("last non-null value at or before this row") is a running window
ordered by the row number of each sheet. Partitioning that window by sheet
alone would put a whole sheet in one task, and one sheet may hold a large
share of all rows. Instead the rows are cut into fixed ranges of row numbers
(buckets) and the fill runs as a segmented scan:

1. a running window inside each ``(sheet, bucket)`` fills what it can;
2. a per-bucket summary (the bucket's edge value) is aggregated map-side, a
   table ``rows / 2**bucket_bits`` rows long;
3. a window over the summaries carries the nearest edge value into each
   bucket, and a join on ``(sheet, bucket)`` fills the rows the bucket could
   not fill itself.

Only step 1 moves the rows; steps 2 and 3 move one row per bucket. The same
summary pass can compute sheet-wide flags ("does any row of this sheet fail a
check?") and hand them to every row at no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16
"""Rows per bucket are ``2**16``: large enough that most sheets are a single
bucket, small enough that a bucket sorts comfortably inside one task."""

_BUCKET = "_fill_bucket"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_nulls(df: DataFrame, columns: Mapping[str, Column | str], *,
               partition_by: str | Sequence[str], order_by: str,
               direction: str = "forward", inclusive: bool = True,
               strict: Sequence[str] = (),
               any_in_group: Mapping[str, Column] | None = None,
               bucket_bits: int = DEFAULT_BUCKET_BITS, dedupe: bool = True,
               range_column: str | None = None) -> DataFrame:
    """Add filled copies of ``columns`` (``{output name: source}``).

    ``direction='forward'`` takes the last non-null value at or before each
    row in ``order_by`` order; ``'backward'`` the first one at or after it.
    With ``inclusive=False`` the row itself is skipped (strictly before or
    after); ``strict`` names single output columns that skip it. Values never
    cross ``partition_by`` groups. ``any_in_group`` adds boolean columns that
    are true on every row of a group in which the condition holds for any
    row. ``dedupe`` keeps one row per
    ``(partition_by, order_by)``; repeated rows must be identical copies.
    ``range_column`` adds the range of ``2**bucket_bits`` positions a row stands
    in: rows already lie together by it, so grouping by it moves none of them.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    forward = direction == "forward"
    flags = dict(any_in_group or {})
    order = F.col(order_by)
    base_cols = list(df.columns)

    src = df.withColumn(_BUCKET, F.shiftright(order, bucket_bits))

    # 1. running window inside each bucket; the one shuffle of the rows.
    rows = src.repartition(*parts, _BUCKET)
    if dedupe:
        rows = rows.dropDuplicates(parts + [_BUCKET, order_by])
    within = Window.partitionBy(*parts, _BUCKET).orderBy(order.asc() if forward else order.desc())
    strict = set(strict)
    for name, source in columns.items():
        own = inclusive and name not in strict
        frame = within.rowsBetween(Window.unboundedPreceding, 0 if own else -1)
        rows = rows.withColumn(f"_local_{name}", F.last(_as_col(source), ignorenulls=True).over(frame))

    # 2. one summary row per bucket: its edge value and its flags.
    pick = F.max_by if forward else F.min_by
    aggs = []
    for name, source in columns.items():
        value = _as_col(source)
        aggs.append(pick(value, F.when(value.isNotNull(), order)).alias(f"_edge_{name}"))
    for name, cond in flags.items():
        aggs.append(F.bool_or(F.coalesce(cond, F.lit(False))).alias(f"_any_{name}"))
    summary = src.groupBy(*parts, _BUCKET).agg(*aggs)

    # 3. carry edge values across buckets and spread the flags.
    bucket_order = F.col(_BUCKET).asc() if forward else F.col(_BUCKET).desc()
    before = Window.partitionBy(*parts).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    carry = summary.select(
        *parts, _BUCKET,
        *[F.last(f"_edge_{name}", ignorenulls=True).over(before).alias(f"_carry_{name}")
          for name in columns],
        *[F.bool_or(f"_any_{name}").over(whole).alias(f"_all_{name}") for name in flags],
    )

    joined = rows.join(carry, parts + [_BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in base_cols],
        *[F.coalesce(F.col(f"_local_{name}"), F.col(f"_carry_{name}")).alias(name)
          for name in columns],
        *[F.coalesce(F.col(f"_all_{name}"), F.lit(False)).alias(name) for name in flags],
        *[F.col(_BUCKET).alias(name) for name in [range_column] if name],
    )


def dedupe_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; repeated rows are identical copies."""
    return df.dropDuplicates(list(keys))
