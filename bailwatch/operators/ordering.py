"""Ordered concatenation and ranking that do not sort a huge group in one task.

Lease tables are ordered latest end date first and then by a tie-break. End
dates span a bounded calendar, so a group can be cut by day: each
``(group, day)`` chunk is ordered on its own, and only the per-day chunks
(at most one per calendar day) meet in the final per-group step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_PREFIX = r"(?s)^[^1-9]{0,20}.{0,4}"
"""What of the tie-break cuts a day into ranges: four characters from the first
digit other than 0. Padded or lettered numbers begin alike and differ only there.
Texts in order have such beginnings in order, since where one ends depends only
on the characters before it."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _order_sql(cols: Sequence[str], descending: bool = False) -> str:
    direction = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return ", ".join(f"{_quote(c)} {direction}" for c in cols)


def ordered_concat(df: DataFrame, group_by: Sequence[str], value: str, order_by: Sequence[str],
                   sep: str = " ", alias: str | None = None, count_alias: str | None = None,
                   descending: bool = False, bucket_bits: int | None = None,
                   range_column: str | None = None) -> DataFrame:
    """One row per group: ``value`` joined by ``sep`` in ``order_by`` order.

    Nulls are skipped; equal values are kept. With ``bucket_bits`` (and one
    ascending integer ``order_by`` column, such as a row number) the group
    is cut into ranges of ``2**bucket_bits`` positions: each range is joined
    on its own, and only the range texts, in range order, meet in the final
    step, so a huge group is not sorted in one task. ``range_column`` names the
    column that already holds these ranges, if ``df`` has one.
    """
    sep_sql = "'" + sep.replace("\\", "\\\\").replace("'", "\\'") + "'"
    name = alias or value
    if bucket_bits is not None:
        if len(order_by) != 1 or descending:
            raise ValueError("bucketed concatenation orders by one ascending integer column")
        keys = list(group_by)
        bucket = (F.col(range_column) if range_column else F.shiftright(F.col(order_by[0]), bucket_bits)).alias("_range")
        ranges = df.groupBy(*keys, bucket).agg(
            F.expr(f"listagg({_quote(value)}, {sep_sql}) WITHIN GROUP "
                   f"(ORDER BY {_order_sql(order_by)})").alias("_chunk"),
            F.count(F.col(value)).alias("_n"))
        aggs = [F.expr(f"listagg(_chunk, {sep_sql}) WITHIN GROUP (ORDER BY _range)").alias(name)]
        if count_alias:
            aggs.append(F.sum("_n").alias(count_alias))
        return ranges.groupBy(*keys).agg(*aggs)
    agg = F.expr(f"listagg({_quote(value)}, {sep_sql}) WITHIN GROUP "
                 f"(ORDER BY {_order_sql(order_by, descending)})").alias(name)
    aggs = [agg]
    if count_alias:
        aggs.append(F.count(F.col(value)).alias(count_alias))
    return df.groupBy(*group_by).agg(*aggs)


def chunked_concat(df: DataFrame, group_by: Sequence[str], value: str, day: str,
                   tie_break: Sequence[str], alias: str = "joined",
                   count_alias: str | None = None,
                   distinct: Mapping[str, str] | None = None) -> DataFrame:
    """Concatenate ``value`` per group, latest ``day`` first, then by
    ``tie_break`` ascending (nulls first), without a separator. ``distinct``
    (``{output name: column}``) counts the different values of columns.

    Runs in two aggregation steps: per ``(group, day)`` then per group over
    the day chunks.
    """
    per_day = df.groupBy(*group_by, day).agg(
        F.expr(f"listagg({_quote(value)}, '') WITHIN GROUP "
               f"(ORDER BY {_order_sql(tie_break)})").alias("_chunk"),
        F.count(F.lit(1)).alias("_n"),
        *[F.collect_set(c).alias(f"_set_{name}") for name, c in (distinct or {}).items()])
    aggs = [F.expr(f"listagg(_chunk, '') WITHIN GROUP (ORDER BY {_quote(day)} DESC)").alias(alias)]
    if count_alias:
        aggs.append(F.sum("_n").alias(count_alias))
    for name in distinct or {}:
        values = F.array_distinct(F.flatten(F.collect_list(f"_set_{name}")))
        aggs.append(F.size(values).cast("bigint").alias(name))
    return per_day.groupBy(*group_by).agg(*aggs)


def running_total_by_day(df: DataFrame, group_by: Sequence[str], day: str, tie_break: Sequence[str],
                         value: Column, total: str = "total", facts: DataFrame | None = None) -> DataFrame:
    """``value`` summed up to and including each row of its group: latest
    ``day`` first, then ``tie_break`` ascending with nulls first. The first
    ``tie_break`` column is text.

    A day is cut further by how that text begins, so no task sorts a whole day
    of a large group. Rows are summed inside each such range. What comes before
    it is known from the ranges' sums: over the ranges of its day, and over the
    days, a table no longer than the calendar.

    ``facts`` has one row for each value of the first group column; its other
    columns are added to the rows it knows, and the rest are dropped. They come
    with the sums, so the rows are not moved for them. ``df`` is read twice: store
    it first when it is costly.
    """
    groups = list(group_by)
    in_day, in_range = [*groups, day], [*groups, day, "_range"]
    tie = [F.col(c).asc_nulls_first() for c in tie_break]
    order = Window.partitionBy(*in_range).orderBy(*tie).rowsBetween(Window.unboundedPreceding, 0)
    ranges = df.withColumn("_range", F.coalesce(F.regexp_extract(tie_break[0], RANGE_PREFIX, 0), F.lit("")))
    summed = ranges.withColumn("_upto", F.sum(value).over(order))
    sums = ranges.groupBy(*in_range).agg(F.sum(value).alias("_n"))

    def sum_before(keys: Sequence[str], order: Column) -> Column:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(before), F.lit(0))

    days = sums.groupBy(*in_day).agg(F.sum("_n").alias("_n")).select(
        *in_day, sum_before(groups, F.col(day).desc_nulls_last()).alias("_days_before"))
    if facts is not None:
        days = days.join(facts, groups[0])
    offsets = sums.select(*in_range, sum_before(in_day, F.col("_range").asc()).alias("_before"))
    return (summed.join(offsets.join(days, in_day), in_range)
            .withColumn(total, F.col("_days_before") + F.col("_before") + F.col("_upto"))
            .drop("_upto", "_before", "_days_before", "_range"))


def rank_by_day(df: DataFrame, group_by: Sequence[str], day: str, tie_break: Sequence[str],
                rank: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... per group, in the order of :func:`running_total_by_day`."""
    return running_total_by_day(df, group_by, day, tie_break, F.lit(1), rank).withColumn(rank, F.col(rank).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no full sort runs.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
