"""Joins against per-group tables when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32

FREQUENT_ROWS = 1_000_000
"""Rows of one key from which :func:`spread_join` deals them to several tasks."""
SAMPLED_ROWS = 1024
"""One row in so many is looked at to find such keys."""


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                salt_from: Sequence[Column | str] | None = None,
                buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` when one key of ``big`` may hold a
    large share of its rows.

    Each ``big`` row gets a salt in ``[0, buckets)`` hashed from
    ``salt_from`` (deterministic, so a recomputed task gives the same rows);
    ``small`` is copied once per salt value. The join then runs on
    ``on + salt`` and a hot key spreads over ``buckets`` tasks. ``small``
    must hold at most a few rows per key. Supported: inner, left,
    left_semi, left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support {how!r}")
    keys = list(on)
    salt_cols = [F.col(c) if isinstance(c, str) else c for c in (salt_from or [])]
    if not salt_cols:
        salt_cols = [F.col(c) for c in big.columns if c not in keys]
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def spread_join(big: DataFrame, small: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner",
                frequent_rows: int = FREQUENT_ROWS, buckets: int = 2 * DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` when few keys, not known before, hold
    a large share of ``big`` and ``small`` is too large to copy.

    Only frequent keys are cut, by a hash of ``spread_by``, and only their rows of
    ``small`` are copied. They are found in a sample, which decides where rows
    meet and never which: the result is the plain join's. Supported: inner, left.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"spread_join does not support {how!r}")
    drawn = F.xxhash64(*spread_by)
    sampled = min(SAMPLED_ROWS, frequent_rows)
    frequent = (big.where(F.pmod(drawn, F.lit(sampled)) == 0).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= frequent_rows // sampled).select(key, F.lit(True).alias("_frequent")))

    def marked(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(frequent), key, "left")  # at most one key in frequent_rows rows

    salt = F.pmod(F.xxhash64(drawn), F.lit(buckets)).cast("int")
    dealt = marked(big).withColumn("_salt", F.when(F.col("_frequent"), salt).otherwise(0)).drop("_frequent")
    last = F.when(F.col("_frequent"), buckets - 1).otherwise(0)
    copies = marked(small).withColumn("_salt", F.explode(F.sequence(F.lit(0), last))).drop("_frequent")
    return dealt.join(copies, [key, "_salt"], how).drop("_salt")
