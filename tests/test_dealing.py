"""Work dealt to tasks: workbooks by size, and the rows of one day by how their mandates begin."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bailwatch.operators.ordering import RANGE_PREFIX, running_total_by_day


def test_a_day_of_alike_mandates_is_cut_into_many_ranges(spark):
    rng = random.Random(4)
    mandates = [f"{rng.choice(['', '00', 'MANDAT-'])}{rng.randrange(60000):0{rng.choice([1, 9])}d}" for _ in range(3000)]
    mandates += ["", "0", "000", "M", "MANDAT-", "é7", "\n12345", "x" * 50, "x" * 49 + "1", None]
    rows = [("P", 1, m, rng.choice(["a", "b", None])) for m in mandates]
    rows += [("P", 2, "x", None), ("Q", 1, "y", "b"), ("Q", 1, "y", "b")]
    df = spark.createDataFrame(rows, "p string, day int, mandate string, tenant string")
    sizes = Counter(r[0] for r in df.select(F.regexp_extract("mandate", RANGE_PREFIX, 0)).collect())
    assert len(sizes) > 1000 and max(sizes.values()) < 100
    got = running_total_by_day(df, ["p"], "day", ["mandate", "tenant"], F.lit(1), "rank").collect()

    def order(r):
        return (-r[1], *[(v is not None, v or "") for v in r[2:4]])

    for p in "PQ":
        ours = sorted((r for r in got if r["p"] == p), key=lambda r: r["rank"])
        assert [tuple(r[c] for c in df.columns) for r in ours] == sorted((r for r in rows if r[0] == p), key=order)
        assert [r["rank"] for r in ours] == list(range(1, len(ours) + 1))
