"""Kept fills: after any order of deliveries they equal a fill of the whole
sheet, and a late row has only its own range filled again."""

import random
from collections import Counter

import pytest

from bailwatch.jobs import sheet_views
from bailwatch.operators.fill import fill_nulls
from bailwatch.sources.kept_fill import KeptFill

SCHEMA = "portfolio_id string, row_no long, c1 string, c6 string"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_late_rows_refill_only_their_range(spark, tmp_path, direction):
    rng = random.Random(5)
    rows = [(p, i, f"{p}{i}" if rng.random() < 0.1 else None, f"line {i}") for p in "AB" for i in range(100)]
    rows += [("C", 3, None, None), ("C", 70, "only", None)]
    late = [r for r in rows if r[0] == "A" and 32 <= r[1] < 40]
    first = [r for r in rows if r not in late]
    kept = KeptFill(spark, str(tmp_path), "c1", ["c6"], direction, range_bits=4, folders=3)

    def check(held):
        whole = fill_nulls(spark.createDataFrame(held, SCHEMA), {"f": "c1"}, partition_by="portfolio_id", order_by="row_no",
                           direction=direction)
        assert _bag(kept.read("f")) == _bag(whole)

    assert kept.add(spark.createDataFrame(first + first[:9], SCHEMA)) == 7 + 7 + 2
    check(first)
    assert kept.add(spark.createDataFrame(late + first[:5], SCHEMA)) == 1
    check(rows)
    # a value that arrives late reaches the following ranges, which are not filled again
    assert kept.add(spark.createDataFrame([("C", 33, "between", "x")], SCHEMA)) == 1
    check([*rows, ("C", 33, "between", "x")])
    assert kept.add(spark.createDataFrame(rows, SCHEMA)) == 0
    assert kept.add(spark.createDataFrame([], SCHEMA)) == 0


def test_kept_fills_equal_the_direct_ones(spark, odd_tables, tmp_path):
    for kept, direct in ((sheet_views.kept_forward_fill, sheet_views.forward_fill),
                         (sheet_views.kept_backward_fill, sheet_views.backward_fill)):
        want = _bag(direct(spark, odd_tables))
        for _ in range(2):
            assert _bag(kept(spark, odd_tables, str(tmp_path / kept.__name__))) == want
