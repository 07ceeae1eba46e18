"""Generic DataFrame operators that stay parallel when one group is huge."""

from bailwatch.operators.fill import fill_nulls
from bailwatch.operators.joins import salted_join
from bailwatch.operators.ordering import chunked_concat, ordered_concat, rank_by_day, top_k

__all__ = ["chunked_concat", "fill_nulls", "ordered_concat", "rank_by_day", "salted_join", "top_k"]
