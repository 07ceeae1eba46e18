"""Filled sheets that are kept and brought up to date when rows arrive late.

A sheet is cut into ranges of row numbers. ``rows`` holds each row with what its
own range says about it, and ``edges`` one row per range with the value that it
hands on to its neighbours. A late row therefore changes its own range and one
edge value, however long the sheet is. What a range takes from its neighbours is
looked up when the table is read.

Both tables are cut into folders by a hash of portfolio and range, so one large
portfolio spreads over all folders and an update reads and replaces only those
it touches. ``edges`` comes first: if an update fails before ``rows`` is
replaced, its rows still count as new, and running it again puts both right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.operators.fill import fill_nulls
from bailwatch.session import discard, store

DEFAULT_RANGE_BITS = 16
DEFAULT_FOLDERS = 256
ROW = ["portfolio_id", "row_no"]
RANGE = ["portfolio_id", "_range"]


class KeptFill:
    """The text column ``value`` of a sheet, filled ``forward`` or ``backward`` and kept under ``path``.

    The sheet's rows are named by ``portfolio_id, row_no``; ``others`` are further
    text columns to keep. The settings must stay the same for one path.
    """

    def __init__(self, spark: SparkSession, path: str, value: str, others: Sequence[str] = (), direction: str = "forward",
                 range_bits: int = DEFAULT_RANGE_BITS, folders: int = DEFAULT_FOLDERS):
        self.spark, self.path, self.value, self.direction = spark, path.rstrip("/"), value, direction
        self.columns, self.range_bits, self.folders = [*ROW, value, *others], range_bits, folders
        texts = ", ".join(f"`{c}` string" for c in (value, *others))
        self.schemas = {"rows": f"portfolio_id string, row_no bigint, {texts}, _own string, _range bigint, _folder int",
                        "edges": "portfolio_id string, _edge string, _range bigint, _folder int"}

    def _stored(self, name: str) -> DataFrame:
        path, schema = f"{self.path}/{name}", self.schemas[name]
        # makes the folder before the first update and adds nothing later
        self.spark.createDataFrame([], schema).write.mode("append").partitionBy("_folder").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _touched(self, name: str, placed: DataFrame) -> DataFrame:
        """What a table holds in the folders of ``placed``."""
        numbers = [r["_folder"] for r in placed.select("_folder").distinct().collect()]  # no more than there are folders
        return self._stored(name).where(F.col("_folder").isin(numbers))

    def _replace(self, name: str, ranges: DataFrame, new: DataFrame) -> None:
        """Make ``new`` all that a table holds of the given ranges."""
        after = store(new.unionByName(self._touched(name, ranges).join(ranges, RANGE, "left_anti")), f"kept_fill_{name}")
        (after.hint("rebalance", "_folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_folder").parquet(f"{self.path}/{name}"))
        discard(after)

    def add(self, sheet_rows: DataFrame) -> int:
        """Add rows, in any order; those already there change nothing. Returns
        how many ranges were filled again."""
        in_range = F.shiftright("row_no", self.range_bits)
        folder = F.pmod(F.xxhash64("portfolio_id", in_range), F.lit(self.folders)).cast("int")
        placed = sheet_rows.select(*self.columns, in_range.alias("_range"), folder.alias("_folder"))
        late = store(placed.join(self._touched("rows", placed).select(*ROW), ROW, "left_anti"), "kept_fill_late")
        ranges = store(late.select(*RANGE, "_folder").distinct(), "kept_fill_ranges")
        n_ranges = ranges.count()
        if n_ranges:
            there = self._touched("rows", ranges).drop("_own").join(ranges, RANGE, "left_semi")
            rows = store(fill_nulls(there.unionByName(late), {"_own": self.value}, partition_by=RANGE, order_by="row_no",
                                    direction=self.direction, bucket_bits=self.range_bits), "kept_fill_refilled")
            at_edge = F.max_by if self.direction == "forward" else F.min_by
            edge = at_edge(self.value, F.when(F.col(self.value).isNotNull(), F.col("row_no")))
            self._replace("edges", ranges, rows.groupBy(*RANGE, "_folder").agg(edge.alias("_edge")))
            self._replace("rows", ranges, rows)
            discard(rows)
        discard(late)
        discard(ranges)
        return n_ranges

    def read(self, filled: str) -> DataFrame:
        """All rows with the column ``filled``, as a fill of the whole sheet gives it."""
        handed = fill_nulls(self._stored("edges"), {"_handed": "_edge"}, partition_by="portfolio_id", order_by="_range",
                            direction=self.direction, inclusive=False)
        return self._stored("rows").join(handed.select(*RANGE, "_handed"), RANGE, "left").select(
            *self.columns, F.coalesce("_own", "_handed").alias(filled))
