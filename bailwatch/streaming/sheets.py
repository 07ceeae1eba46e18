"""The expiry watchlist kept current while sheet rows stream in.

Address and register rows arrive as append-only streams, in any order and
possibly twice. Rebuilding a portfolio needs all of its rows (fills run in
sheet order, a bad date rejects the whole portfolio), so each micro-batch
appends its rows to a row store and rebuilds only the portfolios it
touched, from their stored rows, replacing their rows of the watchlist.
Copies of a row collapse in the rebuild, which treats rows equal in
``(portfolio_id, row_no)`` as one. The stream's checkpoint records which
source files were taken; a batch replayed after a restart writes its own
folder of the store and the same watchlist rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bailwatch.functions.dates import as_date
from bailwatch.plans.leases import WATCHLIST_COLUMNS, LeaseModel
from bailwatch.sources.sheets import ADDRESS_COLUMNS, ADDRESS_SCHEMA, REGISTER_COLUMNS, REGISTER_SCHEMA
from bailwatch.streaming import state

SHEET_ROW_SCHEMA = ("sheet string, portfolio_id string, row_no bigint, c0 string, c1 string, "
                    "c3 string, c6 string, c17 string, c19 string")
WATCHLIST_SCHEMA = ("portfolio_id string, mandate_id string, lease_type string, tenant string, "
                    "address string, end_date date")
ADDRESS, REGISTER = "address", "register"
STORE_BUCKETS = 64
"""Hash buckets of the row store: a batch reads back only the buckets of
the portfolios it touched, pruned by folder. Large portfolio sets want more;
a stream keeps the number it started with."""


def sheet_rows(address: DataFrame, register: DataFrame) -> DataFrame:
    """Both sheets' rows in one frame, tagged by sheet."""
    def tagged(df: DataFrame, sheet: str) -> DataFrame:
        cols = [F.lit(sheet).alias("sheet")]
        for name, dtype in (f.split() for f in SHEET_ROW_SCHEMA.split(", ")[1:]):
            cols.append(F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name))
        return df.select(*cols)

    return tagged(address, ADDRESS).unionByName(tagged(register, REGISTER))


class SheetWatchlist:
    """Row store and watchlist table of one stream, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, preset: str = "as_written",
                 buckets: int = STORE_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.preset = preset
        self.rows_path = f"{self.root}/rows"
        self.result_path = f"{self.root}/watchlist"
        self.checkpoint_path = f"{self.root}/checkpoint"

    def stored_rows(self, buckets: list[int] | None = None) -> DataFrame:
        rows = self.spark.read.schema(f"{SHEET_ROW_SCHEMA}, _bucket int").parquet(self.rows_path)
        return rows.where(F.col("_bucket").isin(buckets)) if buckets is not None else rows

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's rows and rebuild the portfolios it touched."""
        arrived = state.store_batch(batch, batch_id, self.rows_path, self.buckets)
        touched = state.touched_portfolios(arrived)
        # one small int for each bucket reaches the driver
        buckets = [r["_bucket"] for r in arrived.select("_bucket").distinct().collect()]
        rows = self.stored_rows(buckets).join(touched, "portfolio_id", "left_semi")
        address = rows.where(F.col("sheet") == ADDRESS).select(*ADDRESS_COLUMNS)
        register = rows.where(F.col("sheet") == REGISTER).select(*REGISTER_COLUMNS)
        watchlist = LeaseModel(address, register, self.preset).watchlist(as_date(self.as_of))
        state.replace_portfolios(watchlist, touched, self.result_path, self.buckets)

    def start(self, address_stream: DataFrame, register_stream: DataFrame,
              available_now: bool = True) -> StreamingQuery:
        writer = (sheet_rows(address_stream, register_stream).writeStream
                  .foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self) -> DataFrame:
        """The watchlist as of the batches processed so far."""
        return state.read_current(self.spark, self.result_path, WATCHLIST_SCHEMA,
                                  WATCHLIST_COLUMNS)


def parquet_stream(spark: SparkSession, folder: str, schema: str, name_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files arriving in ``folder`` (those whose
    names match ``name_glob``, when given)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_sheet_streams(spark: SparkSession, address_folder: str, register_folder: str,
                       address_glob: str | None = None, register_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """File streams of the two sheets' parquet rows."""
    return (parquet_stream(spark, address_folder, ADDRESS_SCHEMA, address_glob,
                           max_files_per_trigger),
            parquet_stream(spark, register_folder, REGISTER_SCHEMA, register_glob,
                           max_files_per_trigger))


def run_sheet_watchlist(spark: SparkSession, address: DataFrame, register: DataFrame, root: str,
                        as_of: dt.date, preset: str = "as_written") -> DataFrame:
    """Process every sheet row not yet taken by the streams ``address`` and
    ``register`` (checkpointed under ``root``) and return the current
    watchlist."""
    sw = SheetWatchlist(spark, root, as_of, preset)
    query = sw.start(address, register, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sw.current()
