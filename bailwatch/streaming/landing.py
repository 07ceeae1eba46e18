"""Per-portfolio messages kept current while workbook exports land.

Workbook files arrive as a stream (a ``binaryFile`` stream of the landing
folder, or a stream of stored file listings). Each micro-batch adds its
classified workbooks to a catalog and rebuilds the portfolios it touched:
per portfolio and kind the workbook with the latest modification time is
chosen (ties to the smallest path), decoded, rebuilt and rendered, and the
portfolio's message is replaced. A file older than the one in use
leaves the choice, and so the message, unchanged; a portfolio still missing
a workbook keeps no message. The stream's checkpoint records which files
were taken, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bailwatch.jobs.workbooks import LandingRun
from bailwatch.sources import workbooks as wb
from bailwatch.sources.outbox import OUTBOX_COLUMNS, OUTBOX_SCHEMA
from bailwatch.sources.sheets import FILE_COLUMNS
from bailwatch.streaming import state

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
CATALOG_SCHEMA = f"portfolio_id string, kind string, {FILE_SCHEMA}, _bucket int"
CATALOG_BUCKETS = 64
"""Hash buckets of the catalog: a batch reads back only the buckets of the
portfolios it touched, pruned by folder. A stream keeps the number it started
with."""


def read_file_table_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of stored file listings (parquet with the binary-file
    columns) arriving in ``folder``, names matching ``name_glob`` if given."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_landing_stream(spark: SparkSession, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing under ``root``, with the columns of
    :func:`bailwatch.sources.workbooks.list_landing`."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(root)
    plain = F.regexp_replace(F.col("path"), r"^file:/*", "/")
    return files.select(plain.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def latest_copy_per_path(files: DataFrame) -> DataFrame:
    """One row per path: its latest delivery."""
    latest = F.max_by(F.struct(*[c for c in FILE_COLUMNS if c != "path"]),
                      F.col("modification_time"))
    return (files.groupBy("path").agg(latest.alias("_f"))
            .select("path", *[F.col(f"_f.{c}").alias(c) for c in FILE_COLUMNS if c != "path"]))


class LandingMessages:
    """Catalog and message table of one landing stream, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, sender: str,
                 recipient: str, preset: str = "as_written", buckets: int = CATALOG_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.as_of, self.sender, self.recipient, self.preset = as_of, sender, recipient, preset
        self.catalog_path = f"{self.root}/catalog"
        self.result_path = f"{self.root}/messages"
        self.checkpoint_path = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Catalog the batch's workbooks and rebuild the portfolios it touched."""
        classified = wb.discover(batch).select("portfolio_id", "kind", "path")
        arrived = state.store_batch(
            batch.join(classified, "path").select("portfolio_id", "kind", *FILE_COLUMNS),
            batch_id, self.catalog_path, self.buckets)
        # one small int for each bucket reaches the driver
        buckets = [r["_bucket"] for r in arrived.select("_bucket").distinct().collect()]
        if buckets:
            touched = state.touched_portfolios(arrived)
            catalog = (self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)
                       .where(F.col("_bucket").isin(buckets))
                       .join(touched, "portfolio_id", "left_semi"))
            files = latest_copy_per_path(catalog.select(*FILE_COLUMNS))
            run = LandingRun(self.spark, files, self.preset, choose=wb.latest_matching,
                             scratch_dir=f"{self.root}/scans/batch={batch_id}")
            messages = run.messages(self.as_of, self.sender, self.recipient)
            state.replace_portfolios(messages.select(*OUTBOX_COLUMNS), touched, self.result_path, self.buckets)

    def start(self, files_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (files_stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self) -> DataFrame:
        """The messages as of the batches processed so far."""
        return state.read_current(self.spark, self.result_path, OUTBOX_SCHEMA, OUTBOX_COLUMNS)


def run_landing_stream(spark: SparkSession, files_stream: DataFrame, root: str, as_of: dt.date,
                       sender: str, recipient: str, preset: str = "as_written") -> DataFrame:
    """Process every file not yet taken by the stream under ``root`` and
    return the current messages."""
    lm = LandingMessages(spark, root, as_of, sender, recipient, preset)
    query = lm.start(files_stream, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return lm.current()
