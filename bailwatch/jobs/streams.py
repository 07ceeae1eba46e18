"""Streaming jobs: the watchlist over streamed sheet rows, and the
per-portfolio messages over a stream of landing workbooks.

Each job runs its stream over all data available now (``availableNow``)
and returns the current result table. Its checkpoint and tables live in a
work folder named by the input and parameters, so running the job again
takes only files that arrived since, and never repeats or loses one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bailwatch.functions.html import MESSAGE_PARTS
from bailwatch.jobs import DEFAULT_AS_OF, DEFAULT_RECIPIENT, DEFAULT_SENDER
from bailwatch.session import work_folder
from bailwatch.streaming import landing, sheets


def watchlist_stream_from_sheets(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date = DEFAULT_AS_OF,
                                 work_dir: str | None = None) -> DataFrame:
    """The expiry watchlist kept current over streams of sheet rows."""
    root = work_dir or work_folder(spark, "streams/sheet_watchlist",
                                   scope=f"{tables_dir}|{as_of.isoformat()}")
    # a pattern that names one table: a single file or a folder of part files
    address, register = sheets.read_sheet_streams(spark, f"{tables_dir}/address_sheet[.]parquet",
                                                  f"{tables_dir}/register_sheet[.]parquet")
    return sheets.run_sheet_watchlist(spark, address, register, root, as_of)


def workbook_landing_stream(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT,
                            work_dir: str | None = None) -> DataFrame:
    """Each portfolio's message kept current as workbook exports land."""
    root = work_dir or work_folder(
        spark, "streams/landing",
        scope="|".join([tables_dir, as_of.isoformat(), sender, recipient, *MESSAGE_PARTS]))
    files = landing.read_file_table_stream(spark, f"{tables_dir}/workbook_files[.]parquet")
    return landing.run_landing_stream(spark, files, root, as_of, sender, recipient)
