"""Streams fed file by file, out of order, with repeated files and
restarts, end with the batch result over the complete input."""

import datetime as dt
import glob
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF, DEFAULT_RECIPIENT, DEFAULT_SENDER
from bailwatch.jobs.leases import model
from bailwatch.sources.sheets import SheetTables
from bailwatch.streaming import sheets, state


def land(df, folder: Path, name: str, staging: Path) -> None:
    """Write ``df`` as one parquet file and move it into ``folder`` whole,
    as a producer hands files to a watched folder."""
    out = staging / name
    df.coalesce(1).write.parquet(str(out))
    (part,) = glob.glob(str(out / "part-*.parquet"))
    folder.mkdir(parents=True, exist_ok=True)
    shutil.move(part, folder / f"{name}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sheet_stream_ends_with_the_batch_watchlist(spark, small_tables, tmp_path):
    m = model(spark, small_tables)
    chunk = F.pmod(F.xxhash64("portfolio_id", "row_no"), F.lit(3))
    src, staging = tmp_path / "src", tmp_path / "staging"
    work = str(tmp_path / "work")

    def run():
        address, register = sheets.read_sheet_streams(
            spark, str(src / "address"), str(src / "register"), max_files_per_trigger=1)
        return sheets.run_sheet_watchlist(spark, address, register, work, DEFAULT_AS_OF)

    # first arrivals: chunks 2 and 0 of both sheets, chunk 0 twice
    for i, c in enumerate([2, 0, 0]):
        land(m.address_sheet.where(chunk == c), src / "address", f"a{i}", staging)
        land(m.register_sheet.where(chunk == c), src / "register", f"r{i}", staging)
    # the result in between depends on what has arrived; it is not compared
    run().count()
    full = rows(m.watchlist(F.lit(DEFAULT_AS_OF)))
    # the rest arrives after a restart, chunk 2 again
    for i, c in enumerate([1, 2], start=3):
        land(m.address_sheet.where(chunk == c), src / "address", f"a{i}", staging)
        land(m.register_sheet.where(chunk == c), src / "register", f"r{i}", staging)
    assert rows(run()) == full
    # nothing new: the result stays
    assert rows(run()) == full


def test_replayed_batch_replaces_its_rows(spark, small_tables, tmp_path):
    tables = SheetTables(spark, small_tables)
    batch = sheets.sheet_rows(tables.address_sheet, tables.register_sheet)
    watch = sheets.SheetWatchlist(spark, str(tmp_path), DEFAULT_AS_OF, buckets=4)
    watch.process(batch, 0)
    first = rows(watch.current())
    watch.process(batch, 0)
    assert watch.stored_rows().count() == batch.count()
    assert rows(watch.current()) == first == rows(model(spark, small_tables).watchlist(as_date(DEFAULT_AS_OF)))


def test_a_batch_replaces_only_its_portfolios(spark, tmp_path):
    path = str(tmp_path / "table")

    def put(rows, touched):
        state.replace_portfolios(spark.createDataFrame(rows, "portfolio_id string, n int"),
                                 spark.createDataFrame([(p,) for p in touched], "portfolio_id string"), path, 2)
        return rows_of(state.read_current(spark, path, "portfolio_id string, n int", ["portfolio_id", "n"]))

    def rows_of(df):
        return sorted(map(tuple, df.collect()))

    names = [f"agency {i}" for i in range(20)]
    first = [(name, i) for i, name in enumerate(names)]
    assert put(first, names) == sorted(first)
    # a changed portfolio, an emptied one and a new one
    assert put([("agency 3", 30), ("new", 1)], ["agency 3", "agency 4", "new"]) == sorted(
        [r for r in first if r[0] not in ("agency 3", "agency 4")] + [("agency 3", 30), ("new", 1)])
    assert put([], [*names, "new"]) == []
    assert len(list((tmp_path / "table").glob("*=*"))) <= 2
