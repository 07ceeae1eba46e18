"""Sheet tables: one row per sheet row, with the portfolio and row number.

``address_sheet``  (portfolio_id, row_no, c1, c6): columns B and G of the
address export. ``register_sheet`` (portfolio_id, row_no, c0, c3, c17, c19):
columns A, D, R and T of the lease register. ``provenance`` (portfolio_id,
source_path, source_date): the register workbook behind each portfolio.
Rows may be stored out of order and some twice; ``row_no`` carries the order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ADDRESS_COLUMNS = ("portfolio_id", "row_no", "c1", "c6")
REGISTER_COLUMNS = ("portfolio_id", "row_no", "c0", "c3", "c17", "c19")
PROVENANCE_COLUMNS = ("portfolio_id", "source_path", "source_date")
FILE_COLUMNS = ("path", "modification_time", "length", "content")

ADDRESS_SCHEMA = "portfolio_id string, row_no bigint, c1 string, c6 string"
REGISTER_SCHEMA = ("portfolio_id string, row_no bigint, c0 string, c3 string, "
                   "c17 string, c19 string")
PROVENANCE_SCHEMA = "portfolio_id string, source_path string, source_date date"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one parquet table, keeping only ``columns`` (pruned at the scan)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


@dataclass
class SheetTables:
    """Lazily read sheet tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def _portfolio_rows(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        # a row without a portfolio only marks an emptied folder of a loaded table
        return read_table(self.spark, self.tables_dir, name, columns).where(F.col("portfolio_id").isNotNull())

    @property
    def address_sheet(self) -> DataFrame:
        return self._portfolio_rows("address_sheet", ADDRESS_COLUMNS)

    @property
    def register_sheet(self) -> DataFrame:
        return self._portfolio_rows("register_sheet", REGISTER_COLUMNS)

    @property
    def provenance(self) -> DataFrame:
        return self._portfolio_rows("provenance", PROVENANCE_COLUMNS)

    @property
    def workbook_files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "workbook_files", FILE_COLUMNS)
