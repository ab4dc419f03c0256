"""Reading the input tables.

Every input table is a Parquet dataset named ``<name>.parquet`` inside a
tables folder.  Reads use the explicit schemas of :mod:`fieldlens.schemas`,
and a column list prunes the scan so only those columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldlens.schemas import INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, tables_dir: str, name: str,
               cols: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, all columns or just ``cols``."""
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*cols) if cols else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).sales_feed``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table_scan(self.spark, self.tables_dir, name)

    def scan(self, name: str, cols: Sequence[str] | None = None) -> DataFrame:
        return table_scan(self.spark, self.tables_dir, name, cols)
