"""Physical layout of stored tables for lookups.

Parquet has no indexes, but its per-row-group min/max statistics let a
reader skip everything outside a key range.  Range-partitioning on the
lookup key and sorting within partitions gives each file a narrow key range,
so a filter on the leading key reads a few files.  The sort keys always end
in unique columns, so a hot customer holding a large share of all lines is
split over several range partitions instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.plans.store import Warehouse

SALES_LAYOUT = ["customer_code", "salesman_code", "supervisor_code", "file_name", "line_no"]
SUMMARY_LAYOUT = ["salesman_code", "supervisor_code", "customer_code"]
# Rows per output file; keeps files near a row-group-friendly size.
MAX_RECORDS_PER_FILE = 2_000_000


def clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, keys: list[str], path: str) -> None:
    (clustered(df, keys).write.mode("overwrite")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path))


def layout_report(wh: Warehouse, name: str, key: str) -> DataFrame:
    """Per stored file: rows and the range of the leading key it holds."""
    df = wh.spark.read.parquet(wh.path(name))
    return (df.groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"),
                 F.max(key).alias("max_key"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("lookup_key"),
                    "file", "rows", "min_key", "max_key"))


def clustered_write(sales: DataFrame, summary: DataFrame, wh: Warehouse) -> DataFrame:
    """Store sales by customer and the summary by salesman; returns the layout report."""
    write_clustered(sales, SALES_LAYOUT, wh.path("sales_by_customer"))
    write_clustered(summary, SUMMARY_LAYOUT, wh.path("summary_by_salesman"))
    return (layout_report(wh, "sales_by_customer", "customer_code")
            .unionByName(layout_report(wh, "summary_by_salesman", "salesman_code")))
