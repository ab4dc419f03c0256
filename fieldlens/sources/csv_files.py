"""Delivered CSV files: explicit schemas, columns bound by position, line numbers kept.

Files are read as text so every record keeps its file name and its line
number inside the file, which the loaders use as the record's key.  Line
numbers are recovered without a shuffle: within one file split the lines
come in order with consecutive ``monotonically_increasing_id`` values, and
the lines of earlier splits of the same file are counted in a small
per-split table (one row per split, joined back; adaptive execution
broadcasts it once its real size is known).  Records are then
parsed with ``from_csv`` against the explicit schema, by position, so a
header with other names, or no names at all, changes nothing.  Lines end
at LF (a CR inside a quoted value stays part of it; a CR right before the
LF is dropped).  Records must not span lines.

The header (line 1) is skipped.  A line whose field count differs from the
schema, or that holds a value its column cannot take, is kept with a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.schemas import INPUT_SCHEMAS

# Field order of the delivered sales files; daily files have no l3s and l6s.
SALES_FULL_FIELDS = ["customer_code", "salesman_code", "product_id", "supervisor_code",
                     "route_code", "day_date", "ach_cy", "ach_ly", "l3s", "l6s", "act_cy",
                     "act_ly"]
SALES_DAILY_FIELDS = ["customer_code", "salesman_code", "product_id", "supervisor_code",
                      "route_code", "day_date", "ach_cy", "ach_ly", "act_cy", "act_ly"]
# Doubled quotes escape a quote.  An unquoted empty field is null and a quoted
# empty field ("") is the empty string; the NUL null marker keeps the two apart.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000",
               "columnNameOfCorruptRecord": "_unread"}
# A comma outside double quotes (quotes are doubled inside quoted fields).
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, value): every text line of every file under ``path``."""
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.regexp_replace("value", "\r$", "").alias("value"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id")))
    splits = (raw.groupBy("file_name", "_block")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + F.lit(1)
    return (raw.join(splits, ["file_name", "_block"])
            .select("file_name", line_no.alias("line_no"), "value"))


def parse_records(lines: DataFrame, fields: list[str], schema: T.StructType) -> DataFrame:
    """Parse CSV text lines into ``fields`` (by position) typed as in ``schema``."""
    types = {f.name: f.dataType for f in schema.fields}
    ddl = ", ".join(f"`{f}` {types[f].simpleString()}" for f in fields) + ", `_unread` string"
    n_fields = F.size(F.split(F.col("value"), FIELD_SPLIT))
    parsed = lines.withColumn("_r", F.from_csv(F.col("value"), ddl, CSV_OPTIONS))
    reason = F.when(n_fields != len(fields), F.lit(f"expected {len(fields)} fields")).when(
        F.col("_r._unread").isNotNull(), F.lit("unreadable value"))
    return parsed.select("file_name", "line_no", *[F.col(f"_r.{f}").alias(f) for f in fields],
                         reason.alias("reason"))


def csv_ingest(spark: SparkSession, path: str, fields: list[str],
               schema: T.StructType) -> DataFrame:
    """Records of every CSV file under ``path`` after its header line."""
    lines = numbered_lines(spark, path).filter(F.col("line_no") > 1)
    return parse_records(lines, fields, schema)


def read_sales_files(spark: SparkSession, path: str, received_at: str | None = None) -> DataFrame:
    """Delivered sales files as sales-feed rows.

    Files named ``sales_daily_*`` have the ten daily fields, every other
    file the twelve fields of the full export; l3s and l6s are null where a
    file lacks them.  ``received_at`` stamps the load time (defaults to now).
    """
    schema = INPUT_SCHEMAS["sales_feed"]
    lines = numbered_lines(spark, path).filter(F.col("line_no") > 1)
    daily = F.col("file_name").startswith("sales_daily_")
    full = parse_records(lines.filter(~daily), SALES_FULL_FIELDS, schema)
    day = parse_records(lines.filter(daily), SALES_DAILY_FIELDS, schema).withColumns(
        {"l3s": F.lit(None).cast("decimal(18,2)"), "l6s": F.lit(None).cast("decimal(18,2)")})
    stamp = (F.lit(received_at).cast("timestamp_ntz") if received_at
             else F.localtimestamp())
    cols = [f.name for f in schema.fields if f.name != "received_at"]
    return (full.unionByName(day).withColumn("received_at", stamp)
            .select(*cols, "received_at", "reason"))
