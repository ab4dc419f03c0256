"""Importing delivered CSV files into the stored tables.

The file name up to its first ``_`` says what a file holds.  The files of one
kind are read and checked together; only then is its table replaced, or
extended where it grows by files (sales).  Refused lines are stored with the
reason.  Sales lines are told apart by file and line number, so importing a file
again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.operators.quality import checked_rows
from fieldlens.operators.sales import KEY
from fieldlens.plans import loads
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import INPUT_SCHEMAS, TEXT_LIMITS
from fieldlens.sources.csv_records import typed_records, with_headers

#: Kind of file -> input table whose columns its header names.
KINDS = {"users": "app_users", "salesmen": "salesmen", "supervisors": "supervisors",
         "bsms": "bsms", "customers": "customers", "products": "products",
         "master": "master_extract", "sales": "sales_feed"}
REFUSED = "refused_csv_lines"
CHECKED = "file_name string, line_no long, act_cy decimal(18,2), reason string"


def _schema(kind: str) -> T.StructType:
    return T.StructType([f for f in INPUT_SCHEMAS[KINDS[kind]].fields
                         if f.name not in (*KEY, "received_at")])


def _checked(kind: str, rows: DataFrame) -> DataFrame:
    """Readable rows of one kind with the ``reason`` its loader would refuse them for."""
    if kind == "users":
        return loads.marked_users(rows)
    if kind in loads.SNAPSHOT_RULES:
        return loads.marked_snapshot(kind, rows)
    if kind in ("customers", "products"):
        limits = TEXT_LIMITS[kind]
        return checked_rows(rows, next(iter(limits)), limits)
    return rows.withColumn("reason", F.lit(None).cast("string"))


def _import_kind(kind: str, records: DataFrame, wh: Warehouse) -> DataFrame:
    """Store the good lines of one kind; returns ``CHECKED`` for all its lines."""
    rows = typed_records(records.filter(~F.col("is_header")), _schema(kind))
    if kind == "sales":
        loads.load_sales_files(rows, wh, report=False)
        files = records.select("file_name").distinct()
        stored = loads.stored_sales(wh).select(*KEY, "act_cy", F.lit(None).cast("string").alias("reason"))
        refused = loads.quarantined_sales(wh).select(*KEY, "act_cy", "reason")
        return stored.union(refused).join(files, "file_name", "left_semi")

    path = wh.path(f"_staging/{kind}-{uuid.uuid4().hex}")
    readable = F.col("reason").isNull()
    (_checked(kind, rows.filter(readable).drop("reason"))
     .unionByName(rows.filter(~readable)).write.parquet(path))
    checked = wh.spark.read.parquet(path)
    good = checked.filter(readable).drop("reason")
    if kind in loads.SNAPSHOT_RULES:
        good = loads.snapshot_rows(kind, good, KEY)
    elif kind == "master":
        good = loads.master_rows(good, KEY)
    else:
        good = good.drop(*KEY)
    wh.replace(kind, good)
    amount = "act_cy" if "act_cy" in checked.columns else F.lit(None).cast("decimal(18,2)").alias("act_cy")
    return checked.select(*KEY, amount, "reason")


def csv_import(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Import CSV files given line by line (file_name, line_no, text).

    Returns per file of a known kind: ``data_lines`` without the header, how many
    were ``stored`` and ``refused``, and ``total_cy``, the stored act_cy, which is
    null for kinds without it.  Tables of kinds without a file stay as they are.
    """
    spark = wh.spark
    kind = F.substring_index("file_name", "_", 1)
    path = wh.path(f"_staging/csv-{uuid.uuid4().hex}")
    (with_headers(lines.filter(F.contains("file_name", F.lit("_")) & kind.isin(*KINDS)))
     .withColumn("kind", kind).write.partitionBy("kind").parquet(path))
    records = spark.read.schema("file_name string, line_no long, text string, header array<string>, "
                                "is_header boolean, fields array<string>, kind string").parquet(path)
    delivered = {r["kind"] for r in records.select("kind").distinct().collect()}  # eight at most
    checked = spark.createDataFrame([], CHECKED)
    for name in KINDS:
        if name in delivered:
            checked = checked.union(_import_kind(name, records.filter(F.col("kind") == name), wh))

    refused = (records.select(*KEY, "kind", "text")
               .join(checked.filter(F.col("reason").isNotNull()).select(*KEY, "reason"), KEY))
    wh.write_files(REFUSED, refused)
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("reason").isNull()).alias("stored"),
        F.sum(F.when(F.col("reason").isNull(), F.col("act_cy"))).alias("cy"))
    with_amounts = [k for k in KINDS if "act_cy" in _schema(k).names]
    zero = F.lit(0).cast("long")
    return (records.filter("is_header").select("file_name", "kind").join(counts, "file_name", "left")
            .select("file_name", "kind", F.coalesce("data_lines", zero).alias("data_lines"),
                    F.coalesce("stored", zero).alias("stored"),
                    F.coalesce(F.col("data_lines") - F.col("stored"), zero).alias("refused"),
                    F.when(F.col("kind").isin(*with_amounts), F.coalesce("cy", F.lit(0)))
                    .cast("decimal(18,2)").alias("total_cy")))
