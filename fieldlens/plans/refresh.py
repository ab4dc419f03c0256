"""Refresh jobs: rebuilding or merging the stored customer summary, and the
daily refresh that loads new files, replaces the hierarchy and reports.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.text import is_blank
from fieldlens.operators.quality import CHECKS
from fieldlens.operators.summary import label_summary, summarize_lines
from fieldlens.plans.loads import (
    SALES,
    load_sales_files,
    commit_snapshots,
    stage_snapshots,
    stored_sales,
)
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import SUMMARY_COLUMNS

SUMMARY = "customer_summary"
SUMMARY_LINES = "customer_summary_lines"
MERGES = "merges"  # in the metadata of customer_code: the merges that a stored summary holds
LINES_SCHEMA = "file_name string, line_no long, merge string"
# Bookkeeping kept beside the summary so it can be merged without a rebuild.
CY_VALUES = "_cy_values"
PAIR = ["customer_code", "salesman_code"]
SUM_COLS = ["total_l3s", "total_l6s", "total_cy", "total_ly", "total_ach_cy", "total_ach_ly"]


def _keyed(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("customer_code").isNotNull() & F.col("salesman_code").isNotNull()
                        & F.col("product_id").isNotNull())


def build_summary(sales: DataFrame, customers: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Summary rows (with the act_cy value count kept) from already-loaded sales lines."""
    sums = summarize_lines(_keyed(sales))
    labelled = label_summary(sums, customers, salesmen)
    return labelled.join(sums.select(*PAIR, CY_VALUES), PAIR)


def summary_refresh(sales: DataFrame, customers: DataFrame, salesmen: DataFrame,
                    as_of: str, wh: Warehouse) -> DataFrame:
    """Rebuild the stored summary as a whole, stamped with ``as_of``; returns it."""
    stamped = build_summary(sales, customers, salesmen).withColumn(
        "last_refresh", F.lit(as_of).cast("timestamp_ntz"))
    wh.replace(SUMMARY, stamped)
    return wh.read(SUMMARY).select(*SUMMARY_COLUMNS, "last_refresh")


def start_summary(lines: DataFrame, customers: DataFrame, salesmen: DataFrame, wh: Warehouse) -> None:
    """Store the summary of ``lines`` as the one that later merges add to."""
    _store_merge(build_summary(lines, customers, salesmen), lines, wh, [])


def _store_merge(merged: DataFrame, lines: DataFrame, wh: Warehouse, before: list[str]) -> None:
    """Store a summary that names the merges it holds, after listing the lines of the last one.

    A merge counts once a stored summary names it, so lines that a stopped job
    listed are merged by the next run.
    """
    merge = uuid.uuid4().hex
    wh.append(SUMMARY_LINES, lines.select("file_name", "line_no", F.lit(merge).alias("merge")), "merge")
    named = F.col("customer_code").alias("customer_code", metadata={MERGES: [*before, merge]})
    wh.replace(SUMMARY, merged.withColumn("customer_code", named))


def summary_upsert(new_lines: DataFrame, customers: DataFrame, salesmen: DataFrame,
                   wh: Warehouse) -> DataFrame:
    """Merge newly arrived lines into the stored summary.

    The summary is one that ``start_summary`` or an earlier merge stored;
    ``new_lines`` are loaded sales lines (trimmed, one per file and line).
    Lines already merged are skipped, so a file may arrive in parts or again.
    Only the (customer, salesman) pairs the
    new lines touch are recomputed: their stored totals and the new lines'
    totals are combined (sums and counts add, maxima take the larger), labels
    are looked up again, and every other stored row is carried over as it
    was.  The merged table is written as a new version that names its merges,
    so a rerun adds nothing.
    """
    merges = wh.read(SUMMARY).schema["customer_code"].metadata.get(MERGES, [])
    done = (wh.read_files(SUMMARY_LINES, LINES_SCHEMA).filter(F.col("merge").isin(merges))
            .select("file_name", "line_no"))
    fresh = new_lines.join(done, ["file_name", "line_no"], "left_anti")
    delta = summarize_lines(_keyed(fresh))
    old = wh.read(SUMMARY)
    touched = delta.select(*PAIR)
    old_touched = old.join(touched, PAIR, "left_semi").select(
        *PAIR, "supervisor_code", "route_code", *SUM_COLS, "cnt", CY_VALUES)
    combined = (old_touched.unionByName(delta)
                .groupBy(*PAIR)
                .agg(F.max("supervisor_code").alias("supervisor_code"),
                     F.max("route_code").alias("route_code"),
                     *[F.sum(c).cast("decimal(18,2)").alias(c) for c in SUM_COLS],
                     F.sum("cnt").cast("long").alias("cnt"),
                     F.sum(CY_VALUES).cast("long").alias(CY_VALUES)))
    relabelled = label_summary(combined, customers, salesmen).join(
        combined.select(*PAIR, CY_VALUES), PAIR)
    kept = old.join(touched, PAIR, "left_anti")
    cols = [*SUMMARY_COLUMNS, CY_VALUES]
    _store_merge(kept.select(*cols).unionByName(relabelled.select(*cols)), fresh, wh, merges)
    return wh.read(SUMMARY).select(*SUMMARY_COLUMNS)


def refresh_statistics(wh: Warehouse, database: str = "fieldlens") -> None:
    """Register the stored sales table in the session catalog and refresh its statistics."""
    if stored_sales(wh).isEmpty():
        return
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.sales_{hashlib.sha1(wh.batch_path(SALES).encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{wh.batch_path(SALES)}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")


def quality_counts(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The five quality checks over loaded lines and the given masters."""
    def code_counts(key: str, master: DataFrame, blank: str, orphan: str) -> DataFrame:
        per_code = sales.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stored = master.select(key).distinct().withColumn("_hit", F.lit(True))
        marked = per_code.join(stored, key, "left")
        return marked.select(
            F.stack(F.lit(2),
                    F.lit(blank), F.when(is_blank(key), F.col("n")).otherwise(0),
                    F.lit(orphan), F.when(F.col("_hit").isNull(), F.col("n")).otherwise(0))
            .alias("check", "n"))

    parts = (code_counts("customer_code", customers, CHECKS[0], CHECKS[1])
             .unionByName(code_counts("product_id", products, CHECKS[2], CHECKS[3])))
    sums = parts.groupBy("check").agg(F.sum("n").cast("long").alias("count"))
    names = customers.select(F.lit(CHECKS[4]).alias("check"), "customer").groupBy("check").agg(
        F.count_if(is_blank("customer")).alias("count"))
    every = sums.unionByName(names.select("check", F.col("count").cast("long")))
    labels = sales.sparkSession.createDataFrame([(c,) for c in CHECKS], "check string")
    return labels.join(every, "check", "left").select(
        "check", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def daily_refresh(feed: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
                  bsms: DataFrame, customers: DataFrame, products: DataFrame,
                  wh: Warehouse, as_of: str) -> DataFrame:
    """The daily refresh as one job; returns the (check, count) report.

    1. Validate and stage the three hierarchy snapshots (nothing replaced yet).
    2. Append every delivered file not yet committed, once, as its own batch;
       lines with a null customer, salesman or product code are quarantined.
    3. Replace salesmen, supervisors and bsms (ids restart at 1 in file order).
    4. Rebuild the stored customer summary, stamped with ``as_of``.
    5. Refresh the sales table's statistics.
    6. Report stored and quarantined row counts and the five quality checks.

    Every step is idempotent, so a second run, or a run resumed after a stop,
    leaves the same tables and report.
    """
    staged = stage_snapshots({"salesmen": salesmen, "supervisors": supervisors,
                              "bsms": bsms}, wh)
    load = load_sales_files(feed, wh)
    counts = commit_snapshots(staged, wh)
    sales = stored_sales(wh)
    stored_salesmen = wh.read("salesmen")
    summary_refresh(sales, customers, stored_salesmen, as_of, wh)
    refresh_statistics(wh)
    spark = wh.spark
    totals = spark.createDataFrame(
        [("sales_rows", load.stored_rows), ("salesmen_rows", counts["salesmen"]),
         ("supervisors_rows", counts["supervisors"]), ("bsms_rows", counts["bsms"]),
         ("quarantined_rows", load.quarantined_rows)],
        "check string, count bigint")
    return totals.unionByName(quality_counts(sales, customers, products))

