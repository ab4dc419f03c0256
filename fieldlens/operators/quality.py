"""Data-quality checks: orphans, blank keys, master constraints, counts,
sizes and freshness.

Checks against a master table first reduce the sales lines to their distinct
codes (a map-side partial aggregate), test those few codes against the
master, and only go back to line level where lines must be listed.  The
large line table is never shuffled against the master for a count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.dates import parse_sale_date
from fieldlens.functions.text import is_blank, trim_ws
from fieldlens.operators.sales import trimmed_lines
from fieldlens.plans.numbering import number_small
from fieldlens.schemas import TEXT_LIMITS
from fieldlens.sources.tables import table_path

CHECKS = ["Blank Customer Code", "No Customer Match", "Blank Product ID",
          "No Product Match", "Blank Customer Name"]


def _orphans(feed: DataFrame, master: DataFrame, key: str) -> DataFrame:
    lines = trimmed_lines(feed, [key])
    codes = lines.select(key).distinct()
    stored = master.select(key).distinct()
    missing = codes.join(stored, key, "left_anti")
    return lines.join(missing, lines[key].eqNullSafe(missing[key]), "left_semi")


def orphan_customers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose trimmed customer code equals no stored customer code (null included)."""
    return _orphans(feed, customers, "customer_code").select("file_name", "line_no",
                                                              "customer_code")


def orphan_products(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose trimmed product id equals no stored product id (null included)."""
    return _orphans(feed, products, "product_id").select("file_name", "line_no", "product_id")


def _code_counts(lines: DataFrame, master: DataFrame, key: str,
                 blank_label: str, orphan_label: str) -> DataFrame:
    per_code = lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stored = master.select(key).distinct().withColumn("_hit", F.lit(True))
    marked = per_code.join(stored, key, "left")
    blank = F.col(key).isNull() | (F.col(key) == "")
    return marked.agg(
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias(blank_label),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0))
        .alias(orphan_label))


def quality_report(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Five (check, count) rows over distinct sales lines and the customer master."""
    lines = trimmed_lines(feed, ["customer_code", "product_id"])
    cust = _code_counts(lines, customers, "customer_code", CHECKS[0], CHECKS[1])
    prod = _code_counts(lines, products, "product_id", CHECKS[2], CHECKS[3])
    names = customers.agg(F.count_if(is_blank("customer")).alias(CHECKS[4]))

    def rows(df: DataFrame, labels: Sequence[str]) -> DataFrame:
        parts = ", ".join(f"'{c}', `{c}`" for c in labels)
        return df.selectExpr(f"stack({len(labels)}, {parts}) as (check, count)")

    out = rows(cust, CHECKS[:2]).unionByName(rows(prod, CHECKS[2:4])).unionByName(
        rows(names, CHECKS[4:]))
    return out.select("check", F.col("count").cast("long"))


def blank_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, count) of values that are null or empty after trimming, one scan."""
    agg = df.agg(*[F.count_if(is_blank(c)).alias(c) for c in cols])
    parts = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {parts}) as (column, count)")


def checked_rows(df: DataFrame, key: str, limits: dict[str, int],
                 not_null: Sequence[str] = ()) -> DataFrame:
    """Rows with the first primary key, NOT NULL or text-length rule they break.

    ``reason`` is blank_key, duplicate_key (every row of a repeated trimmed
    key), null:COLUMN, too_long:COLUMN or null for a good row.
    """
    trimmed = trim_ws(key)
    dups = (df.select(trimmed.alias("_k")).filter(F.col("_k") != "")
            .groupBy("_k").count().filter(F.col("count") > 1)
            .select("_k", F.lit(True).alias("_dup")))
    marked = df.withColumn("_k", trimmed).join(dups, "_k", "left")
    reason = F.when(trimmed.isNull() | (trimmed == ""), F.lit("blank_key"))
    reason = reason.when(F.col("_dup").isNotNull(), F.lit("duplicate_key"))
    for c in not_null:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null:{c}"))
    for c, n in limits.items():
        reason = reason.when(F.char_length(c) > n, F.lit(f"too_long:{c}"))
    return marked.withColumn("reason", reason).drop("_k", "_dup")


def constraint_check(df: DataFrame, key: str, limits: dict[str, int],
                     not_null: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows by :func:`checked_rows`; rejected ones carry ``reason``."""
    checked = checked_rows(df, key, limits, not_null)
    return (checked.filter(F.col("reason").isNull()).drop("reason"),
            checked.filter(F.col("reason").isNotNull()))


def dimension_constraint_check(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every (table_name, key_value, reason) violation of the master tables' rules."""
    def violations(df: DataFrame, table: str, key: str) -> DataFrame:
        limits = TEXT_LIMITS[table]
        trimmed = trim_ws(key)
        blank = df.filter(trimmed.isNull() | (trimmed == "")).select(
            F.col(key).alias("key_value"), F.lit("blank_key").alias("reason"))
        dup_keys = (df.select(trimmed.alias("_k")).filter(F.col("_k") != "")
                    .groupBy("_k").count().filter(F.col("count") > 1).select("_k"))
        dups = (df.withColumn("_k", trimmed).join(dup_keys, "_k", "left_semi")
                .select(F.col(key).alias("key_value"), F.lit("duplicate_key").alias("reason")))
        longs = [df.filter(F.char_length(c) > n).select(
                     F.col(key).alias("key_value"), F.lit(f"too_long:{c}").alias("reason"))
                 for c, n in limits.items()]
        out = blank.unionByName(dups)
        for part in longs:
            out = out.unionByName(part)
        return out.select(F.lit(table).alias("table_name"), "key_value", "reason")

    return (violations(customers, "customers", "customer_code")
            .unionByName(violations(products, "products", "product_id")))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table, 0 for an empty one."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_sizes(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> DataFrame:
    """Rows and stored megabytes per table, most rows first.

    Sizes come from the data files' own metadata (``_metadata.file_size``),
    rows from the files' contents; megabytes are rounded to 2 decimals.
    """
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(tables_dir, name))
        per_file = (df.select(F.col("_metadata.file_path").alias("f"),
                              F.col("_metadata.file_size").alias("b"))
                    .groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("b").alias("b")))
        parts.append(per_file.agg(F.sum("rows").alias("row_count"),
                                  F.sum("b").alias("bytes"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                             F.round(F.coalesce("bytes", F.lit(0)) / F.lit(1024.0 * 1024.0), 2)
                             .alias("megabytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ranked = number_small(out, [F.col("row_count").desc(), F.col("table_name")], "rank")
    return ranked.select(F.col("rank").cast("int"), "table_name", "row_count", "megabytes")


def data_freshness(feed: DataFrame, as_of: str) -> DataFrame:
    """Latest parsable sales day, its age in days at ``as_of`` and fresh/stale.

    Empty when no line has a parsable day.  Future days give a negative age
    and count as fresh.
    """
    last = feed.agg(F.max(parse_sale_date("day_date")).alias("last_date"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("last_date"))
    return (last.filter(F.col("last_date").isNotNull())
            .select("last_date", age.cast("int").alias("age_days"),
                    F.when(age <= 1, F.lit("fresh")).otherwise(F.lit("stale")).alias("status")))
