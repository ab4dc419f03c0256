"""Loading jobs: delivered sales files, hierarchy snapshots, the wide master
extract, the user list and the customer and product masters.

Every loader validates first and writes afterwards: rejected rows go to a
quarantine table with a reason, accepted rows replace or extend the stored
table.  Running a loader again with the same input leaves the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.text import trim_ws
from fieldlens.operators.quality import dimension_constraint_check
from fieldlens.operators.sales import KEY, by_file, staged_lines
from fieldlens.plans.numbering import number_rows
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import (
    MASTER_COLUMNS,
    QUARANTINE_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
    STORED_SCHEMAS,
    TEXT_LIMITS,
)

SALES, SALES_QUARANTINE, SALES_FILES = "sales", "sales_quarantine", "sales_files"
FILE_LOG_SCHEMA = "file_name string, loaded_at timestamp"


# ---------------------------------------------------------------- sales files

@dataclass
class SalesLoad:
    files: int
    stored_rows: int
    quarantined_rows: int


def load_sales_files(feed: DataFrame, wh: Warehouse, report: bool = True) -> SalesLoad:
    """Add every delivered line that is not stored yet to the sales table, once.

    Lines are de-duplicated per (file_name, line_no), trimmed and checked;
    bad lines go to the quarantine table with a reason.  What is stored is told
    by line, looking only at the files that the feed holds, so a file may arrive
    in parts, in one run or in many, and a redelivery, a rerun or a run resumed
    after a stop adds nothing twice.  With ``report`` the stored and quarantined
    tables are counted afterwards.
    """
    spark = wh.spark
    if wh.has_batches(SALES) or wh.has_batches(SALES_QUARANTINE):
        files = feed.select("file_name").distinct()
        stored = (stored_sales(wh).select(*KEY)
                  .union(quarantined_sales(wh).select(*KEY)).join(files, "file_name", "left_semi"))
        lines = by_file(staged_lines(feed).join(stored, KEY, "left_anti"))
    else:
        lines = staged_lines(feed, ranged=True)
    # Staged under a new name each time: the split into stored and quarantined
    # rows reads a written table, and a stopped run leaves nothing in the way.
    staged_path = wh.path(f"_staging/{SALES}-{uuid.uuid4().hex}")
    lines.write.parquet(staged_path)
    staged = spark.read.schema(QUARANTINE_SCHEMA).parquet(staged_path)
    bad = staged.filter(F.col("reason").isNotNull())
    wh.append(SALES_QUARANTINE, bad, "file_name")
    wh.append(SALES, staged.filter(F.col("reason").isNull()).drop("reason"), "file_name")
    batch = staged.select("file_name").distinct().withColumn("loaded_at", F.current_timestamp())
    wh.append(SALES_FILES, batch)
    if not report:
        return SalesLoad(-1, -1, -1)
    return SalesLoad(batch.count(), stored_sales(wh).count(), quarantined_sales(wh).count())


def stored_sales(wh: Warehouse) -> DataFrame:
    """The stored sales table with its columns in declared order."""
    return wh.read_files(SALES, SALES_SCHEMA).select(*SALES_COLUMNS)


def quarantined_sales(wh: Warehouse) -> DataFrame:
    """Delivered lines that could not be stored, with the reason."""
    return wh.read_files(SALES_QUARANTINE, QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- snapshots

SNAPSHOT_RULES = {
    # table: (code column, code columns trimmed, stored columns after id)
    "salesmen": ("salesman_code", ["salesman_code", "assigned_sup"],
                 ["salesman_code", "salesman", "assigned_sup", "route_code", "tgt", "act_cy",
                  "pct_tgt"]),
    "supervisors": ("supervisor_code", ["supervisor_code", "assigned_bsm"],
                    ["supervisor_code", "supervisor", "route_code", "assigned_bsm", "tgt",
                     "act_cy", "pct_tgt"]),
    "bsms": ("bsm_code", ["bsm_code"],
             ["bsm_code", "branch_manager", "sector", "branch", "tgt", "act_cy", "pct_tgt"]),
}


def marked_snapshot(name: str, rows: DataFrame) -> DataFrame:
    """Rows of a hierarchy snapshot with the ``reason`` they are refused for, or null.

    A row is accepted when its trimmed code is non-empty and at most the
    declared length.
    """
    code = SNAPSHOT_RULES[name][0]
    t = trim_ws(code)
    return rows.withColumn("reason", F.when(t.isNull() | (t == ""), F.lit("blank_code"))
                           .when(F.char_length(t) > TEXT_LIMITS[name][code],
                                 F.lit(f"too_long:{code}")))


def snapshot_rows(name: str, accepted: DataFrame, order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Accepted rows as they are stored: trimmed code columns and ``id`` 1..n in file
    order; pct_tgt is copied, never recomputed."""
    _, trims, stored = SNAPSHOT_RULES[name]
    numbered = number_rows(accepted.withColumns({c: trim_ws(c) for c in trims}), order, "id")
    return numbered.select(F.col("id").cast("long"), *stored)


def validate_snapshot(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows as stored, rejected rows with a reason) of a hierarchy snapshot."""
    marked = marked_snapshot(name, rows)
    return (snapshot_rows(name, marked.filter(F.col("reason").isNull()).drop("reason")),
            marked.filter(F.col("reason").isNotNull()))


def stage_snapshots(snapshots: dict[str, DataFrame], wh: Warehouse) -> dict[str, DataFrame]:
    """Validate every given snapshot and write the accepted rows to staging.

    Rejected rows are stored in ``<name>_quarantine`` with their reason.
    Nothing stored is replaced yet.
    """
    staged = {}
    for name, rows in snapshots.items():
        accepted, rejected = validate_snapshot(name, rows)
        stage = wh.path(f"_staging/{name}")
        accepted.write.mode("overwrite").parquet(stage)
        wh.replace(f"{name}_quarantine", rejected)
        staged[name] = wh.spark.read.parquet(stage)
    return staged


def commit_snapshots(staged: dict[str, DataFrame], wh: Warehouse) -> dict[str, int]:
    """Replace each stored snapshot by its staged copy; returns stored row counts."""
    counts = {}
    for name, df in staged.items():
        wh.replace(name, df)
        counts[name] = wh.read(name).count()
    return counts


def replace_snapshots(snapshots: dict[str, DataFrame], wh: Warehouse) -> dict[str, int]:
    """Validate every given snapshot, then replace them; returns stored row counts.

    All snapshots are validated and staged before any stored table is
    replaced, so a bad input leaves the old tables in place.
    """
    return commit_snapshots(stage_snapshots(snapshots, wh), wh)


# ---------------------------------------------------------------- master extract

def master_rows(extract: DataFrame, order: Sequence[str] = ("line_no",)) -> DataFrame:
    """The wide extract as the master table: ids in file order, four codes trimmed."""
    trimmed = extract.withColumns({c: trim_ws(c) for c in
                                   ("supervisor_code", "salesman_code", "route_code",
                                    "customer_code")})
    numbered = number_rows(trimmed, order, "id")
    return numbered.select(F.col("id").cast("long"), *MASTER_COLUMNS[1:])


def master_ids(extract: DataFrame) -> DataFrame:
    """(line_no, id) only: the cheap way to number the extract before a lookup."""
    return number_rows(extract.select("line_no"), ["line_no"], "id")


def load_master(extract: DataFrame, wh: Warehouse) -> int:
    """Replace the master table; returns its row count."""
    wh.replace("master", master_rows(extract))
    return wh.read("master").count()


# ---------------------------------------------------------------- users

def marked_users(app_users: DataFrame) -> DataFrame:
    """User rows with the ``reason`` they are refused for, or null.

    Refused: blank or over-long code, null or over-long name or role, and
    every row whose stored code occurs more than once.
    """
    lim = TEXT_LIMITS["users"]
    dup = (app_users.groupBy("user_code").count().filter(F.col("count") > 1)
           .select("user_code", F.lit(True).alias("_dup")))
    t = trim_ws("user_code")
    reason = (F.when(t.isNull() | (t == ""), F.lit("blank_code"))
              .when(F.char_length("user_code") > lim["user_code"], F.lit("too_long:user_code"))
              .when(F.col("user_name").isNull(), F.lit("null_user_name"))
              .when(F.char_length("user_name") > lim["user_name"], F.lit("too_long:user_name"))
              .when(F.col("role").isNull(), F.lit("null_role"))
              .when(F.char_length("role") > lim["role"], F.lit("too_long:role"))
              .when(F.col("_dup").isNotNull(), F.lit("duplicate_code")))
    return app_users.join(dup, "user_code", "left").withColumn("reason", reason).drop("_dup")


def validate_users(app_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) user rows; values are stored exactly as given."""
    marked = marked_users(app_users)
    cols = ("user_code", "user_name", "role")
    return (marked.filter(F.col("reason").isNull()).select(*cols),
            marked.filter(F.col("reason").isNotNull()).select(*cols, "reason"))


def load_users(app_users: DataFrame, wh: Warehouse) -> int:
    """Validate, then replace the users table; returns the loaded row count."""
    accepted, rejected = validate_users(app_users)
    stage = wh.path("_staging/users")
    accepted.write.mode("overwrite").parquet(stage)
    wh.replace("users_quarantine", rejected)
    wh.replace("users", wh.spark.read.parquet(stage))
    return wh.read("users").count()


# ---------------------------------------------------------------- masters

def load_dimensions(customers: DataFrame, products: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Store customers and products minus every row with a constraint violation."""
    bad = dimension_constraint_check(customers, products)
    counts = {}
    for name, df, key in (("customers", customers, "customer_code"),
                          ("products", products, "product_id")):
        rejected = bad.filter(F.col("table_name") == name).select(
            F.col("key_value").alias(key), "reason")
        kept = df.join(rejected.select(key).distinct(), df[key].eqNullSafe(rejected[key]),
                       "left_anti")
        wh.replace(f"{name}_quarantine", df.join(rejected, key))
        wh.replace(name, kept)
        counts[name] = wh.read(name).count()
    return counts


def define_tables(wh: Warehouse, reset: bool = False) -> list[str]:
    """Create every stored snapshot table with its declared schema.

    With ``reset`` existing tables are recreated empty, the sales lines, their
    quarantine and the file log included.
    """
    for name in (SALES, SALES_QUARANTINE, SALES_FILES) if reset else ():
        wh.reset_batches(name)
    names = list(STORED_SCHEMAS)
    for name in names:
        wh.define(name, STORED_SCHEMAS[name], reset)
    return names
