"""Uploaded customer workbooks held as cell grids.

A grid row is (file_name, sheet_name, sheet_no, row_no, cells); row 1 of a
sheet holds the headers.  Every step joins each data row to its own sheet's
header row (one row per sheet) and works on the cell arrays with built-in
higher-order functions, so sheets of any size and any number of files are
processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.numbers import leading_decimal
from fieldlens.functions.text import trim_ws

REQUIRED = ["CustomerCode", "CustomerName", "Sales"]
ACCEPTED_EXTENSIONS = (".xlsx", ".xls")
SHEET_KEY = ["file_name", "sheet_no"]


def _headers(grid: DataFrame) -> DataFrame:
    return grid.filter(F.col("row_no") == 1).select(*SHEET_KEY, F.col("cells").alias("headers"))


def _non_empty_row() -> F.Column:
    return F.exists("cells", lambda c: c.isNotNull() & (c != F.lit("")))


def grid_to_records(grid: DataFrame) -> DataFrame:
    """Header-keyed records of every non-empty data row of every sheet.

    Headers are trimmed (null as ''); when two headers are equal the
    rightmost column wins; a cell beyond the row's end is null.
    """
    heads = _headers(grid).withColumn(
        "headers", F.transform("headers", lambda h: F.coalesce(trim_ws(h), F.lit(""))))
    rows = grid.filter((F.col("row_no") > 1) & _non_empty_row())
    joined = rows.join(heads, SHEET_KEY)
    n = F.size("headers")
    idx = F.sequence(F.lit(1), n)
    # keep header position i only when no later position holds the same header
    keep = F.filter(idx, lambda i: ~F.array_contains(
        F.slice("headers", i + 1, n - i), F.element_at("headers", i)))
    record = F.map_from_entries(F.transform(keep, lambda i: F.struct(
        F.element_at("headers", i).alias("key"),
        F.try_element_at("cells", i).alias("value"))))
    return joined.select(*SHEET_KEY, "row_no", F.when(n > 0, record).alias("record")) \
        .filter(F.col("record").isNotNull())


def _required_positions(headers: F.Column) -> dict[str, F.Column]:
    low = F.transform(headers, lambda h: F.lower(h))
    return {name: F.array_position(low, F.lit(name.lower())) for name in REQUIRED}


def required_columns(grid: DataFrame) -> DataFrame:
    """Per file with a first-sheet header row: the required column names it lacks."""
    heads = _headers(grid.filter(F.col("sheet_no") == 1))
    low = F.transform("headers", lambda h: F.lower(h))
    missing = F.filter(F.array(*[F.lit(n) for n in REQUIRED]),
                       lambda n: ~F.coalesce(F.array_contains(low, F.lower(n)), F.lit(False)))
    return heads.select("file_name", missing.alias("missing"))


def _extension_ok() -> F.Column:
    name = F.lower(F.col("file_name"))
    ok = F.lit(False)
    for ext in ACCEPTED_EXTENSIONS:
        ok = ok | name.endswith(ext)
    return ok


def upload_rows(grid: DataFrame) -> DataFrame:
    """Cleaned customer rows of every first sheet, with the file's rejection reason.

    Columns: file_name, row_no, customer_code, customer_name, sales, reason
    (null for files that are accepted).  Files without a surviving row come
    back as a single row with null row_no and their reason.
    """
    first = grid.filter(F.col("sheet_no") == 1)
    heads = _headers(first)
    pos = _required_positions(F.col("headers"))
    heads = heads.select("file_name", *[p.alias(f"_{n}") for n, p in pos.items()])
    files = first.select("file_name").distinct().join(heads, "file_name", "left")
    cols_ok = F.lit(True)
    for n in REQUIRED:
        cols_ok = cols_ok & F.coalesce(F.col(f"_{n}") > 0, F.lit(False))
    data = first.filter((F.col("row_no") > 1) & _non_empty_row()).select(
        "file_name", "row_no", "cells")

    def cell(name: str) -> F.Column:
        at = F.col(f"_{name}").cast("int")
        return F.when(at > 0, F.try_element_at("cells", at))

    rows = (data.join(heads, "file_name")
            .withColumns({"_code": cell("CustomerCode"), "_name": cell("CustomerName"),
                          "_sales": cell("Sales")})
            .filter(F.col("_code").isNotNull() & (F.col("_code") != "")
                    & F.col("_name").isNotNull() & (F.col("_name") != ""))
            .select("file_name", "row_no",
                    trim_ws("_code").alias("customer_code"),
                    trim_ws("_name").alias("customer_name"),
                    leading_decimal("_sales").alias("sales")))
    surviving = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    verdict = (files.join(surviving, "file_name", "left")
               .select("file_name",
                       F.when(~_extension_ok(), F.lit("wrong_extension"))
                       .when(~cols_ok, F.lit("missing_columns"))
                       .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("no_rows"))
                       .alias("reason")))
    accepted = rows.join(verdict.filter(F.col("reason").isNull()), "file_name")
    rejected = verdict.filter(F.col("reason").isNotNull()).select(
        "file_name", F.lit(None).cast("int").alias("row_no"),
        F.lit(None).cast("string").alias("customer_code"),
        F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("double").alias("sales"), "reason")
    return accepted.select("file_name", "row_no", "customer_code", "customer_name", "sales",
                           "reason").unionByName(rejected)


def upload_import(grid: DataFrame) -> DataFrame:
    """Rows of accepted uploads: file_name, row_no, customer_code, customer_name, sales."""
    return (upload_rows(grid).filter(F.col("reason").isNull())
            .select("file_name", F.col("row_no").cast("int"), "customer_code",
                    "customer_name", "sales"))


def rejected_uploads(grid: DataFrame) -> DataFrame:
    """(file_name, reason) of every rejected upload."""
    return upload_rows(grid).filter(F.col("reason").isNotNull()).select("file_name", "reason")


def upload_stats(imported: DataFrame) -> DataFrame:
    """Per accepted file: row count (not distinct customers) and total sales."""
    return imported.groupBy("file_name").agg(F.count(F.lit(1)).alias("customers"),
                                             F.sum("sales").alias("total_sales"))
