"""Delivered CSV files read back exactly: position binding, line numbers, null vs empty."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import functions as F

from fieldlens.sources.csv_files import (
    SALES_DAILY_FIELDS,
    SALES_FULL_FIELDS,
    numbered_lines,
    read_sales_files,
)
from fieldlens.sources.tables import table_scan

from conftest import data_dir

COLS = SALES_FULL_FIELDS


def write_files(rows, folder):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r
    for name, lines in by_file.items():
        fields = SALES_DAILY_FIELDS if name.startswith("sales_daily_") else SALES_FULL_FIELDS
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            # header names differ from the schema on purpose: binding is by position
            f.write(",".join(f"Col {i}" for i in range(len(fields))) + "\n")
            for n in sorted(lines):
                out = []
                for c in fields:
                    v = lines[n][c]
                    if v is None:
                        out.append("")
                    elif isinstance(v, str):
                        out.append('"' + v.replace('"', '""') + '"')
                    else:
                        out.append(str(v))
                f.write(",".join(out) + "\n")


def test_sales_files_round_trip(spark):
    table = table_scan(spark, data_dir("sf0.001"), "sales_feed")
    rows = [r.asDict() for r in table.dropDuplicates(["file_name", "line_no"]).collect()]
    folder = tempfile.mkdtemp(prefix="csv-")
    write_files(rows, folder)
    got = read_sales_files(spark, folder, received_at="2026-01-01 00:00:00")
    assert got.filter(F.col("reason").isNotNull()).count() == 0
    actual = sorted(tuple(r[c] for c in ["file_name", "line_no", *COLS]) for r in got.collect())
    expected = []
    for r in rows:
        daily = r["file_name"].startswith("sales_daily_")
        vals = [None if daily and c in ("l3s", "l6s") else r[c] for c in COLS]
        expected.append((r["file_name"], r["line_no"], *vals))
    assert actual == sorted(expected)


def test_unreadable_amounts_and_missing_fields_have_a_reason(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "sales_daily_1.csv"), "w") as f:
        # Made-up lines: a good one, a damaged amount, an empty amount, a missing field.
        f.write("header\nC,S,P,V,R,2025-01-01,1.5,2,3,4\nC,S,P,V,R,2025-01-01,12x.5,2,3,4\n"
                "C,S,P,V,R,2025-01-01,,2,3,4\nC,S,P,V,R,2025-01-01,1,2,3\n")
    got = {r["line_no"]: (r["customer_code"], r["reason"])
           for r in read_sales_files(spark, folder).collect()}
    assert got == {2: ("C", None), 3: ("C", "unreadable value"), 4: ("C", None),
                   5: ("C", "expected 10 fields")}


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "big.txt"), "w") as f:
        for i in range(1, 200_001):
            f.write(f"line {i:07d} " + "x" * 40 + "\n")
    with open(os.path.join(folder, "small.txt"), "w") as f:
        f.write("a\nb\nc\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 20))
    try:
        lines = numbered_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.filter(F.col("file_name") == "big.txt").filter(
            F.col("value") != F.concat(F.lit("line "), F.lpad(F.col("line_no").cast("string"), 7, "0"),
                                       F.lit(" " + "x" * 40)))
        assert bad.count() == 0
        assert lines.filter(F.col("file_name") == "big.txt").count() == 200_000
        assert sorted((r.line_no, r.value) for r in lines.filter("file_name = 'small.txt'").collect()) \
            == [(1, "a"), (2, "b"), (3, "c")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
