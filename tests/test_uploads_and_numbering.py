"""Spreadsheet grids, upload cleaning, and distributed row numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fieldlens.operators import uploads
from fieldlens.plans.numbering import number_rows

GRID = "file_name string, sheet_name string, sheet_no int, row_no int, cells array<string>"


def grid(spark, rows):
    return spark.createDataFrame(rows, GRID)


def test_grid_to_records(spark):
    g = grid(spark, [
        ("a.xlsx", "S", 1, 1, [" Code ", "Name", "Code", None]),
        ("a.xlsx", "S", 1, 2, ["1", "x", "2"]),
        ("a.xlsx", "S", 1, 3, [None, "", None]),
        ("a.xlsx", "S", 1, 4, ["0"]),
        ("b.xlsx", "S", 1, 1, ["Only", "Header"]),
    ])
    got = {(r.file_name, r.row_no): r.record for r in uploads.grid_to_records(g).collect()}
    assert set(got) == {("a.xlsx", 2), ("a.xlsx", 4)}
    assert got[("a.xlsx", 2)] == {"Code": "2", "Name": "x", "": None}
    assert got[("a.xlsx", 4)] == {"Code": None, "Name": None, "": None}


def test_required_columns(spark):
    g = grid(spark, [
        ("a.csv", "S", 1, 1, ["customercode", "SALES", "x"]),
        ("b.xlsx", "S", 1, 1, [" CustomerCode", "CustomerName", "Sales"]),
        ("c.xlsx", "S", 1, 1, ["CUSTOMERCODE", "customername", "Sales"]),
        ("c.xlsx", "T", 2, 1, ["nothing"]),
    ])
    got = dict(uploads.required_columns(g).collect())
    assert got == {"a.csv": ["CustomerName"], "b.xlsx": ["CustomerCode"], "c.xlsx": []}


def test_upload_import_rules(spark):
    g = grid(spark, [
        ("ok.XLSX", "S", 1, 1, ["Sales", "CustomerName", "CustomerCode", "customercode"]),
        ("ok.XLSX", "S", 1, 2, ["1,234.50", " Shop ", " C1 ", "ignored"]),
        ("ok.XLSX", "S", 1, 3, ["12.5abc", "Shop", "0", None]),
        ("ok.XLSX", "S", 1, 4, ["3e3", "  ", "C3", None]),
        ("ok.XLSX", "S", 1, 5, [".5", "", "C4", None]),
        ("ok.XLSX", "S", 1, 6, [None, None, None, None]),
        ("ok.XLSX", "S", 1, 7, ["-7", "Shop", "C1", None]),
        ("ok.XLSX", "S", 2, 2, ["9", "Other sheet", "C9", None]),
        ("bad.csv", "S", 1, 1, ["Sales", "CustomerName", "CustomerCode"]),
        ("bad.csv", "S", 1, 2, ["1", "n", "c"]),
        ("miss.xls", "S", 1, 1, ["Sales", "CustomerName"]),
        ("miss.xls", "S", 1, 2, ["1", "n"]),
        ("empty.xlsx", "S", 1, 1, ["Sales", "CustomerName", "CustomerCode"]),
        ("blank.xlsx", "S", 1, 1, ["Sales", "CustomerName", "CustomerCode"]),
        ("blank.xlsx", "S", 1, 2, ["5", "", "C1"]),
    ])
    rows = {(r.file_name, r.row_no): (r.customer_code, r.customer_name, r.sales)
            for r in uploads.upload_import(g).collect()}
    assert rows == {("ok.XLSX", 2): ("C1", "Shop", 1.0), ("ok.XLSX", 3): ("0", "Shop", 12.5),
                    ("ok.XLSX", 4): ("C3", "", 3000.0), ("ok.XLSX", 7): ("C1", "Shop", -7.0)}
    reasons = dict(uploads.rejected_uploads(g).collect())
    assert reasons == {"bad.csv": "wrong_extension", "miss.xls": "missing_columns",
                       "empty.xlsx": "no_rows", "blank.xlsx": "no_rows"}
    stats = {r.file_name: (r.customers, r.total_sales)
             for r in uploads.upload_stats(uploads.upload_import(g)).collect()}
    assert stats == {"ok.XLSX": (4, 1.0 + 12.5 + 3000.0 - 7.0)}


def test_number_rows_matches_a_sort(spark):
    rnd = random.Random(7)
    # one hot key holding a third of the rows, plus nulls and ties broken by id
    data = [("hot" if i % 3 == 0 else rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 5), i)
            for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v int, id int")
    got = number_rows(df, ["k", F.col("v").desc(), "id"], "pos", partitions=7)
    rows = sorted(got.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, 3001))

    def key(r):
        return (r[0] is not None, r[0] or "", -r[1], r[2])
    assert [(r.k, r.v, r.id) for r in rows] == [tuple(x) for x in sorted(data, key=key)]
