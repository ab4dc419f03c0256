"""Smaller public helpers: blank counts, constraint checks, CSV ingest, measures, keys,
and the paged drill-down bundle."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fieldlens.functions import clean_keys, zero_measures
from fieldlens.operators.detail import detail_bundle
from fieldlens.operators.quality import blank_counts, constraint_check
from fieldlens.schemas import INPUT_SCHEMAS
from fieldlens.sources.csv_files import csv_ingest


def test_blank_counts(spark):
    df = spark.createDataFrame([(" ", "a"), (None, ""), ("x", "\t")], "a string, b string")
    assert dict(blank_counts(df, ["a", "b"]).collect()) == {"a": 2, "b": 2}


def test_constraint_check(spark):
    df = spark.createDataFrame([("C1", "n"), (" C1", "m"), ("", "x"), ("C2", None),
                                ("C3", "y" * 201)], "customer_code string, customer string")
    valid, rejected = constraint_check(df, "customer_code", {"customer": 200}, ["customer"])
    reasons = {(r.customer_code, r.reason) for r in rejected.collect()}
    assert reasons == {("C1", "duplicate_key"), (" C1", "duplicate_key"), ("", "blank_key"),
                       ("C2", "null:customer"), ("C3", "too_long:customer")}
    assert valid.count() == 0


def test_csv_ingest_binds_by_position(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "customers.csv"), "w") as f:
        # header names deliberately differ: columns bind by position
        f.write("a,b,c,d,e,f\n")
        f.write('"C1","Shop, ""Main""",,A,"",North\n')
        f.write('"C2",x\n')
    rows = {r.line_no: r for r in csv_ingest(spark, folder, ["customer_code", "customer", "sector",
                                                             "customer_class", "region", "branch"],
                                             INPUT_SCHEMAS["customers"]).collect()}
    assert rows[2].customer == 'Shop, "Main"' and rows[2].sector is None and rows[2].region == ""
    assert rows[2].reason is None and rows[3].reason == "expected 6 fields"


def test_zero_measures_and_clean_keys(spark):
    df = spark.createDataFrame([(" K1 ", "NaN", None), ("K2\r", "1.5", "x")],
                               "code string, a string, b string")
    out = zero_measures(clean_keys(df, ["code"]), ["a", "b"]).collect()
    assert [(r.code, r.a, r.b) for r in out] == [("K1", 0.0, 0.0), ("K2", 1.5, 0.0)]
    assert clean_keys(df, ["code"], upper=True).filter(F.col("code") == "K1").count() == 1


def test_detail_bundle_pages(spark):
    detail = spark.createDataFrame([(i, f"f{i}") for i in range(1, 12)], "pos int, file_name string")
    pages = {r.page: r for r in detail_bundle(detail, page_size=5).collect()}
    assert sorted(pages) == [0, 1, 2]
    assert all(r.total == 11 for r in pages.values())
    assert [x.pos for x in pages[1].rows] == [6, 7, 8, 9, 10]
