"""The wide master split into normalised tables gives every line its labels back."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.plans import history, loads
from fieldlens.plans.store import Warehouse, new_warehouse_path
from fieldlens.sources.tables import Tables

from compare import assert_same_rows
from conftest import data_dir


def test_lines_get_their_labels_back(spark):
    folder = data_dir("odd")
    lines = jobs.master_normalize(spark, folder)
    master = loads.master_rows(Tables(spark, folder).master_extract)
    kept = master.filter("length(customer_code) <= 50 AND length(salesman_code) <= 50")
    same = ["id", "customer_code", "salesman_code", "date", *history.MEASURES, *history.PRODUCT_LABELS]
    assert_same_rows(lines.select(same).collect(), kept.select(same).collect(), same)
    ids = lines.select("product_id").distinct().count()
    assert ids == lines.select(history.PRODUCT_LABELS).distinct().count()
    assert lines.select("product_id", *history.PRODUCT_LABELS).distinct().count() == ids


def test_refused_lines_keep_a_reason_and_labels_are_the_greatest(spark):
    master = loads.master_rows(spark.createDataFrame(
        [(1, "C", "S", "a", None), (2, " C", "S", "b", "x"), (3, None, "S", "z", "x"), (4, "C", "S" * 51, "z", "x"),
         (5, "", "S", None, "null")],
        "line_no long, customer_code string, salesman_code string, region string, brand string").select(
            "*", *(F.lit(None).cast("string").alias(c) for c in (
                "supervisor_code", "branch_manager", "route_code", "customer", "sector", "customer_class",
                "branch", "product_group", "sub_brand", "product")),
            F.lit(None).cast("date").alias("date"),
            *(F.lit(1).cast("decimal(18,2)").alias(c) for c in history.MEASURES)))
    wh = Warehouse(spark, new_warehouse_path(spark, "test"))
    for _ in range(2):
        counts = dict(history.normalize_master(master, wh).collect())
        assert counts == {history.CUSTOMERS: 2, history.PRODUCTS: 3, history.LINES: 3, history.REFUSED: 2}
    assert {(r.id, r.reason) for r in wh.read(history.REFUSED).collect()} == {
        (3, "null_customer_code"), (4, "too_long:salesman_code")}
    assert {(r.id, r.region, r.brand) for r in history.history_lines(wh).collect()} == {
        (1, "b", None), (2, "b", "x"), (5, None, "null")}
