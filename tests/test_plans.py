"""Plan shapes: no nested-loop joins in scoping, no Python in the analytics, and
filters reaching the scan."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fieldlens import jobs
from fieldlens.operators import detail
from fieldlens.operators.sales import LINES_TOGETHER, by_file, distinct_lines, staged_lines
from fieldlens.plans import loads
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import INPUT_SCHEMAS
from fieldlens.sources.tables import table_scan

from conftest import data_dir

SCOPED = ["user_scope", "bsm_scope", "bsm_scope_strict", "scoped_customer_summary",
          "summary_lookup", "org_bridge", "customer_summary", "quality_report",
          "orphan_customers", "approx_scope_customers", "customer_kpis", "detail_facets"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SCOPED)
def test_no_nested_loop_join_or_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text, name
    assert not any(node in text for node in PYTHON_NODES), name


def test_string_maxima_do_not_sort_the_fact(spark):
    text = plan_text(jobs.customer_summary(spark, data_dir("sf0.001")))
    # the fact is folded by a hash aggregate before any sort-based aggregate
    assert "HashAggregate" in text


def test_customer_filter_reaches_the_scan(spark):
    feed = table_scan(spark, data_dir("sf0.001"), "sales_feed")
    text = plan_text(detail.customer_lines(feed, "K0000001"))
    assert "StringContains(customer_code,K0000001)" in text
    assert "ReadSchema" in text


def test_lines_are_dealt_out_before_copies_are_dropped(spark):
    text = plan_text(distinct_lines(table_scan(spark, data_dir("sf0.001"), "sales_feed"), ["act_cy"]))
    assert text.count("Exchange") == 1
    assert text.rindex("HashAggregate") < text.index("Exchange")


def test_the_report_deals_customers_out_over_all_partitions(spark):
    text = plan_text(jobs.executive_report(spark, data_dir("sf0.001")))
    dealt = [line for line in text.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 1 and "hashpartitioning(customer_code" in dealt[0]


def test_stored_lines_are_shuffled_once(spark):
    feed = table_scan(spark, data_dir("sf0.001"), "sales_feed")
    text = plan_text(staged_lines(feed, ranged=True))
    assert text.count("Exchange") == text.count("Exchange rangepartitioning(file_name") == 1


def test_lines_are_dealt_out_by_file_without_a_pass_for_bounds(spark):
    lines = spark.range(4 * LINES_TOGETHER).selectExpr("'a.csv' AS file_name", "id AS line_no")
    dealt = by_file(lines)
    assert "rangepartitioning" not in plan_text(dealt)
    parts = dealt.selectExpr("spark_partition_id() AS part", f"line_no DIV {LINES_TOGETHER} AS place")
    assert parts.distinct().count() == 4


def test_later_loads_do_not_compute_new_lines_twice(spark, tmp_path, monkeypatch):
    made_up = spark.range(40).selectExpr(
        "'sales_daily_20260101_Z1.csv' AS file_name", "id AS line_no", "'C1' AS customer_code",
        "'S1' AS salesman_code", "'P1' AS product_id")
    feed = spark.createDataFrame([], INPUT_SCHEMAS["sales_feed"]).unionByName(made_up, allowMissingColumns=True)
    wh = Warehouse(spark, str(tmp_path))
    loads.load_sales_files(feed.where("line_no < 15"), wh)
    monkeypatch.setattr(DataFrame, "repartitionByRange", None)  # it computes its rows once more for bounds
    loads.load_sales_files(feed, wh)
    assert sorted(r["line_no"] for r in loads.stored_sales(wh).collect()) == list(range(40))
