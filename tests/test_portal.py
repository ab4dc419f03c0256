"""Requests answered from published tables."""

from __future__ import annotations

import pytest

from fieldlens import jobs
from fieldlens.plans import portal
from fieldlens.plans.store import new_warehouse_path

from conftest import data_dir


@pytest.fixture(scope="module")
def store(spark):
    return jobs.publish_portal(spark, data_dir("sf0.01"), new_warehouse_path(spark, "test-portal"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("user", ["BM01", "SV004", "SM0000018", "MG02"])
def test_stored_answers_equal_those_over_delivered_files(spark, store, user, monkeypatch):
    monkeypatch.setattr(portal, "COUNTED_TOGETHER", 100)  # so that one customer takes several
    folder = data_dir("sf0.01")
    detail = portal.customer_detail(store, f" {user}\t", "K0000001")
    assert rows(detail) == rows(jobs.customer_detail(spark, folder, user, "K0000001"))
    assert rows(portal.login(store, user)) == rows(jobs.user_login(spark, folder, user))


def test_blank_and_unknown_requests_fail(store):
    for user, customer, error in (("", "K0000001", ValueError), ("BM01", " ", ValueError),
                                  ("nobody", "K0000001", LookupError)):
        with pytest.raises(error):
            portal.customer_detail(store, user, customer)


def test_a_drill_down_skips_files_by_customer(store):
    plan = portal.customer_detail(store, "MG02", "K0000001")._jdf.queryExecution().toString()
    assert "EqualTo(customer_code,K0000001)" in plan
    assert "sales_feed" not in plan


def test_summary_and_sales_come_from_lines_stored_once(store):
    lines = store.read(portal.LINES)
    assert lines.count() == lines.select("file_name", "line_no").distinct().count() > 0
    sales = store.read(portal.SALES)
    assert sales.count() == lines.filter("reason IS NULL").count()
    assert sales.select("seq").distinct().count() == sales.count()


def test_a_published_store_serves_later_logs(spark, store, tmp_path):
    # Made-up requests, asked of a folder that holds nothing but them.
    spark.createDataFrame(
        [(1, "LOGIN", " nobody", None), (2, "login", None, "x"), (3, "getUsers ", "MG02", None),
         (4, "customerDetail", "MG02", "K0000001 "), (5, "customerDetail", "MG02", "K0000001"),
         (6, None, None, None), (7, "clearcache", None, None)],
        "request_id long, action string, user_code string, customer_code string"
    ).selectExpr("request_id", "timestamp_ntz'2026-01-01' AS requested_at", "action", "user_code",
                 "customer_code").write.parquet(f"{tmp_path}/portal_requests.parquet")
    out = {r.request_id: r for r in
           jobs.request_replay(spark, str(tmp_path), store.root).collect()}
    assert [out[i].outcome for i in range(1, 8)] == [
        "User not found", "Code required", "help", "ok", "ok", "help", "ok"]
    lines = portal.customer_detail(store, "MG02", "K0000001").count()
    assert out[4][1:] == out[5][1:] and out[4].item_count == lines > 0
    assert out[7].item_count == 0 and out[7].total_cy == 0
