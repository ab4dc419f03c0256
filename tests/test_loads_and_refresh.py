"""Loads and refreshes: reruns change nothing, redeliveries add nothing, merges equal rebuilds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.operators.summary import approx_scope_customers
from fieldlens.operators import detail, summary
from fieldlens.operators.sales import trimmed_lines
from fieldlens.plans import loads, refresh
from fieldlens.plans.store import Warehouse
from fieldlens.sources.tables import Tables
from fieldlens.streaming.sales_files import run_sales_stream

from compare import assert_same_rows
from conftest import data_dir

SMALL = "sf0.001"


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=os.environ.get("TMPDIR", "/tmp")))


def summary_lines(feed):
    return trimmed_lines(feed, ["customer_code", "salesman_code", "product_id", "supervisor_code",
                                "route_code", "l3s", "l6s", "act_cy", "act_ly", "ach_cy", "ach_ly"])


def test_sales_load_is_idempotent_and_ignores_redelivery(spark):
    t = Tables(spark, data_dir(SMALL))
    wh = fresh_warehouse(spark)
    feed = t.sales_feed
    files = [r[0] for r in feed.select("file_name").distinct().orderBy("file_name").collect()]
    half = files[: len(files) // 2]
    first = loads.load_sales_files(feed.filter(F.col("file_name").isin(half)), wh)
    once = loads.stored_sales(wh).collect()
    # a stop after part of the files, then everything again (including redeliveries)
    loads.load_sales_files(feed, wh)
    loads.load_sales_files(feed.unionByName(feed), wh)
    full = loads.stored_sales(wh)
    expected = jobs.sales_feed_load(spark, data_dir(SMALL))
    assert_same_rows(full.collect(), expected.collect())
    assert full.count() == full.select("file_name", "line_no").distinct().count()
    assert first.files == len(half) and len(once) < full.count()
    quarantine = loads.quarantined_sales(wh)
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    raw_bad = feed.filter(F.col("customer_code").isNull() | F.col("salesman_code").isNull()
                          | F.col("product_id").isNull()).select("file_name", "line_no").distinct()
    assert quarantine.count() == raw_bad.count()


def test_daily_refresh_rerun_gives_same_report(spark):
    t = Tables(spark, data_dir(SMALL))
    wh = fresh_warehouse(spark)
    args = (t.sales_feed, t.salesmen, t.supervisors, t.bsms, t.customers, t.products, wh,
            "2026-07-01 06:00:00")
    first = sorted(refresh.daily_refresh(*args).collect())
    second = sorted(refresh.daily_refresh(*args).collect())
    assert first == second
    report = dict(first)
    assert report["sales_rows"] == loads.stored_sales(wh).count()
    assert wh.read("salesmen").agg(F.min("id"), F.max("id")).first() == (1, report["salesmen_rows"])
    stored = wh.read(refresh.SUMMARY)
    assert stored.select("last_refresh").distinct().count() == 1


@pytest.mark.parametrize("cutoff", ["2025-06-01 00:00:00", "2026-01-01 00:00:00",
                                    "2030-01-01 00:00:00"])
def test_summary_upsert_equals_full_rebuild(spark, cutoff):
    t = Tables(spark, data_dir(SMALL))
    wh = fresh_warehouse(spark)
    feed = t.sales_feed
    ts = F.lit(cutoff).cast("timestamp")
    refresh.start_summary(summary_lines(feed.filter(F.col("received_at") < ts)), t.customers, t.salesmen, wh)
    new = summary_lines(feed.filter(F.col("received_at") >= ts))
    merged = refresh.summary_upsert(new, t.customers, t.salesmen, wh)
    full = summary.customer_summary(feed, t.customers, t.salesmen)
    assert_same_rows(merged.collect(), full.collect())
    again = refresh.summary_upsert(summary_lines(feed), t.customers, t.salesmen, wh)
    assert_same_rows(again.collect(), full.collect())


def test_summary_takes_files_in_parts_and_after_a_stop(spark, monkeypatch):
    t = Tables(spark, data_dir(SMALL))
    wh = fresh_warehouse(spark)
    part = F.pmod("line_no", F.lit(3))
    refresh.start_summary(summary_lines(t.sales_feed.filter(part == 0)), t.customers, t.salesmen, wh)
    second = summary_lines(t.sales_feed.filter(part == 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.summary_upsert(second, t.customers, t.salesmen, wh)
    refresh.summary_upsert(second, t.customers, t.salesmen, wh)
    merged = refresh.summary_upsert(summary_lines(t.sales_feed), t.customers, t.salesmen, wh)
    full = summary.customer_summary(t.sales_feed, t.customers, t.salesmen)
    assert_same_rows(merged.collect(), full.collect())


def test_snapshot_replace_twice_is_stable(spark):
    t = Tables(spark, data_dir(SMALL))
    wh = fresh_warehouse(spark)
    snaps = {"salesmen": t.salesmen, "supervisors": t.supervisors, "bsms": t.bsms}
    loads.replace_snapshots(snaps, wh)
    first = sorted(wh.read("salesmen").collect())
    loads.replace_snapshots(snaps, wh)
    assert sorted(wh.read("salesmen").collect()) == first
    assert [r.id for r in sorted(first)] == list(range(1, len(first) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_scope_customers_within_bounds(spark, scale):
    folder = data_dir(scale)
    est = dict(jobs.approx_scope_customers(spark, folder).collect())
    t = Tables(spark, folder)
    lines = trimmed_lines(t.sales_feed, ["customer_code"])
    visible = jobs.user_scope(spark, folder).join(lines, ["file_name", "line_no"])
    exact = dict(visible.groupBy("user_code").agg(F.countDistinct("customer_code")).collect())
    assert set(est) == set(exact)
    for user, n in exact.items():
        if n < 100:
            assert est[user] == n, (user, est[user], n)
        else:
            assert abs(est[user] - n) <= 0.05 * n, (user, est[user], n)


def test_no_lines_give_no_customer_estimates(spark):
    t = Tables(spark, data_dir(SMALL))
    got = approx_scope_customers(t.sales_feed.limit(0), t.app_users, t.salesmen, t.supervisors)
    assert got.count() == 0


def test_drilldown_rejects_blank_or_unknown_user(spark):
    folder = data_dir(SMALL)
    with pytest.raises(ValueError):
        jobs.customer_detail(spark, folder, user=" \t", customer="K0000001")
    with pytest.raises(ValueError):
        jobs.customer_detail(spark, folder, user="BM01", customer="")
    with pytest.raises(LookupError):
        jobs.customer_detail_flat(spark, folder, user="NOBODY", customer="K0000001")


def test_drilldown_of_unknown_role_is_empty_and_management_sees_all(spark):
    t = Tables(spark, data_dir(SMALL))
    args = (t.sales_feed, t.customers, t.products, t.app_users, t.salesmen, t.supervisors)
    users = {r.user_code: r.role for r in jobs.list_users(spark, data_dir(SMALL)).collect()}
    odd_role = next(code for code, role in users.items()
                    if role.strip().lower() not in ("salesman", "supervisor", "bsm", "management")
                    and code.strip() == code)
    manager = next(code for code, role in users.items() if role.strip().lower() == "management")
    assert detail.customer_detail(*args, odd_role, "K0000001").count() == 0
    everything = detail.customer_detail(*args, manager, "K0000001").count()
    loaded = jobs.sales_feed_load(spark, data_dir(SMALL)).filter("customer_code = 'K0000001'")
    assert everything == loaded.count() > 0


@pytest.mark.parametrize("user", ["BM01", "SV001", "MG01"])
def test_single_user_forms_match_all_users_forms(spark, user):
    folder = data_dir("sf0.01")
    one = {(r.file_name, r.line_no) for r in jobs.user_lines(spark, folder, user=user).collect()}
    every = {(r.file_name, r.line_no) for r in
             jobs.user_scope(spark, folder).filter(F.col("user_code") == user).collect()}
    assert one == every
    login = jobs.user_login(spark, folder, user=user)
    sections = {r.section for r in login.collect()}
    assert "user" in sections
    if user != "MG01":
        n = login.filter("section = 'summaries'").count()
        assert n == jobs.summary_lookup(spark, folder).filter(F.col("user_code") == user).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summaries_for_one_user_match_the_lookup(spark, scale):
    from fieldlens.operators import scope
    folder = data_dir(scale)
    t = Tables(spark, folder)
    lookup = jobs.summary_lookup(spark, folder)
    users = scope.users(t.app_users)
    bridge = scope.org_bridge(users, t.salesmen, t.supervisors)
    for r in users.filter(F.col("role").isin("salesman", "supervisor", "bsm")).limit(4).collect():
        mine = summary.summaries_for_user(t.sales_feed, t.customers, t.salesmen, bridge,
                                          r.user_code, r.role)
        got = mine.select("customer_code", "salesman_code", "total_cy", "total_ly", "cnt",
                          "var_pct").collect()
        want = lookup.filter(F.col("user_code") == r.user_code).drop("user_code").collect()
        assert_same_rows(got, want)
    for code in ("BM01", "BM02"):
        mine = summary.summaries_for_user(t.sales_feed, t.customers, t.salesmen, bridge, code, "bsm")
        want = lookup.filter(F.col("user_code") == code).drop("user_code")
        assert_same_rows(mine.select(*want.columns).collect(), want.collect())


def test_a_file_may_arrive_in_parts(spark):
    feed = Tables(spark, data_dir(SMALL)).sales_feed
    name = feed.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()[0]
    whole = feed.filter(F.col("file_name") == name)
    at_once, in_parts = fresh_warehouse(spark), fresh_warehouse(spark)
    loads.load_sales_files(whole, at_once)
    for part in (0, 1, 2, 1):
        loads.load_sales_files(whole.filter(F.col("line_no") % 3 == part), in_parts)
    assert_same_rows(loads.stored_sales(in_parts).collect(), loads.stored_sales(at_once).collect())


def test_a_stream_takes_a_file_in_parts(spark):
    feed = Tables(spark, data_dir(SMALL)).sales_feed
    name = feed.agg(F.min("file_name")).first()[0]
    whole = feed.filter(F.col("file_name") == name)
    wh = fresh_warehouse(spark)
    whole.repartition(3).write.parquet(wh.path("landing"))
    stored = run_sales_stream(spark, wh.path("landing"), wh)
    kept = whole.dropna(subset=["customer_code", "salesman_code", "product_id"])
    assert stored.count() == kept.select("file_name", "line_no").distinct().count()


def test_empty_inputs_replace_what_was_stored(spark):
    t = Tables(spark, data_dir(SMALL))
    wh = fresh_warehouse(spark)
    loads.define_tables(wh, reset=True)
    loads.load_users(t.app_users, wh)
    loads.load_sales_files(t.sales_feed.limit(50), wh)
    assert loads.stored_sales(wh).count() > 0
    assert loads.load_users(t.app_users.limit(0), wh) == 0
    assert loads.load_master(t.master_extract.limit(0), wh) == 0
    assert loads.replace_snapshots({"salesmen": t.salesmen.limit(0)}, wh) == {"salesmen": 0}
    loads.define_tables(wh, reset=True)
    assert loads.stored_sales(wh).count() == 0
    assert loads.load_sales_files(t.sales_feed.limit(0), wh).stored_rows == 0
    report = dict(refresh.daily_refresh(t.sales_feed.limit(0), *(
        getattr(t, n).limit(0) for n in ("salesmen", "supervisors", "bsms", "customers",
                                         "products")), wh, "2026-07-01 06:00:00").collect())
    assert set(report.values()) == {0}


def test_upsert_from_before_the_first_file(spark):
    merged = jobs.summary_upsert(spark, data_dir(SMALL), "2000-01-01 00:00:00")
    assert_same_rows(merged.collect(), jobs.customer_summary(spark, data_dir(SMALL)).collect())
