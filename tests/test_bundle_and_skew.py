"""Login bundles hold every underlying row once; a hot key is numbered in parallel."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.plans.numbering import number_rows

from conftest import data_dir


def test_bundle_sections_hold_every_row_once(spark):
    folder = data_dir("sf0.01")
    bundle = jobs.user_bundle(spark, folder)
    items = bundle.select("user_code", "section", F.explode("items").alias("item"))
    counts = {(r.user_code, r.section): r["count"] for r in
              items.groupBy("user_code", "section").count().collect()}
    targets = {r.user_code: r["count"] for r in
               jobs.team_targets(spark, folder).groupBy("user_code").count().collect()}
    summaries = {r.user_code: r["count"] for r in
                 jobs.summary_lookup(spark, folder).groupBy("user_code").count().collect()}
    for user, n in targets.items():
        assert counts[(user, "targets")] == n
    for user, n in summaries.items():
        assert counts[(user, "summaries")] == n
    users = jobs.list_users(spark, folder).count()
    managers = [u for (u, s) in counts if s == "users"]
    assert managers and all(counts[(m, "users")] == users for m in managers)
    sample = items.filter("section = 'summaries'").first().item
    assert set(json.loads(sample)) == {"customer_code", "salesman_code", "total_cy", "total_ly",
                                       "cnt", "var_pct"}


def test_hot_key_spreads_over_range_partitions(spark):
    # a third of the rows share one key; the unique tie-break splits them
    rows = [("HOT" if i % 3 == 0 else f"K{i % 97}", i) for i in range(30_000)]
    df = spark.createDataFrame(rows, "k string, id int")
    numbered = number_rows(df, ["k", "id"], "pos", partitions=8)
    hot = numbered.filter("k = 'HOT'")
    assert hot.count() == 10_000
    spread = (df.repartitionByRange(8, "k", "id").filter("k = 'HOT'")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1
    assert [r.pos for r in hot.orderBy("id").collect()] == list(range(1, 10_001))
