"""Properties over generated hierarchies and sales lines."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldlens.functions.text import trim_ws
from fieldlens.operators import scope, summary

WS = [" ", "\t", "\u00a0", "\r"]
SALESMEN = ["SM1", "SM2", "SM3", "SM4"]
SUPS = ["SV1", "SV2"]
BSMS = ["BM1", "BM2"]
ROLES = ["Salesman", "supervisor ", "BSM", "Management", "Auditor"]
FEED = ("customer_code string, salesman_code string, product_id string, supervisor_code string, "
        "route_code string, day_date string, ach_cy decimal(18,2), ach_ly decimal(18,2), "
        "l3s decimal(18,2), l6s decimal(18,2), act_cy decimal(18,2), act_ly decimal(18,2), "
        "file_name string, line_no bigint, received_at timestamp_ntz")
SM_SCHEMA = ("salesman_code string, salesman string, assigned_sup string, route_code string, "
             "tgt decimal(18,2), act_cy decimal(18,2), pct_tgt decimal(8,2), line_no bigint")
SV_SCHEMA = ("supervisor_code string, supervisor string, route_code string, assigned_bsm string, "
             "tgt decimal(18,2), act_cy decimal(18,2), pct_tgt decimal(8,2), line_no bigint")


def pad(code, k):
    return None if code is None else WS[k % 4] * (k % 2) + code + WS[(k + 1) % 4] * (k % 3 == 0)


org_st = st.fixed_dictionaries({
    "salesmen": st.lists(st.tuples(st.sampled_from(SALESMEN), st.sampled_from(SUPS + BSMS + [None])),
                         min_size=1, max_size=6),
    "supervisors": st.lists(st.tuples(st.sampled_from(SUPS), st.sampled_from(BSMS + [None])),
                            min_size=1, max_size=3),
    "users": st.lists(st.tuples(st.sampled_from(SALESMEN + SUPS + BSMS + ["MG1", "XX1"]),
                                st.sampled_from(ROLES)), min_size=1, max_size=8, unique_by=lambda u: u[0]),
    "lines": st.lists(st.tuples(st.sampled_from(SALESMEN + [None]), st.sampled_from(SUPS + BSMS + [None]),
                                st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=12),
})


def frames(spark, org, k=0):
    salesmen = spark.createDataFrame(
        [(pad(s, k + i), "n", pad(a, i), f"R{i}", None, None, None, i)
         for i, (s, a) in enumerate(org["salesmen"])], SM_SCHEMA)
    supervisors = spark.createDataFrame(
        [(pad(s, k + i), "n", f"R{i}", pad(b, i + 1), None, None, None, i)
         for i, (s, b) in enumerate(org["supervisors"])], SV_SCHEMA)
    users = spark.createDataFrame([(pad(c, k + i), "u", r) for i, (c, r) in enumerate(org["users"])],
                                  "user_code string, user_name string, role string")
    feed = spark.createDataFrame(
        [(pad(f"C{c}", k + i), pad(s, i), "P1", pad(v, k), "R", "2025-01-01", None, None, None,
          None, Decimal(a), Decimal(abs(a)), "f.csv", i + 2, None)
         for i, (s, v, c, a) in enumerate(org["lines"])], FEED)
    return users, salesmen, supervisors, feed


def brute_scope(org):
    users = {}
    for code, role in org["users"]:
        users.setdefault(code, role.strip().lower())
    direct = {}
    for s, a in org["salesmen"]:
        if a is not None:
            direct.setdefault(a, set()).add(s)
    bsm_of = {}
    for v, b in org["supervisors"]:
        if b is not None:
            bsm_of.setdefault(b, set()).add(v)
    out = set()
    for i, (s, v, _, _) in enumerate(org["lines"]):
        for u, role in users.items():
            team = set()
            if role == "supervisor":
                team = direct.get(u, set())
            elif role == "bsm":
                team = set(direct.get(u, set()))
                for sup in bsm_of.get(u, set()):
                    team |= direct.get(sup, set())
            seen = ((role == "management") or (role == "salesman" and s == u)
                    or (s is not None and s in team) or (role == "bsm" and v == u))
            if seen:
                out.add((u, i + 2))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(org_st, st.integers(0, 5))
def test_user_scope_matches_rules_and_ignores_padding(spark, org, k):
    users, salesmen, supervisors, feed = frames(spark, org, k)
    lines = feed.select("file_name", "line_no", trim_ws("salesman_code")
                        .alias("salesman_code"),
                        trim_ws("supervisor_code").alias("supervisor_code"))
    got = {(r.user_code, r.line_no) for r in
           scope.user_scope(lines, users, salesmen, supervisors).collect()}
    assert got == brute_scope(org)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(org_st)
def test_summary_totals_and_extra_routes(spark, org):
    users, salesmen, supervisors, feed = frames(spark, org)
    customers = spark.createDataFrame([("C0", "x", None, None, None, None)],
                                      "customer_code string, customer string, sector string, "
                                      "customer_class string, region string, branch string")
    base = summary.customer_summary(feed, customers, salesmen)
    more_routes = salesmen.unionByName(salesmen.withColumn("route_code", F.lit("R-extra")))
    again = summary.customer_summary(feed, customers, more_routes)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))
    keyed = feed.filter(F.col("salesman_code").isNotNull())
    total = keyed.agg(F.coalesce(F.sum("act_cy"), F.lit(0))).first()[0]
    assert base.agg(F.sum("total_cy")).first()[0] == total
    assert base.agg(F.sum("cnt")).first()[0] == keyed.count()
