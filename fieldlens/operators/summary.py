"""Customer summaries: this year against last year, per customer and salesman
or per user and customer, plus rankings, labels and scope totals.

Aggregation always happens before any label join or visibility fan-out:

* the stored summary sums lines per (customer, salesman) and only then joins
  one customer row and one salesman name per code, so a salesman with several
  route rows never multiplies totals;
* the per-user summary first folds master rows to the (customer, salesman,
  supervisor) grain - the finest grain visibility depends on - and only then
  fans those partial aggregates out to the users who may see them.  SUM, MAX
  and COUNT are decomposable, so the result equals aggregating the fanned-out
  rows, at a fraction of the shuffle volume.  A hot customer collapses in the
  map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.labels import report_labels
from fieldlens.functions.numbers import money_sum, yoy_variance
from fieldlens.functions.text import trim_ws
from fieldlens.operators.joins import fan_out
from fieldlens.operators.sales import (
    customer_labels,
    keyed_lines,
    salesman_names,
    trimmed_lines,
)
from fieldlens.operators.scope import BSM, MANAGEMENT, org_bridge, users, visible_rows
from fieldlens.plans.numbering import number_small
from fieldlens.schemas import SUMMARY_COLUMNS

TOTALS = [("total_l3s", "l3s"), ("total_l6s", "l6s"), ("total_cy", "act_cy"),
          ("total_ly", "act_ly"), ("total_ach_cy", "ach_cy"), ("total_ach_ly", "ach_ly")]
# Precision of the distinct-count sketches (2^16 buckets, about 0.4% error).
SKETCH_LG_K = 16


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Per (customer_code, salesman_code) totals of trimmed, keyed sales lines.

    The text maxima (supervisor_code, route_code) are taken in a second,
    much smaller aggregation: the first one groups on those texts as keys,
    which Spark runs as a hash aggregate with a map-side partial step, while
    a MAX over strings would force a sort of every line.
    """
    pre = (lines.groupBy("customer_code", "salesman_code", "supervisor_code", "route_code")
           .agg(*[F.sum(src).alias(dst) for dst, src in TOTALS],
                F.count(F.lit(1)).alias("cnt"),
                F.count("act_cy").alias("_cy_values")))
    return (pre.groupBy("customer_code", "salesman_code")
            .agg(F.max("supervisor_code").alias("supervisor_code"),
                 F.max("route_code").alias("route_code"),
                 *[money_sum(dst).alias(dst) for dst, _ in TOTALS],
                 F.sum("cnt").cast("long").alias("cnt"),
                 F.sum("_cy_values").cast("long").alias("_cy_values")))


def label_summary(sums: DataFrame, customers: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Joins customer labels and salesman names to summed rows and adds var_pct.

    var_pct is 0 when total_ly is 0, null when the group had no act_cy value
    at all, else (total_cy - total_ly) / total_ly * 100.
    """
    var = (F.when(F.col("total_ly") == 0, F.lit(0.0))
           .when(F.col("_cy_values") == 0, F.lit(None).cast("double"))
           .otherwise(yoy_variance("total_cy", "total_ly")))
    out = (sums.join(customer_labels(customers), "customer_code", "left")
           .join(salesman_names(salesmen), "salesman_code", "left")
           .withColumn("var_pct", var))
    return out.select(*SUMMARY_COLUMNS)


def customer_summary(feed: DataFrame, customers: DataFrame, salesmen: DataFrame) -> DataFrame:
    """All sales per (customer_code, salesman_code) with labels and var_pct.

    Lines are taken once per (file_name, line_no) with trimmed codes; lines
    missing a customer, salesman or product code are left out.
    """
    lines = keyed_lines(feed, ["customer_code", "salesman_code", "supervisor_code",
                               "route_code", "l3s", "l6s", "act_cy", "act_ly",
                               "ach_cy", "ach_ly"])
    return label_summary(summarize_lines(lines), customers, salesmen)


def summaries_for_user(feed: DataFrame, customers: DataFrame, salesmen: DataFrame,
                       bridge: DataFrame, user_code: str, role: str) -> DataFrame:
    """The stored-summary rows one salesman, supervisor or bsm may see, built from
    that user's lines only.

    Team members' (customer, salesman) groups are complete when lines are cut
    to team salesmen.  A bsm also sees groups whose greatest supervisor_code
    is the bsm; such a group has at least one line carrying that code, so all
    lines of the pairs touched by such a line are kept too, and the rule is
    applied to the summed rows.
    """
    lines = keyed_lines(feed, ["customer_code", "salesman_code", "supervisor_code",
                               "route_code", "l3s", "l6s", "act_cy", "act_ly",
                               "ach_cy", "ach_ly"])
    team = (bridge.filter(F.col("user_code") == F.lit(user_code))
            .select("salesman_code").withColumn("_team", F.lit(True)))
    marked = lines.join(team, "salesman_code", "left")
    keep = F.col("_team").isNotNull()
    if role == BSM:
        pairs = (lines.filter(F.col("supervisor_code") == F.lit(user_code))
                 .select("customer_code", "salesman_code").distinct()
                 .withColumn("_pair", F.lit(True)))
        marked = marked.join(pairs, ["customer_code", "salesman_code"], "left")
        keep = keep | F.col("_pair").isNotNull()
    mine = marked.filter(keep).drop("_team", "_pair")
    rows = label_summary(summarize_lines(mine), customers, salesmen)
    in_team = rows.join(team, "salesman_code", "left")
    rule = F.col("_team").isNotNull()
    if role == BSM:
        rule = rule | (F.col("supervisor_code") == F.lit(user_code))
    return in_team.filter(rule).drop("_team")


def sales_enrich(feed: DataFrame, customers: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Every keyed sales line with customer attributes and the salesman's name."""
    lines = keyed_lines(feed, ["customer_code", "salesman_code"])
    return (lines.join(customer_labels(customers), "customer_code", "left")
            .join(salesman_names(salesmen), "salesman_code", "left")
            .select("file_name", "line_no", "customer_code", "salesman_code", "customer",
                    "sector", "customer_class", "region", "branch", "salesman"))


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k summary rows with the highest total_cy; ties by customer, then salesman."""
    order = [F.col("total_cy").desc(), F.col("customer_code").asc(),
             F.col("salesman_code").asc()]
    top = summary.orderBy(*order).limit(k)
    ranked = number_small(top, order, "rank")
    return ranked.select(F.col("rank").cast("int"), "customer_code", "salesman_code",
                         "customer", "total_cy", "total_ly", "var_pct")


def summary_labels(summary: DataFrame) -> DataFrame:
    """The report labels of every summary row."""
    return report_labels(summary).select("customer_code", "salesman_code", "var_label",
                                         "trend", "cy_text", "ly_text")


# ---------------------------------------------------------------- per-user summaries

def master_grain(master: DataFrame) -> DataFrame:
    """Master rows folded to (customer_code, salesman_code, supervisor_code).

    Codes are trimmed first.  Label maxima, decimal sums and row counts are
    kept per grain so they can be combined again after the visibility
    fan-out.
    """
    rows = master.select(
        trim_ws("customer_code").alias("customer_code"),
        trim_ws("salesman_code").alias("salesman_code"),
        trim_ws("supervisor_code").alias("supervisor_code"),
        trim_ws("route_code").alias("route_code"),
        "customer", "sector", "customer_class", "l3s", "l6s", "act_cy", "act_ly",
        "ach_cy", "ach_ly")
    grain = ["customer_code", "salesman_code", "supervisor_code"]
    labels = ["customer", "sector", "customer_class", "route_code"]
    # Labels are grouping keys here (hash aggregate, partial map-side step);
    # their maxima are taken later over the far smaller pre-aggregated rows.
    return (rows.groupBy(*grain, *labels)
            .agg(*[F.sum(src).alias(dst) for dst, src in TOTALS],
                 F.count(F.lit(1)).alias("cnt")))


def scoped_customer_summary(master: DataFrame, app_users: DataFrame, salesmen: DataFrame,
                            supervisors: DataFrame) -> DataFrame:
    """Per (user_code, customer_code): what each salesman, supervisor and bsm sees.

    Visibility follows the user rules on each master row's salesman_code and
    supervisor_code.  Labels are independent string maxima; totals are
    doubles with null as 0; var_pct is 0 when total_ly is 0.
    """
    u = users(app_users)
    bridge = org_bridge(u, salesmen, supervisors)
    scoped = visible_rows(master_grain(master), u, bridge, include_management=False)
    agg = (scoped.groupBy("user_code", "customer_code")
           .agg(F.max("customer").alias("customer"),
                F.max("salesman_code").alias("salesman_code"),
                F.max("route_code").alias("route_code"),
                F.max("sector").alias("sector"),
                F.max("customer_class").alias("customer_class"),
                *[F.coalesce(F.sum(dst), F.lit(0)).alias(dst) for dst, _ in TOTALS],
                F.sum("cnt").cast("long").alias("cnt")))
    return agg.select(
        "user_code", "customer_code", "customer", "salesman_code", "route_code", "sector",
        "customer_class", *[F.col(dst).cast("double").alias(dst) for dst, _ in TOTALS],
        "cnt", yoy_variance("total_cy", "total_ly").alias("var_pct"))


def scope_row_total(scoped_summary: DataFrame, app_users: DataFrame) -> DataFrame:
    """Per user: customers in scope and the lines behind them (0 and 0 when none)."""
    totals = (scoped_summary.groupBy("user_code")
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("cnt").alias("line_count")))
    every = app_users.select(trim_ws("user_code").alias("user_code")).distinct()
    return (every.join(totals, "user_code", "left")
            .select("user_code",
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")))


def approx_scope_customers(feed: DataFrame, app_users: DataFrame, salesmen: DataFrame,
                           supervisors: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per user, from mergeable HLL sketches.

    One sketch per (salesman_code, supervisor_code) grain is built in a single
    pass over the lines; a user's estimate unions the sketches of the grains
    they may see (set union, so a grain reached twice is harmless).  The
    grain sketches are small and can be stored and refreshed incrementally.
    Codes are prefixed before sketching so the empty code counts as a value
    while nulls do not.
    """
    lines = trimmed_lines(feed, ["customer_code", "salesman_code", "supervisor_code"])
    tagged = F.concat(F.lit("="), F.col("customer_code"))
    grains = (lines.groupBy("salesman_code", "supervisor_code")
              .agg(F.hll_sketch_agg(tagged, lg_k).alias("sk")))
    u = users(app_users)
    bridge = org_bridge(u, salesmen, supervisors)
    scoped = visible_rows(grains, u, bridge, include_management=False).select("user_code", "sk")
    everything = (grains.agg(F.hll_union_agg("sk").alias("sk"), F.count(F.lit(1)).alias("grains"))
                  .filter("grains > 0").select("sk"))
    managers = u.filter(F.col("role") == MANAGEMENT).select("user_code")
    all_rows = scoped.unionByName(fan_out(everything, managers, "user_code"))
    return (all_rows.groupBy("user_code")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double")
                 .alias("customers_est")))
