"""Management figures: company sales by month, teams against their targets, brands
behind falling customers, lines that nobody sees, late deliveries, and whether
the old wide master still differs from the sales table.

Sales are first reduced to the finest grain a report needs, and only then meet
labels, users or dimensions, so a large customer or dimension member is summed
before anything is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.dates import parse_sale_date
from fieldlens.functions.numbers import money_sum, yoy_variance
from fieldlens.functions.text import trim_ws
from fieldlens.operators.sales import (
    KEY,
    customer_labels,
    loaded_lines,
    product_labels,
    quarantine_reason,
    trimmed_lines,
)
from fieldlens.operators.scope import (
    BSM,
    HIERARCHY_ROLES,
    SALESMAN,
    SUPERVISOR,
    org_bridge,
    users,
    visible_rows,
)

CUSTOMER_DIMENSIONS = ["region", "branch", "sector"]
PRODUCT_DIMENSIONS = ["brand", "product_group"]


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("act_cy").alias("cy"),
                                   F.sum("act_ly").alias("ly"))


def _customer_sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "customer_code").agg(*(F.sum(c).alias(c) for c in ("lines", "cy", "ly")))


def _totals(each: DataFrame, *keys: str) -> DataFrame:
    """Totals per ``keys`` of rows that hold every customer once; null is no customer."""
    return each.groupBy(*keys).agg(
        F.sum("lines").cast("long").alias("line_count"), F.count("customer_code").alias("customers"),
        money_sum("cy").alias("total_cy"), money_sum("ly").alias("total_ly"))


def _per_customer(rows: DataFrame, *keys: str) -> DataFrame:
    """Totals and exact customer counts per ``keys``; null customers are not counted."""
    return _totals(_customer_sums(rows, *keys), *keys)


def _member(dimension: str, value: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), value.alias("member"))


def executive_report(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales against last year of the company and by customer and product dimensions.

    Every stored line counts once per dimension; lines without a value form the
    member null, and lines without a date the month null.

    Region, branch and sector follow from the customer, so a customer's months are
    summed once for the company and then given to all three.  Customers are dealt
    out over all shuffle partitions, as each task holds the sums of its customers.
    """
    lines = loaded_lines(feed, ["customer_code", "product_id", "sale_date", "act_cy", "act_ly"])
    grain = _sums(lines.withColumn("month", F.trunc("sale_date", "month")),
                  "customer_code", "product_id", "month")
    partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    dealt = (grain.join(product_labels(products), "product_id", "left")
             .select("customer_code", "month", "lines", "cy", "ly", *PRODUCT_DIMENSIONS)
             .repartition(partitions, "customer_code"))
    company = _member("company", F.lit(None).cast("string"))
    summed = F.inline(F.array(company, *(_member(d, F.col(d)) for d in PRODUCT_DIMENSIONS)))
    each = _customer_sums(dealt.select("customer_code", "month", "lines", "cy", "ly", summed),
                          "dimension", "member", "month")
    members = F.when(F.col("dimension") == "company",
                     F.array(company, *(_member(d, F.col(d)) for d in CUSTOMER_DIMENSIONS))
                     ).otherwise(F.array(F.struct("dimension", "member")))
    rows = (each.join(customer_labels(customers), "customer_code", "left")
            .select("customer_code", "month", "lines", "cy", "ly", F.inline(members)))
    return _totals(rows, "dimension", "member", "month").withColumn(
        "var_pct", yoy_variance("total_cy", "total_ly"))


def team_performance(feed: DataFrame, app_users: DataFrame, salesmen: DataFrame,
                     supervisors: DataFrame, bsms: DataFrame) -> DataFrame:
    """Targets beside sales, growth and customers of every salesman, supervisor and bsm.

    Targets add up over all routes or sectors of a code; sales cover the lines
    that the user may see, each once.
    """
    known = users(app_users)
    team = known.filter(F.col("role").isin(*HIERARCHY_ROLES)).select("user_code", "role")
    targets = None
    for rows, code, role in ((salesmen, "salesman_code", SALESMAN),
                             (supervisors, "supervisor_code", SUPERVISOR), (bsms, "bsm_code", BSM)):
        part = rows.select(trim_ws(code).alias("user_code"), F.lit(role).alias("role"), "tgt", "act_cy")
        targets = part if targets is None else targets.union(part)
    targets = targets.groupBy("user_code", "role").agg(money_sum("tgt").alias("tgt"),
                                                       money_sum("act_cy").alias("tgt_act"))
    lines = trimmed_lines(feed, ["customer_code", "salesman_code", "supervisor_code", "act_cy", "act_ly"])
    seen = visible_rows(_sums(lines, "customer_code", "salesman_code", "supervisor_code"), known,
                        org_bridge(known, salesmen, supervisors), include_management=False)
    zero = F.lit(0).cast("decimal(18,2)")
    amounts = {c: F.coalesce(c, zero) for c in ("tgt", "tgt_act", "total_cy", "total_ly")}
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("line_count", "customers")}
    percent = F.when(F.col("tgt") != 0, F.col("tgt_act").cast("double") / F.col("tgt").cast("double") * 100)
    return (team.join(targets, ["user_code", "role"], "left")
            .join(_per_customer(seen, "user_code"), "user_code", "left")
            .withColumns({**amounts, **counts})
            .select("user_code", "role", "tgt", "tgt_act", percent.alias("tgt_pct"), "line_count",
                    "customers", "total_cy", "total_ly",
                    yoy_variance("total_cy", "total_ly").alias("var_pct")))


def migration_check(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """Old master lines against stored sales lines per trimmed customer code.

    The old table can go once every row is ``equal`` or explained.
    """
    old = _sums(extract.select(trim_ws("customer_code").alias("customer_code"), "act_cy", "act_ly"),
                "customer_code")
    new = _sums(loaded_lines(feed, ["customer_code", "act_cy", "act_ly"]), "customer_code")
    sides = old.withColumn("old", F.lit(True)).union(new.withColumn("old", F.lit(False)))
    is_old = F.col("old")
    both = sides.groupBy("customer_code").agg(*(
        agg.alias(f"{side}_{name}") for name, value in (("lines", None), ("cy", "cy"), ("ly", "ly"))
        for side, mine in (("old", is_old), ("new", ~is_old))
        for agg in [money_sum(F.when(mine, F.col(value))) if value
                    else F.coalesce(F.sum(F.when(mine, F.col("lines"))), F.lit(0)).cast("long")]))
    same = F.lit(True)
    for name in ("lines", "cy", "ly"):
        same = same & (F.col(f"old_{name}") == F.col(f"new_{name}"))
    return both.withColumn("status", F.when(F.col("new_lines") == 0, "only_old")
                           .when(F.col("old_lines") == 0, "only_new").when(same, "equal")
                           .otherwise("different"))


def decline_drivers(feed: DataFrame, products: DataFrame) -> DataFrame:
    """The brands of every customer who buys less than last year, worst first.

    Growing brands are listed too, so that ``share_pct`` adds up to 100.
    """
    lines = loaded_lines(feed, ["customer_code", "product_id", "act_cy", "act_ly"])
    brands = (_sums(lines, "customer_code", "product_id")
              .join(product_labels(products), "product_id", "left")
              .groupBy("customer_code", "brand")
              .agg(money_sum("cy").alias("total_cy"), money_sum("ly").alias("total_ly"))
              .withColumn("change", (F.col("total_cy") - F.col("total_ly")).cast("decimal(18,2)")))
    customer = Window.partitionBy("customer_code")
    worst = customer.orderBy("change", F.asc_nulls_first("brand"))
    return (brands.withColumn("_whole", F.sum("change").over(customer)).filter("_whole < 0")
            .select("customer_code", F.row_number().over(worst).alias("pos"), "brand", "total_cy",
                    "total_ly", "change",
                    (F.col("change").cast("double") / F.col("_whole").cast("double") * 100)
                    .alias("share_pct")))


def month_completeness(feed: DataFrame) -> DataFrame:
    """How far each month's sales were known after every day of deliveries.

    A line counts from the day it first arrived, so a file that is delivered
    again changes nothing.
    """
    codes = ["customer_code", "salesman_code", "product_id"]
    first = feed.groupBy(*KEY, *codes, "day_date", "act_cy").agg(F.min("received_at").alias("arrived"))
    days = (first.withColumns({c: trim_ws(c) for c in codes}).filter(quarantine_reason().isNull())
            .select(F.trunc(parse_sale_date("day_date"), "month").alias("month"),
                    F.to_date("arrived").alias("arrival_day"), "act_cy")
            .filter("month IS NOT NULL").groupBy("month", "arrival_day")
            .agg(F.count(F.lit(1)).alias("line_count"), money_sum("act_cy").alias("total_cy")))
    month = Window.partitionBy("month")
    so_far = month.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("total_cy").over(month).cast("double")
    known = F.sum("total_cy").over(so_far).cast("decimal(18,2)")
    return (days.withColumns({"known_lines": F.sum("line_count").over(so_far), "known_cy": known,
                              "_whole": whole})
            .withColumn("known_pct", F.when(F.col("_whole") != 0,
                                            F.col("known_cy").cast("double") / F.col("_whole") * 100))
            .drop("_whole"))


def visibility_gaps(feed: DataFrame, app_users: DataFrame, salesmen: DataFrame,
                    supervisors: DataFrame) -> DataFrame:
    """Per salesman code, the lines that no salesman, supervisor or bsm sees.

    Who sees a line depends on its two codes alone, so lines are counted per pair
    of codes and each pair is marked with the roles that see it.
    """
    known = users(app_users)
    lines = trimmed_lines(feed, ["salesman_code", "supervisor_code", "act_cy"])
    pairs = lines.groupBy("salesman_code", "supervisor_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("act_cy").alias("cy"))
    team = (org_bridge(known, salesmen, supervisors).join(known.select("user_code", "role"), "user_code")
            .groupBy("salesman_code")
            .agg(*(F.bool_or(F.col("role") == role).alias(role) for role in HIERARCHY_ROLES)))
    own = known.filter(F.col("role") == BSM).select(F.col("user_code").alias("supervisor_code"),
                                                    F.lit(True).alias("_own"))
    seen = {role: F.coalesce(role, F.lit(False)) for role in HIERARCHY_ROLES}
    seen[BSM] = seen[BSM] | F.col("_own").isNotNull()
    marked = (pairs.join(team, "salesman_code", "left").join(own, "supervisor_code", "left")
              .withColumns(seen))
    hidden = ~(F.col(SALESMAN) | F.col(SUPERVISOR) | F.col(BSM))

    def lines_where(gap):
        return F.sum(F.when(gap, F.col("lines")).otherwise(0)).cast("long")

    return marked.groupBy("salesman_code").agg(
        F.sum("lines").cast("long").alias("line_count"), money_sum("cy").alias("total_cy"),
        *(lines_where(~F.col(role)).alias(f"no_{role}") for role in (SALESMAN, SUPERVISOR, BSM)),
        lines_where(hidden).alias("hidden_lines"),
        money_sum(F.when(hidden, F.col("cy"))).alias("hidden_cy"))
