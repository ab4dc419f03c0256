"""Stored tables that answer the sales portal's requests.

Logins and drill-downs come far more often than sales files do.  So whatever
they have in common is worked out once, when data is published:

* ``portal_users`` and ``portal_team``: the user list, and the hierarchy as
  pairs of a user and a salesman code;
* ``portal_targets``: the target rows shown at login;
* ``portal_lines``: delivered sales lines without copies, which the next two are made from;
* ``portal_summary``: the customer summary, clustered by salesman;
* ``portal_sales``: sales lines with their labels, sorted by customer and in
  the order of the drill-down.  ``seq`` grows in that order, with gaps, so a
  request only counts the lines it sees and sorts nothing.

A request reads the files whose key range holds its salesmen or its customer
and never looks at delivered files.  A whole log of requests is answered in
one go (``answer_requests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.numbers import money_sum
from fieldlens.functions.text import trim_ws
from fieldlens.operators.bundle import login_rows
from fieldlens.operators.detail import DETAIL_COLUMNS, blank_checked
from fieldlens.operators.sales import customer_labels, product_labels, staged_lines
from fieldlens.operators.scope import (
    HIERARCHY_ROLES,
    MANAGEMENT,
    org_bridge,
    resolve_role,
    rows_for_user,
    team_targets,
    users,
    visible_rows,
)
from fieldlens.plans.layout import SUMMARY_LAYOUT, clustered
from fieldlens.plans.refresh import build_summary
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import SUMMARY_COLUMNS

USERS, TEAM, TARGETS = "portal_users", "portal_team", "portal_targets"
LINES, SUMMARY, SALES = "portal_lines", "portal_summary", "portal_sales"
DETAIL_ORDER = ["sale_date", "brand", "product", "file_name", "line_no"]
COUNTED_TOGETHER = 1 << 16  # lines of a drill-down that are numbered in one piece


def publish(wh: Warehouse, app_users: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
            bsms: DataFrame, feed: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Store everything that requests are answered from.

    Each table gets a new version; the former one serves until the new one is complete.
    """
    wh.replace(USERS, app_users)
    wh.replace(TEAM, org_bridge(users(app_users), salesmen, supervisors))
    wh.replace(TARGETS, team_targets(app_users, salesmen, supervisors, bsms))
    # Sorted, so that the labels of a customer stand together and take little room when shuffled.
    wh.replace(LINES, staged_lines(feed).sortWithinPartitions("customer_code"))
    lines = wh.read(LINES)
    wh.replace(SUMMARY, clustered(build_summary(lines, customers, salesmen).select(*SUMMARY_COLUMNS),
                                  SUMMARY_LAYOUT))
    labelled = (lines.filter(F.col("reason").isNull())
                .join(customer_labels(customers), "customer_code", "left")
                .join(product_labels(products), "product_id", "left")
                .withColumnRenamed("day_date", "date")
                .select("sale_date", *DETAIL_COLUMNS[1:]))
    ordered = clustered(labelled, ["customer_code", *DETAIL_ORDER])
    wh.replace(SALES, ordered.select(F.monotonically_increasing_id().alias("seq"), *DETAIL_COLUMNS[1:]))


def published(wh: Warehouse) -> bool:
    """Whether requests can be answered: the last table of ``publish`` is there."""
    return wh.exists(SALES)


def customer_detail(wh: Warehouse, user: str, customer: str) -> DataFrame:
    """Every stored line of ``customer`` that ``user`` may see, labelled and numbered,
    as the drill-down over delivered files gives them; a blank or unknown one fails."""
    customer = blank_checked(customer, "customer")
    code, role = resolve_role(wh.read(USERS), blank_checked(user, "user"))
    lines = wh.read(SALES).filter(F.col("customer_code") == F.lit(customer))
    seen = rows_for_user(lines, role, code, wh.read(TEAM)).withColumn(
        "_part", F.floor(F.col("seq") / COUNTED_TOGETHER))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = seen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("seq"))
    return (seen.withColumn("_place", place).join(before, "_part")
            .withColumn("pos", (F.col("_before") + F.col("_place")).cast("int"))
            .select(*DETAIL_COLUMNS))


def login(wh: Warehouse, user: str) -> DataFrame:
    """One user's login answer: own row, targets and stored summaries, or the user
    list for management; a blank or unknown user fails."""
    stored_users = wh.read(USERS)
    code, role = resolve_role(stored_users, user)
    if role not in HIERARCHY_ROLES:
        return login_rows(stored_users, code, role)
    targets = wh.read(TARGETS).filter(F.col("user_code") == F.lit(code))
    return login_rows(stored_users, code, role, targets,
                      rows_for_user(wh.read(SUMMARY), role, code, wh.read(TEAM)))


# ---------------------------------------------------------------- many requests

LOGIN, DETAIL, LIST_USERS, CLEAR = "login", "customerdetail", "getusers", "clearcache"
QUESTION = ["action", "user_code", "customer_code"]


def _questions(requests: DataFrame) -> DataFrame:
    """Requests with only what their answer depends on; the rest is ''."""
    action = F.lower(F.coalesce("action", F.lit("")))
    code = {c: F.coalesce(trim_ws(c), F.lit("")) for c in QUESTION[1:]}
    return requests.select(
        "request_id", action.alias("action"),
        F.when(action.isin(LOGIN, DETAIL), code["user_code"]).otherwise("").alias("user_code"),
        F.when(action == DETAIL, code["customer_code"]).otherwise("").alias("customer_code"))


def _totals(rows: DataFrame, keys: list[str], count: F.Column, cy: str, ly: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count.cast("long").alias("item_count"),
                                   money_sum(cy).alias("total_cy"), money_sum(ly).alias("total_ly"))


def answer_requests(requests: DataFrame, wh: Warehouse) -> DataFrame:
    """(request_id, outcome, item_count, total_cy, total_ly) of every logged request.

    Actions are compared in lower case, codes trimmed.  Each distinct question
    is answered once.  Logins total the stored summary rows that the user may
    see; drill-downs first reduce the stored lines of the customers asked for to
    (customer, salesman, supervisor), then give them to the users who may see
    them, so neither grows with users times lines.
    """
    asked = _questions(requests)
    questions = asked.select(*QUESTION).distinct()
    stored_users = wh.read(USERS)
    known = users(stored_users)
    of_users = known.join(questions.select("user_code").distinct(), "user_code", "left_semi")
    team = wh.read(TEAM).join(of_users, "user_code", "left_semi")

    summaries = visible_rows(wh.read(SUMMARY).select("salesman_code", "supervisor_code", "total_cy",
                                                     "total_ly"),
                             of_users, team, include_management=False)
    logins = _totals(summaries, ["user_code"], F.count(F.lit(1)), "total_cy", "total_ly").select(
        F.lit(LOGIN).alias("action"), "user_code", F.lit("").alias("customer_code"),
        "item_count", "total_cy", "total_ly")

    drilled = questions.filter(F.col("action") == DETAIL)
    grain = (wh.read(SALES).join(drilled.select("customer_code").distinct(), "customer_code",
                                 "left_semi")
             .groupBy("customer_code", "salesman_code", "supervisor_code")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("act_cy").alias("cy"),
                  F.sum("act_ly").alias("ly")))
    seen = _totals(visible_rows(grain, of_users, team, include_management=False),
                   ["user_code", "customer_code"], F.sum("n"), "cy", "ly")
    managers = drilled.join(of_users.filter(F.col("role") == MANAGEMENT), "user_code", "left_semi")
    everything = managers.select("user_code", "customer_code").join(
        _totals(grain, ["customer_code"], F.sum("n"), "cy", "ly"), "customer_code")
    details = seen.unionByName(everything).select(F.lit(DETAIL).alias("action"), "*")

    action, user, customer = (F.col(c) for c in QUESTION)
    outcome = (F.when((action == LOGIN) & (user == ""), "Code required")
               .when((action == DETAIL) & ((user == "") | (customer == "")),
                     "code and customer required")
               .when(action.isin(LOGIN, DETAIL) & F.col("role").isNull(), "User not found")
               .when(action.isin(LOGIN, DETAIL, LIST_USERS, CLEAR), "ok").otherwise("help"))
    all_users = stored_users.agg(F.count(F.lit(1))).scalar()
    lists = (action == LIST_USERS) | ((action == LOGIN) & (F.col("role") == MANAGEMENT))
    zero = F.lit(0).cast("decimal(18,2)")
    ok = F.col("outcome") == "ok"
    answers = (questions.join(known.select("user_code", "role"), "user_code", "left")
               .join(logins.unionByName(details), QUESTION, "left")
               .withColumn("outcome", outcome)
               .select(*QUESTION, "outcome",
                       F.when(ok & lists, all_users).when(ok, F.coalesce("item_count", F.lit(0)))
                       .otherwise(0).cast("long").alias("item_count"),
                       *(F.when(ok, F.coalesce(c, zero)).otherwise(zero).alias(c)
                         for c in ("total_cy", "total_ly"))))
    return asked.join(answers, QUESTION).select("request_id", "outcome", "item_count", "total_cy",
                                                "total_ly")
