"""The login answer of every user, nested for export.

The flat DataFrames (targets, scoped summaries, the user list) stay the main
API; this module only packs them into nested records.  A record holds one
section of one user and at most ``PAGE_SIZE`` items, so a branch manager
with a very large customer list or a management user receiving the whole
user list never becomes one giant row built in one task: items are spread
over pages by a hash of their key, and each page is collected separately.

Sections by role (roles trimmed and lower-cased):

* every user: ``user`` (their own row);
* salesman, supervisor, bsm: ``targets`` (own and team target rows) and
  ``summaries`` (the stored customer summary rows they may see);
* management: ``users`` (code, name and role of every user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.joins import fan_out
from fieldlens.operators.scope import (
    HIERARCHY_ROLES,
    MANAGEMENT,
    list_users,
    org_bridge,
    resolve_role,
    summary_lookup,
    team_targets,
    users,
)
from fieldlens.operators.summary import customer_summary, summaries_for_user

PAGE_SIZE = 5_000


def _items(rows: DataFrame, section: str, key_cols: list[str]) -> DataFrame:
    """(user_code, section, key, item): one JSON item per row, with its sort key."""
    fields = [c for c in rows.columns if c != "user_code"]
    return rows.select(
        "user_code", F.lit(section).alias("section"),
        F.to_json(F.struct(*key_cols)).alias("key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("item"))


def _paged(items: DataFrame) -> DataFrame:
    """(user_code, section, page, items): items spread over pages of about PAGE_SIZE.

    A (user, section) with n items gets ceil(n / PAGE_SIZE) pages and each
    item goes to the page picked by a hash of its key, so no page grows with
    the data and every page is collected separately.
    """
    sized = items.groupBy("user_code", "section").agg(F.count(F.lit(1)).alias("_n"))
    pages = F.greatest(F.ceil(F.col("_n") / F.lit(PAGE_SIZE)), F.lit(1))
    keyed = items.join(sized, ["user_code", "section"]).withColumn(
        "page", F.pmod(F.xxhash64("key"), pages).cast("int"))
    return (keyed.groupBy("user_code", "section", "page")
            .agg(F.sort_array(F.collect_list(F.struct("key", "item"))).alias("_items"))
            .select("user_code", "section", "page",
                    F.transform("_items", lambda s: s["item"]).alias("items")))


def user_bundle(app_users: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
                bsms: DataFrame, feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Nested login records: (user_code, role, section, page, items)."""
    u = users(app_users)
    roles = u.select("user_code", "role")
    hierarchy = roles.filter(F.col("role").isin(*HIERARCHY_ROLES)).select("user_code")
    own = _items(u.select("user_code", "user_name", "role"), "user", ["user_code"])
    targets = _items(team_targets(app_users, salesmen, supervisors, bsms)
                     .join(hierarchy, "user_code", "left_semi"),
                     "targets", ["section", "source", "line_no"])
    stored = customer_summary(feed, customers, salesmen)
    summaries = _items(summary_lookup(stored, app_users, salesmen, supervisors)
                       .join(hierarchy, "user_code", "left_semi"),
                       "summaries", ["customer_code", "salesman_code"])
    managers = u.filter(F.col("role") == MANAGEMENT).select("user_code")
    everyone = list_users(app_users).withColumnRenamed("user_code", "code")
    user_list = _items(fan_out(everyone, managers, "user_code"), "users",
                       ["code", "user_name", "role"])
    packed = _paged(own.unionByName(targets).unionByName(summaries).unionByName(user_list))
    return packed.join(roles, "user_code").select("user_code", "role", "section", "page",
                                                  "items")


def user_login(app_users: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
               bsms: DataFrame, feed: DataFrame, customers: DataFrame, user: str) -> DataFrame:
    """One user's login answer as flat rows: (section, item) with item as JSON.

    The user's role is looked up first (a blank or unknown code fails), so
    only the sections that role gets are built, each filtered to the user.
    """
    code, role = resolve_role(app_users, user)
    if role not in HIERARCHY_ROLES:
        return login_rows(app_users, code, role)
    targets = (team_targets(app_users, salesmen, supervisors, bsms)
               .filter(F.col("user_code") == F.lit(code)))
    bridge = org_bridge(users(app_users), salesmen, supervisors)
    return login_rows(app_users, code, role, targets,
                      summaries_for_user(feed, customers, salesmen, bridge, code, role))


def login_rows(app_users: DataFrame, code: str, role: str, targets: DataFrame | None = None,
               summaries: DataFrame | None = None) -> DataFrame:
    """The login answer of the user ``code`` from their targets and customer summaries.

    Management gets the user list instead, and other roles only their own row.
    """
    def items(df: DataFrame, section: str, *cols: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"),
                         F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("item"))

    person = ("user_code", "user_name", "role")
    own = (users(app_users).filter(F.col("user_code") == F.lit(code))
           .select(F.lit("user").alias("section"), F.to_json(F.struct(*person)).alias("item")))
    if role == MANAGEMENT:
        return own.unionByName(items(list_users(app_users), "users", *person))
    if role not in HIERARCHY_ROLES:
        return own
    return (own.unionByName(items(targets, "targets", "section", "source", "line_no", "tgt",
                                  "act_cy", "pct_tgt"))
            .unionByName(items(summaries, "summaries", "customer_code", "salesman_code",
                               "total_cy", "total_ly", "cnt", "var_pct")))
