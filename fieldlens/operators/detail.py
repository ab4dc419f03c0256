"""Customer drill-down: one customer's lines as one user may see them, the
filters, totals and re-sorting applied to them, and per-customer KPIs and
filter facets.

The single-user drill-downs resolve the user's role once (a one-row lookup
that also fails fast on a blank or unknown user) and then apply the matching
visibility rule as plain filters plus a semi-join against that user's team.
The customer filter is also applied to the raw code with ``contains`` so the
Parquet reader can skip row groups before codes are trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.numbers import money_sum, yoy_variance
from fieldlens.functions.text import EDGE_WHITESPACE, literal_contains, trim_ws
from fieldlens.operators.sales import customer_labels, loaded_lines, product_labels
from fieldlens.operators.scope import org_bridge, resolve_role, rows_for_user, users
from fieldlens.plans.loads import master_ids
from fieldlens.plans.numbering import number_rows
from fieldlens.schemas import MASTER_COLUMNS

DETAIL_COLUMNS = [
    "pos", "file_name", "line_no", "customer_code", "customer", "sector", "customer_class",
    "region", "branch", "salesman_code", "supervisor_code", "route_code", "brand",
    "product_group", "sub_brand", "product", "date", "l3s", "l6s", "ach_cy", "ach_ly",
    "act_cy", "act_ly",
]
TEXT_FIELDS = ["sector", "customer_class", "brand", "product_group", "sub_brand", "product",
               "date"]
MEASURE_FIELDS = ["ach_cy", "ach_ly", "act_cy", "act_ly"]
SEARCH_FIELDS = ["brand", "product", "product_group", "sub_brand", "date"]


def blank_checked(value: str | None, what: str) -> str:
    """A parameter without its edge whitespace; fails if nothing is left."""
    key = (value or "").strip(EDGE_WHITESPACE)
    if not key:
        raise ValueError(f"{what} is blank")
    return key


def customer_detail(feed: DataFrame, customers: DataFrame, products: DataFrame,
                    app_users: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
                    user: str, customer: str) -> DataFrame:
    """Every stored sales line of ``customer`` that ``user`` may see, labelled and numbered.

    pos follows sale_date, brand, product (nulls first), then file_name and
    line_no.  Lines without a customer or product master row keep null labels.
    """
    cust = blank_checked(customer, "customer")
    user_code, role = resolve_role(app_users, blank_checked(user, "user"))
    lines = customer_lines(feed, cust)
    bridge = org_bridge(users(app_users), salesmen, supervisors)
    seen = rows_for_user(lines, role, user_code, bridge)
    labelled = (seen.join(customer_labels(customers), "customer_code", "left")
                .join(product_labels(products), "product_id", "left")
                .withColumn("date", F.col("day_date")))
    numbered = number_rows(labelled, ["sale_date", "brand", "product", "file_name", "line_no"])
    return numbered.withColumn("pos", F.col("pos").cast("int")).select(*DETAIL_COLUMNS)


def customer_lines(feed: DataFrame, customer: str) -> DataFrame:
    """Stored sales lines of one trimmed customer code.

    The raw code is first filtered with ``contains``, which the Parquet
    reader evaluates against row-group statistics and pages before any
    trimming or de-duplication; the exact trimmed match follows.
    """
    raw = feed.filter(F.col("customer_code").contains(customer))
    return loaded_lines(raw).filter(F.col("customer_code") == F.lit(customer))


def detail_search(detail: DataFrame, brand: str = "", date: str = "", text: str = "") -> DataFrame:
    """Drill-down rows passing the brand, date and free-text filters (ANDed).

    An empty value means no filter.  brand and date match exactly.  text is
    a case-insensitive literal substring of any one of brand, product,
    product_group, sub_brand or date; it is not trimmed.
    """
    out = detail
    if brand:
        out = out.filter(F.col("brand") == F.lit(brand))
    if date:
        out = out.filter(F.col("date") == F.lit(date))
    if text:
        hit: Column = F.lit(False)
        for c in SEARCH_FIELDS:
            hit = hit | literal_contains(c, text)
        out = out.filter(hit)
    return out


def detail_totals(filtered: DataFrame) -> DataFrame:
    """One row of achieved and actual totals; all four are 0 when nothing passes."""
    return filtered.agg(money_sum("ach_cy").alias("total_ach_cy"),
                        money_sum("ach_ly").alias("total_ach_ly"),
                        money_sum("act_cy").alias("total_cy"),
                        money_sum("act_ly").alias("total_ly"))


def row_variance() -> Column:
    """Per-line change: 0 when act_ly is null or 0, null act_cy counted as 0."""
    cy = F.coalesce(F.col("act_cy"), F.lit(0).cast("decimal(18,2)"))
    return yoy_variance(cy, F.col("act_ly"))


def detail_sort(filtered: DataFrame, field: str, desc: bool = False) -> DataFrame:
    """Stable re-sort of filtered drill-down rows; sort_pos numbers the result.

    Measures and var_pct compare numerically with null as 0; text compares by
    the Unicode root collation with null as ''.  Rows that compare equal keep
    their pos order in both directions.
    """
    if field in MEASURE_FIELDS:
        key = F.coalesce(F.col(field).cast("double"), F.lit(0.0))
    elif field == "var_pct":
        key = row_variance()
    elif field in TEXT_FIELDS:
        key = F.collate(F.coalesce(F.col(field), F.lit("")), "UNICODE")
    else:
        raise ValueError(f"cannot sort by {field!r}")
    keyed = filtered.withColumn("_key", key)
    first = F.col("_key").desc() if desc else F.col("_key").asc()
    numbered = number_rows(keyed, [first, F.col("pos").asc()], "sort_pos")
    return numbered.withColumn("sort_pos", F.col("sort_pos").cast("int")).drop("_key")


def labelled_lines(feed: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    """Stored sales lines with the brand and product name of their product id."""
    lines = loaded_lines(feed, ["customer_code", "product_id", *cols])
    labels = product_labels(products).select("product_id", "brand", "product")
    return lines.join(labels, "product_id", "left")


def customer_kpis(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: totals, change and distinct brand and product-name counts.

    Null brand or product name counts as one value, case matters.
    """
    lines = labelled_lines(feed, products, ["act_cy", "act_ly"])
    agg = (lines.groupBy("customer_code")
           .agg(money_sum("act_cy").alias("total_cy"), money_sum("act_ly").alias("total_ly"),
                F.count_distinct(F.struct("brand")).alias("brands"),
                F.count_distinct(F.struct("product")).alias("products")))
    return agg.select("customer_code", "total_cy", "total_ly",
                      yoy_variance("total_cy", "total_ly").alias("var_pct"),
                      "brands", "products")


def detail_facets(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer, the sorted distinct brands and day texts offered as filters."""
    lines = labelled_lines(feed, products, ["day_date"])
    brands = lines.select("customer_code", F.lit("brand").alias("facet"),
                          F.col("brand").alias("value"))
    dates = lines.select("customer_code", F.lit("date").alias("facet"),
                         F.col("day_date").alias("value"))
    values = brands.unionByName(dates).filter(F.col("value").isNotNull()).distinct()
    w = F.row_number().over(Window.partitionBy("customer_code", "facet").orderBy("value"))
    return values.withColumn("pos", w.cast("int"))


# ---------------------------------------------------------------- wide master

def customer_detail_flat(master: DataFrame, app_users: DataFrame, salesmen: DataFrame,
                         supervisors: DataFrame, user: str, customer: str) -> DataFrame:
    """Master rows of ``customer`` within ``user``'s scope, numbered by date, brand, product, id.

    ``master`` is the loaded master table (trimmed codes and an ``id``).
    """
    cust = blank_checked(customer, "customer")
    user_code, role = resolve_role(app_users, blank_checked(user, "user"))
    rows = master.filter(F.col("customer_code") == F.lit(cust))
    bridge = org_bridge(users(app_users), salesmen, supervisors)
    seen = rows_for_user(rows, role, user_code, bridge)
    numbered = number_rows(seen, ["date", "brand", "product", "id"])
    return numbered.select(F.col("pos").cast("int"), *MASTER_COLUMNS)


def customer_detail_flat_from_extract(extract: DataFrame, app_users: DataFrame,
                                      salesmen: DataFrame, supervisors: DataFrame,
                                      user: str, customer: str) -> DataFrame:
    """:func:`customer_detail_flat` straight from the raw wide extract.

    Only the line numbers of the whole extract are ranked to obtain the
    master ids (one narrow column is shuffled); the wide rows are read for
    the one customer only, pruned on the raw code before trimming.
    """
    cust = blank_checked(customer, "customer")
    user_code, role = resolve_role(app_users, blank_checked(user, "user"))
    rows = trimmed_customer_filter(extract, cust).withColumns(
        {c: trim_ws(c) for c in ("supervisor_code", "salesman_code", "route_code",
                                 "customer_code")})
    bridge = org_bridge(users(app_users), salesmen, supervisors)
    seen = rows_for_user(rows, role, user_code, bridge)
    with_ids = seen.join(master_ids(extract), "line_no")
    numbered = number_rows(with_ids, ["date", "brand", "product", "id"])
    return numbered.select(F.col("pos").cast("int"), F.col("id").cast("long"),
                           *MASTER_COLUMNS[1:])


def trimmed_customer_filter(df: DataFrame, customer: str) -> DataFrame:
    """Rows whose trimmed customer_code equals ``customer``, pruned on the raw code first."""
    return (df.filter(F.col("customer_code").contains(customer))
            .filter(trim_ws("customer_code") == F.lit(customer)))


def detail_bundle(detail: DataFrame, page_size: int = 5_000) -> DataFrame:
    """The drill-down packed for export: (page, total, rows) with rows in pos order.

    Pages hold ``page_size`` consecutive positions, so no page grows with
    the customer; ``total`` (the row count, a scalar subquery) is on every page.
    """
    total = detail.agg(F.count(F.lit(1))).scalar()
    fields = [c for c in detail.columns if c != "pos"]
    paged = detail.withColumn("page", ((F.col("pos") - 1) / F.lit(page_size)).cast("int"))
    return (paged.groupBy("page")
            .agg(F.sort_array(F.collect_list(F.struct("pos", *fields))).alias("rows"))
            .select("page", total.alias("total"), "rows"))
