"""Moving the history of the wide master into customers, products and thin sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.sales import MAX_SALES_CODE
from fieldlens.plans.store import Warehouse

CUSTOMERS, PRODUCTS, LINES, REFUSED = (
    "history_customers", "history_products", "history_sales", "history_refused")
CUSTOMER_LABELS = ["customer", "sector", "customer_class", "region", "branch"]
PRODUCT_LABELS = ["brand", "product_group", "sub_brand", "product"]
MEASURES = ["l3s", "l6s", "ach_cy", "ach_ly", "act_cy", "act_ly"]


def refusal() -> F.Column:
    """Why a master line cannot become a sales line, or null when it can."""
    codes = ("customer_code", "salesman_code")
    return F.coalesce(*(F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in codes),
                      *(F.when(F.char_length(c) > MAX_SALES_CODE, F.lit(f"too_long:{c}")) for c in codes))


def product_key() -> F.Column:
    """44 characters that are the same exactly for equal product labels, nulls included."""
    return F.base64(F.unhex(F.sha2(F.to_json(F.array(*PRODUCT_LABELS)), 256)))


def normalize_master(master: DataFrame, wh: Warehouse) -> DataFrame:
    """Store the master's history in the normalised design; returns (table_name, row_count).

    ``master`` holds loaded master rows.  A customer gets the greatest value
    of each label over its lines, a product is one distinct set of labels, and
    refused lines are kept with their reason.  Every table is replaced as a
    whole, so running again gives the same rows.
    """
    marked = master.withColumns({"reason": refusal(), "product_id": product_key()})
    accepted = marked.filter("reason IS NULL")
    # Grouping on the labels first keeps the maxima of texts off the sorted path.
    labels = accepted.select("customer_code", *CUSTOMER_LABELS).distinct()
    tables = {
        CUSTOMERS: labels.groupBy("customer_code").agg(*(F.max(c).alias(c) for c in CUSTOMER_LABELS)),
        PRODUCTS: accepted.select("product_id", *PRODUCT_LABELS).distinct(),
        LINES: accepted.select("id", "customer_code", "salesman_code", "supervisor_code", "route_code",
                               "product_id", "date", *MEASURES),
        REFUSED: marked.filter("reason IS NOT NULL").drop("product_id")}
    counts = []
    for name, rows in tables.items():
        wh.replace(name, rows)
        counts.append((name, wh.read(name).count()))
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def history_lines(wh: Warehouse) -> DataFrame:
    """The stored history with its labels, one row per sales line."""
    return (wh.read(LINES).join(wh.read(CUSTOMERS), "customer_code").join(wh.read(PRODUCTS), "product_id")
            .select("id", "customer_code", "salesman_code", "supervisor_code", "route_code", "product_id",
                    "date", *MEASURES, *CUSTOMER_LABELS, *PRODUCT_LABELS))
