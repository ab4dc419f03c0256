"""Explicit schemas of the input tables and of the stored tables.

Inputs are read with these schemas so a drifting file fails loudly instead
of being inferred.  Codes stay strings so leading zeros survive; money is
decimal(18,2) and percentages decimal(8,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
MONEY = T.DecimalType(18, 2)
PCT = T.DecimalType(8, 2)
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TARGETS = (("tgt", MONEY), ("act_cy", MONEY), ("pct_tgt", PCT))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(("user_code", S), ("user_name", S), ("role", S)),
    "salesmen": _schema(("salesman_code", S), ("salesman", S), ("assigned_sup", S),
                        ("route_code", S), *TARGETS, ("line_no", LONG)),
    "supervisors": _schema(("supervisor_code", S), ("supervisor", S), ("route_code", S),
                           ("assigned_bsm", S), *TARGETS, ("line_no", LONG)),
    "bsms": _schema(("bsm_code", S), ("branch_manager", S), ("sector", S), ("branch", S),
                    *TARGETS, ("line_no", LONG)),
    "customers": _schema(("customer_code", S), ("customer", S), ("sector", S),
                         ("customer_class", S), ("region", S), ("branch", S)),
    "products": _schema(("product_id", S), ("brand", S), ("product_group", S),
                        ("sub_brand", S), ("product", S)),
    "sales_feed": _schema(("customer_code", S), ("salesman_code", S), ("product_id", S),
                          ("supervisor_code", S), ("route_code", S), ("day_date", S),
                          ("ach_cy", MONEY), ("ach_ly", MONEY), ("l3s", MONEY), ("l6s", MONEY),
                          ("act_cy", MONEY), ("act_ly", MONEY), ("file_name", S),
                          ("line_no", LONG), ("received_at", TS)),
    "master_extract": _schema(("supervisor_code", S), ("salesman_code", S),
                              ("branch_manager", S), ("route_code", S), ("customer_code", S),
                              ("customer", S), ("sector", S), ("customer_class", S),
                              ("region", S), ("branch", S), ("brand", S), ("product_group", S),
                              ("sub_brand", S), ("product", S), ("date", DATE),
                              ("l3s", MONEY), ("l6s", MONEY), ("ach_cy", MONEY),
                              ("ach_ly", MONEY), ("act_cy", MONEY), ("act_ly", MONEY),
                              ("line_no", LONG)),
    "survey_feed": _schema(("doc_id", LONG), ("fetched_at", TS), ("body", S)),
    "visit_forms": _schema(("form_id", LONG), ("submitted_at", TS), ("supervisor", S),
                           ("supervisor_code", S), ("customer_code", S), ("customer_name", S),
                           ("rating", INT),
                           ("photos", T.ArrayType(_schema(("name", S), ("mime", S),
                                                          ("data_url", S))))),
    "upload_cells": _schema(("file_name", S), ("sheet_name", S), ("sheet_no", INT),
                            ("row_no", INT), ("cells", T.ArrayType(S))),
    "access_attempts": _schema(("attempt_id", LONG), ("attempted_at", TS), ("user_name", S),
                               ("user_code", S)),
    "csv_lines": _schema(("file_name", S), ("line_no", LONG), ("text", S)),
    "portal_requests": _schema(("request_id", LONG), ("requested_at", TS), ("action", S),
                               ("user_code", S), ("customer_code", S)),
}

# Stored sales lines, as the loader writes them (partitioned by file_name).
SALES_COLUMNS = [
    "file_name", "line_no", "customer_code", "salesman_code", "product_id",
    "supervisor_code", "route_code", "day_date", "sale_date", "ach_cy", "ach_ly",
    "l3s", "l6s", "act_cy", "act_ly",
]
SALES_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()) if c == "sale_date" else INPUT_SCHEMAS["sales_feed"][c]
    for c in SALES_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([*SALES_SCHEMA, T.StructField("reason", T.StringType())])
SALES_CODES = ["customer_code", "salesman_code", "product_id", "supervisor_code", "route_code"]
MEASURES = ["ach_cy", "ach_ly", "l3s", "l6s", "act_cy", "act_ly"]

MASTER_COLUMNS = [
    "id", "supervisor_code", "salesman_code", "branch_manager", "route_code",
    "customer_code", "customer", "sector", "customer_class", "region", "branch", "brand",
    "product_group", "sub_brand", "product", "date", "l3s", "l6s", "ach_cy", "ach_ly",
    "act_cy", "act_ly",
]

SUMMARY_COLUMNS = [
    "customer_code", "customer", "salesman_code", "salesman", "supervisor_code",
    "route_code", "sector", "customer_class", "region", "branch", "total_l3s",
    "total_l6s", "total_cy", "total_ly", "total_ach_cy", "total_ach_ly", "cnt", "var_pct",
]

# Declared text limits (characters) of the stored tables.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "users": {"user_code": 20, "user_name": 100, "role": 50},
    "salesmen": {"salesman_code": 20, "salesman": 100, "assigned_sup": 20, "route_code": 20},
    "supervisors": {"supervisor_code": 20, "supervisor": 100, "route_code": 20,
                    "assigned_bsm": 20},
    "bsms": {"bsm_code": 20, "branch_manager": 100, "sector": 100, "branch": 100},
    "customers": {"customer_code": 50, "customer": 200, "sector": 100,
                  "customer_class": 50, "region": 100, "branch": 100},
    "products": {"product_id": 50, "brand": 100, "product_group": 100, "sub_brand": 100,
                 "product": 200},
    "sales": {"customer_code": 50, "salesman_code": 50, "product_id": 50,
              "supervisor_code": 50, "route_code": 50, "day_date": 20},
}


# Declared schemas of the stored tables (an ``id`` numbers rows in file order).
STORED_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_code", S), ("user_name", S), ("role", S)),
    "salesmen": _schema(("id", LONG), ("salesman_code", S), ("salesman", S),
                        ("assigned_sup", S), ("route_code", S), *TARGETS),
    "supervisors": _schema(("id", LONG), ("supervisor_code", S), ("supervisor", S),
                           ("route_code", S), ("assigned_bsm", S), *TARGETS),
    "bsms": _schema(("id", LONG), ("bsm_code", S), ("branch_manager", S), ("sector", S),
                    ("branch", S), *TARGETS),
    "master": _schema(("id", LONG), *[(c, INPUT_SCHEMAS["master_extract"][c].dataType)
                                      for c in MASTER_COLUMNS[1:]]),
    "customers": INPUT_SCHEMAS["customers"],
    "products": INPUT_SCHEMAS["products"],
    "customer_summary": _schema(
        ("customer_code", S), ("customer", S), ("salesman_code", S), ("salesman", S),
        ("supervisor_code", S), ("route_code", S), ("sector", S), ("customer_class", S),
        ("region", S), ("branch", S), ("total_l3s", MONEY), ("total_l6s", MONEY),
        ("total_cy", MONEY), ("total_ly", MONEY), ("total_ach_cy", MONEY),
        ("total_ach_ly", MONEY), ("cnt", LONG), ("var_pct", T.DoubleType()),
        ("_cy_values", LONG), ("last_refresh", TS)),
}
