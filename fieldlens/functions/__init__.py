"""Column-level building blocks, all made of built-in Spark expressions."""

from fieldlens.functions.dates import (
    normalize_date_text,
    normalize_dates,
    normalize_time_text,
    normalize_times,
    parse_sale_date,
)
from fieldlens.functions.labels import amount_text, percent_label, report_labels, trend_label
from fieldlens.functions.numbers import (
    leading_decimal,
    leading_integer,
    money_sum,
    parse_numbers,
    yoy_variance,
    zero_if_null,
    zero_measures,
)
from fieldlens.functions.text import (
    EDGE_WHITESPACE,
    clean_keys,
    is_blank,
    literal_contains,
    normalize_role,
    normalize_roles,
    trim_ws,
)

__all__ = [
    "EDGE_WHITESPACE", "amount_text", "clean_keys", "is_blank", "leading_decimal",
    "leading_integer", "literal_contains", "money_sum", "normalize_date_text",
    "normalize_dates", "normalize_role", "normalize_roles", "normalize_time_text",
    "normalize_times", "parse_numbers", "parse_sale_date", "percent_label",
    "report_labels", "trend_label", "trim_ws", "yoy_variance", "zero_if_null",
    "zero_measures",
]
