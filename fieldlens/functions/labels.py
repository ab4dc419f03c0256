"""Report labels: the signed percentage, trend word and amount text users see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Amounts show thousands separators and no trailing zeros in the decimals.
AMOUNT_PATTERN = "#,##0.##"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _grows(cy: Column, ly: Column) -> Column:
    """Whether (cy - ly) / ly is 0 or more; without a last year it counts as 0."""
    return (ly == 0) | (cy == ly) | ((cy > ly) == (ly > 0))


def percent_label(cy: Column | str, ly: Column | str) -> Column:
    """The change from ``ly`` to ``cy``, two amounts in cents, as '+12.3%'.

    It is rounded half up from its exact value to one decimal; the sign is
    judged before (-0.04 gives '-0.0%').
    """
    cy, ly = (_c(x) for x in (cy, ly))
    cents = [F.abs(x * 100).cast("decimal(20,0)") for x in (cy - ly, ly)]
    above, below = cents[0] * 2000 + cents[1], cents[1] * 2  # tenths of a percent plus a half
    tenths = F.when(below != 0, (above - above % F.nullif(below, F.lit(0))) / F.nullif(
        below, F.lit(0))).otherwise(0).cast("decimal(25,0)")
    digits = F.lpad(tenths.cast("string"), F.greatest(F.length(tenths.cast("string")), F.lit(2)), "0")
    return F.concat(F.when(_grows(cy, ly), "+").otherwise("-"),
                    F.left(digits, F.length(digits) - 1), F.lit("."), F.right(digits, F.lit(1)),
                    F.lit("%"))


def trend_label(cy: Column | str, ly: Column | str) -> Column:
    """'positive' for a change of 0 or more, else 'negative'."""
    return F.when(_grows(_c(cy), _c(ly)), "positive").otherwise("negative")


def amount_text(amount: Column | str) -> Column:
    """1234567.50 -> '1,234,567.5'; 1000.00 -> '1,000'; -5.25 -> '-5.25'."""
    return F.call_function("format_number", _c(amount), F.lit(AMOUNT_PATTERN))


def report_labels(df: DataFrame, var_col: str = "var_pct",
                  cy_col: str = "total_cy", ly_col: str = "total_ly") -> DataFrame:
    """Adds var_label, trend, cy_text and ly_text columns.

    The change is worked out from the amounts, since ``var_col`` is a rounded
    double; it has no label where that is null.
    """
    known = F.col(var_col).isNotNull()
    return df.withColumns({
        "var_label": F.when(known, percent_label(cy_col, ly_col)),
        "trend": F.when(known, trend_label(cy_col, ly_col)),
        "cy_text": amount_text(cy_col),
        "ly_text": amount_text(ly_col),
    })
