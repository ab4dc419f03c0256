"""Numeric column helpers: lenient number parsing, null-as-zero measures and
year-over-year change.

All of them are built-in expressions so they stay inside whole-stage codegen.
ANSI mode is on by default in Spark 4, so every text-to-number step uses
``try_cast`` and never raises on bad input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.text import trim_ws

# Longest leading decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
LEADING_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
# Leading integer: optional sign, then digits.
LEADING_INTEGER = r"^[+-]?\d+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def leading_decimal(col: Column | str) -> Column:
    """The number at the start of the trimmed text as a double, else 0.

    '1,234.5' -> 1, '12.5abc' -> 12.5, '1e3' -> 1000, '.5' -> 0.5, 'abc' -> 0.
    """
    txt = F.regexp_extract(trim_ws(_c(col)), LEADING_DECIMAL, 0)
    return F.coalesce(txt.try_cast("double"), F.lit(0.0))


def leading_integer(col: Column | str) -> Column:
    """The integer at the start of the trimmed text, else 0 ('7.9' -> 7, '8/10' -> 8)."""
    txt = F.regexp_extract(trim_ws(_c(col)), LEADING_INTEGER, 0)
    return F.coalesce(txt.try_cast("int"), F.lit(0))


def parse_numbers(df: DataFrame, cols: Iterable[str], as_integer: bool = False) -> DataFrame:
    """Replace text columns by their leading number (0 when there is none)."""
    f = leading_integer if as_integer else leading_decimal
    return df.withColumns({c: f(c) for c in cols})


def zero_if_null(col: Column | str) -> Column:
    """A null measure counts as 0 (decimal measures keep their type)."""
    c = _c(col)
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)"))


def zero_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Null, NaN or non-numeric measure values become 0.0 (double)."""
    out = {}
    for c in cols:
        d = F.col(c).try_cast("double")
        out[c] = F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(0.0))
    return df.withColumns(out)


def money_sum(col: Column | str) -> Column:
    """Sum of a decimal(18,2) measure with null as 0, returned as decimal(18,2)."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("decimal(18,2)")


def yoy_variance(cy: Column | str, ly: Column | str) -> Column:
    """(cy - ly) / ly * 100 as double; 0 when ly is 0 or null.

    The difference is taken in exact decimal arithmetic and only then turned
    into a double, so the result does not depend on summation order.  A
    negative ly flips the sign, as the report always did.
    """
    cyc, lyc = _c(cy), _c(ly)
    diff = (cyc - lyc).cast("double")
    return (
        F.when(lyc.isNull() | (lyc == 0), F.lit(0.0))
        .otherwise(diff / lyc.cast("double") * F.lit(100.0))
    )
