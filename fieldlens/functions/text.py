"""String helpers for codes, roles and free text.

Codes arrive padded with spaces, tabs, no-break spaces or a trailing carriage
return.  Every comparison in the library is made on codes with that edge
whitespace removed, once, with a JVM-side ``btrim`` (no regex, no UDF).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends of a code: space, tab, no-break space, CR, LF.
EDGE_WHITESPACE = " \t\u00a0\r\n"


def trim_ws(col: Column | str) -> Column:
    """Remove edge whitespace (space, tab, no-break space, CR, LF); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(EDGE_WHITESPACE))


def clean_keys(df: DataFrame, cols: Iterable[str], upper: bool = False) -> DataFrame:
    """Trim the given code columns in place; optionally upper-case them too."""
    exprs = {}
    for c in cols:
        e = trim_ws(c)
        exprs[c] = F.upper(e) if upper else e
    return df.withColumns(exprs)


def normalize_role(col: Column | str) -> Column:
    """Role text as compared by the login rules: null to '', trimmed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(trim_ws(F.coalesce(c, F.lit(""))))


def normalize_roles(df: DataFrame, col: str = "role") -> DataFrame:
    return df.withColumn(col, normalize_role(col))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or empty after trimming edge whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_ws(c) == F.lit(""))


def literal_contains(col: Column | str, needle: str) -> Column:
    """Case-insensitive literal substring test; '%' and '_' are ordinary characters.

    A null column never matches.  ``instr`` is used instead of ``like`` so that
    no wildcard escaping is needed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.instr(F.lower(c), needle.lower()) > 0, F.lit(False))
