"""Date and time text handling.

Sales days arrive as text in more than one layout, and survey visits carry
dates and times as text, spreadsheet serial numbers or day fractions.  These
helpers turn them into typed dates or display text with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layouts accepted for a sales day: ISO day, optionally with a midnight time,
# or day/month/year.
ISO_DAY = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?\z"
DMY_DAY = r"^\d{2}/\d{2}/\d{4}\z"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Spreadsheet serial day 0 (serial 1 is 1899-12-31).
SERIAL_EPOCH = "1899-12-30"
# Serial numbers accepted as dates lie strictly between these bounds.
SERIAL_MIN, SERIAL_MAX = 30000, 100000
MINUTES_PER_DAY = 1440


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_sale_date(col: Column | str) -> Column:
    """Typed date of a sales day text, or null.

    Accepts 'yyyy-MM-dd', 'yyyy-MM-dd 00:00:00' and 'dd/MM/yyyy'.  Anything
    else, and impossible days such as 2025-02-30, give null.
    """
    s = _c(col)
    return (
        F.when(s.rlike(ISO_DAY), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
        .when(s.rlike(DMY_DAY), F.try_to_date(s, "dd/MM/yyyy"))
    )


def normalize_date_text(col: Column | str) -> Column:
    """Display text of a survey visit date.

    '' stays ''.  Text holding a letter, or starting with an ISO day, loses a
    trailing ' 00:00:00'.  A number n with 30000 < n < 100000 is a spreadsheet
    serial and becomes 'dd MMM yyyy'.  Anything else is returned unchanged.
    Null is treated as ''.
    """
    s = F.coalesce(_c(col), F.lit(""))
    n = F.when(s.rlike(NUMBER), s.try_cast("double"))
    textual = s.rlike(r"\p{L}") | s.rlike(r"^\d{4}-\d{2}-\d{2}")
    serial_day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(n).cast("int"))
    return (
        F.when(s == "", F.lit(""))
        .when(textual, F.regexp_replace(s, r" 00:00:00$", ""))
        .when(n.isNotNull() & (n > SERIAL_MIN) & (n < SERIAL_MAX),
              F.date_format(serial_day, "dd MMM yyyy"))
        .otherwise(s)
    )


def normalize_time_text(col: Column | str) -> Column:
    """Display text of a survey visit time.

    '' stays ''.  'H:mm:00' or 'HH:mm:00' loses its zero seconds; other clock
    text is unchanged ('14:00' stays).  A day fraction in [0, 1), or a serial
    above 30000 with a non-zero fraction, becomes 'HH:mm' from the fraction
    times 1440 rounded half up (0.9999 gives '24:00').  Anything else is
    returned unchanged.  Null is treated as ''.
    """
    s = F.coalesce(_c(col), F.lit(""))
    n = F.when(s.rlike(NUMBER), s.try_cast("double"))
    frac = n - F.floor(n)
    minutes = F.floor(frac * F.lit(float(MINUTES_PER_DAY)) + F.lit(0.5))
    clock = F.concat(
        F.lpad(F.floor(minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(minutes, F.lit(60)).cast("string"), 2, "0"),
    )
    is_fraction = n.isNotNull() & (n >= 0) & (n < 1)
    is_serial_time = n.isNotNull() & (n > SERIAL_MIN) & (frac != 0)
    return (
        F.when(s == "", F.lit(""))
        .when(s.rlike(r"^\d{1,2}:\d{2}"), F.regexp_replace(s, r"^(\d{1,2}:\d{2}):00$", "$1"))
        .when(is_fraction | is_serial_time, clock)
        .otherwise(s)
    )


def normalize_dates(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, normalize_date_text(col))


def normalize_times(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, normalize_time_text(col))
