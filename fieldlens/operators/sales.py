"""Sales lines and dimension lookups shared by the analytics jobs.

Sales lines arrive as delivered file lines.  A file may be delivered twice,
in which case every line of it appears twice and identical; the pair
(file_name, line_no) names a line.  Identical business lines under different
line numbers are real sales and are always kept.

De-duplication is a ``distinct`` over only the columns a job needs (always
including file_name and line_no).  Because copies are identical in every
column, that equals one row per (file_name, line_no); it plans as a hash
aggregate, where ``dropDuplicates`` on the key would need a sort-based
``first()`` for the string columns.  Lines are dealt out by their key first:
few of them are copies, so a step before the shuffle would only hold every
line that a task reads in memory.  Jobs over the loaded sales table (one partition per
delivered file, already de-duplicated by the loader) skip this step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.dates import parse_sale_date
from fieldlens.functions.text import trim_ws
from fieldlens.schemas import SALES_CODES, SALES_COLUMNS

KEY = ["file_name", "line_no"]
# Longest code the sales table accepts.
MAX_SALES_CODE = 50
# Line numbers of one file that are stored together, so that a large file fills several tasks.
LINES_TOGETHER = 1 << 18
DAILY_FILE_PREFIX = "sales_daily_"


def distinct_lines(feed: DataFrame, cols: Sequence[str] = (), ranged: bool = False) -> DataFrame:
    """One row per (file_name, line_no), keeping only ``cols`` besides the key.

    With ``ranged`` every partition holds a range of keys, as files are stored.
    """
    lines = feed.select(*KEY, *[c for c in cols if c not in KEY])
    return (lines.repartitionByRange(*KEY) if ranged else lines.repartition(*KEY)).distinct()


def by_file(lines: DataFrame) -> DataFrame:
    """``lines`` dealt out in ranges of line numbers of one file, as files are stored.

    The range follows from the line alone, so nothing has to compute the lines
    an extra time to look for bounds.
    """
    place = F.floor(F.col("line_no") / LINES_TOGETHER)
    return lines.repartition("file_name", place)


def trimmed_lines(feed: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Distinct lines with every code column among ``cols`` trimmed."""
    lines = distinct_lines(feed, cols)
    return lines.withColumns({c: trim_ws(c) for c in cols if c in SALES_CODES})


def keyed_lines(feed: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Trimmed distinct lines that carry customer, salesman and product codes.

    Lines where any of the three is null are left out, as the summaries do.
    """
    need = list(dict.fromkeys(list(cols) + ["customer_code", "salesman_code", "product_id"]))
    lines = trimmed_lines(feed, need)
    lines = lines.filter(F.col("customer_code").isNotNull()
                         & F.col("salesman_code").isNotNull()
                         & F.col("product_id").isNotNull())
    return lines.select(*KEY, *[c for c in cols if c not in KEY])


def quarantine_reason() -> F.Column:
    """Why a trimmed line cannot be stored, or null when it can."""
    c, s, p = F.col("customer_code"), F.col("salesman_code"), F.col("product_id")
    return (
        F.when(c.isNull(), F.lit("null_customer_code"))
        .when(s.isNull(), F.lit("null_salesman_code"))
        .when(p.isNull(), F.lit("null_product_id"))
        .when(F.length(c) > MAX_SALES_CODE, F.lit("too_long:customer_code"))
        .when(F.length(s) > MAX_SALES_CODE, F.lit("too_long:salesman_code"))
        .when(F.length(p) > MAX_SALES_CODE, F.lit("too_long:product_id"))
    )


def staged_lines(feed: DataFrame, cols: Sequence[str] | None = None,
                 ranged: bool = False) -> DataFrame:
    """Every distinct delivered line prepared for storage, with a ``reason`` column.

    Codes are trimmed, daily files get 0 for the l3s/l6s columns they lack,
    the full export keeps its nulls, and ``sale_date`` parses ``day_date``.
    ``reason`` is null for lines that can be stored; a ``reason`` that the reader
    of the file gave is kept.  ``cols`` limits the
    output to the key, those columns and ``reason``; the de-duplication then
    only carries the columns needed, since ``distinct`` blocks column pruning.
    ``ranged`` is that of ``distinct_lines``.
    """
    want = [c for c in (cols or SALES_COLUMNS) if c not in KEY]
    need = set(want) | {"customer_code", "salesman_code", "product_id"}
    if "sale_date" in need:
        need.add("day_date")
    raw = [c for c in SALES_COLUMNS if c != "sale_date" and (c in need or c in KEY)]
    unread = F.col("reason") if "reason" in feed.columns else F.lit(None).cast("string")
    lines = distinct_lines(feed.withColumn("_unread", unread), [*raw, "_unread"], ranged)
    daily = F.col("file_name").startswith(DAILY_FILE_PREFIX)
    zero = F.lit(0).cast("decimal(18,2)")
    derived = {c: trim_ws(c) for c in SALES_CODES if c in need}
    if "l3s" in need:
        derived["l3s"] = F.when(daily, F.coalesce("l3s", zero)).otherwise(F.col("l3s"))
    if "l6s" in need:
        derived["l6s"] = F.when(daily, F.coalesce("l6s", zero)).otherwise(F.col("l6s"))
    if "sale_date" in need:
        derived["sale_date"] = parse_sale_date("day_date")
    lines = lines.withColumns(derived)
    reason = F.coalesce("_unread", quarantine_reason())
    return lines.withColumn("reason", reason).select(*KEY, *want, "reason")


def loaded_lines(feed: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The lines the sales loader stores: staged lines that pass every check."""
    out = [c for c in (cols or SALES_COLUMNS) if c not in KEY]
    return (staged_lines(feed, out).filter(F.col("reason").isNull())
            .select(*KEY, *out))


def customer_labels(customers: DataFrame) -> DataFrame:
    """One label row per trimmed customer code; the smallest stored code wins.

    Columns: customer_code (trimmed), customer, sector, customer_class, region, branch.
    """
    labels = ["customer", "sector", "customer_class", "region", "branch"]
    picked = (customers
              .groupBy(trim_ws("customer_code").alias("key"))
              .agg(F.min_by(F.struct(*labels), F.col("customer_code")).alias("v")))
    return picked.select(F.col("key").alias("customer_code"),
                         *[F.col(f"v.{c}").alias(c) for c in labels])


def product_labels(products: DataFrame) -> DataFrame:
    """One label row per trimmed product id; the smallest stored id wins."""
    labels = ["brand", "product_group", "sub_brand", "product"]
    picked = (products
              .groupBy(trim_ws("product_id").alias("key"))
              .agg(F.min_by(F.struct(*labels), F.col("product_id")).alias("v")))
    return picked.select(F.col("key").alias("product_id"),
                         *[F.col(f"v.{c}").alias(c) for c in labels])


def salesman_names(salesmen: DataFrame) -> DataFrame:
    """One name per trimmed salesman code: the greatest name over its route rows."""
    return (salesmen
            .groupBy(trim_ws("salesman_code").alias("salesman_code"))
            .agg(F.max("salesman").alias("salesman")))
