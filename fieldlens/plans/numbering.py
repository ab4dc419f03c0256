"""Distributed row numbering: 1..n in a total order without one-partition windows.

A global ``row_number()`` pulls every row into a single task, which fails
once one customer's lines are a large share of the data.  Instead the rows
are range-partitioned on the order keys (an explicit partition count, so
adaptive execution keeps the partitions as they are) and sorted within
partitions.  Each row's index inside its partition comes from
``monotonically_increasing_id`` (its low 33 bits count rows within a
partition), and partition offsets come from per-partition counts: one row
per partition, a proven-small table that is broadcast back.

The ranged rows, with their partition id and in-partition index as
columns, are written once as a table in the shared checkpoint folder; the
count pass and the numbering pass both read that table, so the input is
computed once and the lineage is cut.  The order keys must form a total
order (include a unique tie-break) so every row's place is well defined.
"""

from __future__ import annotations

from collections.abc import Sequence

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.plans.store import shared_root

LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: Sequence[Column | str], out: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1..n following ``order`` (ascending unless a Column says otherwise).

    The ranged rows are computed and written here; the numbering is lazy.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _partitions(df, partitions)
    pid = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(n, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_pid", pid)
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(pid, LOCAL_BITS)))
    spark = df.sparkSession
    path = f"{shared_root(spark)}/fieldlens/numbering-{uuid.uuid4().hex}"
    ranged.write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = rows.join(F.broadcast(offsets), "_pid")
    value = (F.col("_off") + F.col("_local") + F.lit(1))
    return numbered.withColumn(out, value).drop("_pid", "_local", "_off")


def number_small(df: DataFrame, order: Sequence[Column | str], out: str = "pos") -> DataFrame:
    """Row numbers over a result already known to be small (e.g. after a top-k limit)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.withColumn(out, F.row_number().over(Window.orderBy(*cols)))
