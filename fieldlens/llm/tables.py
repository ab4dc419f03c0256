"""Helpers shared by the text jobs: staged tables, ranks within groups, components."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.plans.store import shared_root

RANK_BUCKETS = 4096
SPREAD = 256


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it.  The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/fieldlens/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                out: str = "rank", buckets: int = RANK_BUCKETS) -> DataFrame:
    """``df`` with ``out`` = 0, 1, 2... within each group of ``keys``, in hash order.

    A group is dealt into hash buckets of ``order`` that are numbered side by
    side and shifted by the sizes of the buckets before them, so one group may
    hold most rows.  ``order`` must identify a row within its group; equal
    rows get different numbers.  ``df`` is read twice: stage it if it is dear.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, "_bucket",
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside))
            .join(shift, [*keys, "_bucket"])
            .withColumn(out, F.col("_shift") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_shift"))


def join_spread(rows: DataFrame, table: DataFrame, keys: Sequence[str],
                by: Sequence[str | Column], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has at most one row per key.

    One key may hold most of ``rows``: they are dealt into parts by a hash of
    ``by``, and each part that a key really has gets a copy of the key's row.
    ``rows`` is read twice: stage it if it is dear.  Keys are never null.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(SPREAD)))
    copies = dealt.select(*keys, "_part").distinct().join(table, list(keys))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of an undirected graph given as links (a, b).

    ``component`` is the smallest node that can be reached.  Every round hangs
    the neighbours of each node on the smallest of them, first the larger
    neighbours, then the smaller ones, until all links are stars; the number
    of rounds grows with the logarithm of a component's width.  Nodes without
    links, or only linked to themselves, are absent.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                               F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                             F.col("m").alias("v"))
                 .where("u <> v").distinct())
        large = stage(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v")))
                 .where("u <> v").distinct())
        edges = stage(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .distinct())
