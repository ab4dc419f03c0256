"""The tree of shared beginnings of conversations that borrow each other's first turns.

A conversation may begin with the first turns of another one and go on with its
own.  Such a text is never put together.  Every stored turn carries the product
of its conversation up to there, a polynomial over turn digests modulo a prime.
Products of a borrowed head and of the own turns behind it combine by one
multiplication and one addition, so each beginning of a rebuilt conversation is
a pair of numbers.  Equal pairs make a node of the tree; that its members really
agree is then checked by the digests of the stored turns that they refer to,
and other polynomials are taken should they not.

Sums over subtrees need no walk through the tree: every node belongs to its
smallest member, which owns the lower end of its own path, and the members of a
node bring along all that they own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import join_spread, stage

PRIME = (1 << 61) - 1
#: Pairs of bases; the next pair is only needed if two beginnings share a product.
BASES = ((1_390_127_644_923_870_211, 774_310_052_871_660_109),
         (2_011_764_890_113_527_867, 348_009_127_765_001_243),
         (901_224_376_610_884_537, 1_777_003_652_190_448_301))
BLOCK = 1024  # turns of one conversation that are summed up in one piece
LISTED_TOGETHER = 10_000  # conversation ids that are joined into one text at a time
NODE = ["depth", "a", "b"]


# ---------------------------------------------------------------- arithmetic

def _times(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Products modulo PRIME of values below it, in 64 bits."""
    low, half = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
    s1, s30, s31, s61 = (np.uint64(s) for s in (1, 30, 31, 61))
    middle = (x & low) * (y >> s31) + (x >> s31) * (y & low)
    value = (((x >> s31) * (y >> s31)) << s1) + (middle >> s30) + ((middle & half) << s31) \
        + (x & low) * (y & low)
    value = (value & np.uint64(PRIME)) + (value >> s61)
    return np.where(value >= PRIME, value - np.uint64(PRIME), value)


def powers(bases: Sequence[int]):
    """A column function: both ``bases`` to the power of a column, modulo PRIME."""

    @F.pandas_udf("a long, b long")
    def raised(exponents: pd.Series) -> pd.DataFrame:
        left = exponents.to_numpy(np.uint64)
        out = [np.ones(len(left), np.uint64) for _ in bases]
        square = list(bases)
        while left.any():
            odd = (left & np.uint64(1)).astype(bool)
            for i, base in enumerate(square):
                out[i][odd] = _times(out[i][odd], np.uint64(base))
                square[i] = base * base % PRIME
            left = left >> np.uint64(1)
        return pd.DataFrame({"a": out[0].astype(np.int64), "b": out[1].astype(np.int64)})

    return raised


def times(x: str, y: str) -> Column:
    return ((F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)"))
            % F.lit(PRIME)).cast("long")


def plus(x: Column | str, y: Column | str) -> Column:
    return ((F.col(x) if isinstance(x, str) else x) + y) % F.lit(PRIME)


def minus(x: Column | str, y: Column | str) -> Column:
    return F.pmod((F.col(x) if isinstance(x, str) else x) - y, F.lit(PRIME))


def running_sums(rows: DataFrame, key: str, place: str, order: Sequence[str | Column],
                 values: dict[str, Column]) -> DataFrame:
    """``rows`` with sums of ``values`` over the rows of the same ``key`` up to each one.

    ``place`` is the first of ``order``.  Stretches of BLOCK places are summed side
    by side and shifted by the sums of those before, so one key may hold most rows.
    """
    dealt = rows.withColumn("_block", F.coalesce(
        F.floor(F.col(place) / BLOCK), F.lit(-(1 << 60))))  # null comes first
    inside = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    exact = {name: value.cast("decimal(19,0)") for name, value in values.items()}
    shifts = (dealt.groupBy(key, "_block").agg(*(F.sum(v).alias(n) for n, v in exact.items()))
              .select(key, "_block", *(F.coalesce(F.sum(n).over(earlier), F.lit(0))
                                       .alias(f"_before_{n}") for n in exact)))
    return (dealt.withColumns({n: F.sum(v).over(inside) for n, v in exact.items()})
            .join(shifts, [key, "_block"])
            .withColumns({n: F.col(n) + F.col(f"_before_{n}") for n in exact})
            .drop("_block", *(f"_before_{n}" for n in exact)))


# ---------------------------------------------------------------- beginnings

def stored_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, ta, tb, bytes): turns in order, from place 1, with their digests."""
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    placed = running_sums(rows, "conv_id", "turn", [F.asc_nulls_first("turn"), "role", "text"],
                          {"place": F.lit(1)})
    digest = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text")
                    .cast("binary"), 256)
    part = {name: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
            for name, at in (("ta", 1), ("tb", 16))}
    return placed.select("conv_id", F.col("place").cast("long").alias("place"),
                         part["ta"].alias("ta"), part["tb"].alias("tb"),
                         F.octet_length("text").cast("long").alias("bytes"))


def beginnings(turns: DataFrame, heads: DataFrame, bases: Sequence[int]) -> DataFrame:
    """One row per rebuilt conversation and number of first turns, from 0.

    (a, b) is the product of these turns, (pa, pb) that of all but the last;
    ``ta``, ``tb`` and ``bytes`` are those of the last turn; ``ends`` tells the whole.
    """
    weighed = (stage(turns.withColumn("w", powers(bases)("place"))
                     .select("*", "w.a", "w.b")
                     .select("conv_id", "place", "ta", "tb", "bytes",
                             times("ta", "a").alias("sa"), times("tb", "b").alias("sb")), "turns"))
    known = running_sums(weighed, "conv_id", "place", ["place"],
                         {"va": F.col("sa"), "vb": F.col("sb")})
    known = stage(known.withColumns({v: (F.col(v) % F.lit(PRIME)).cast("long")
                                     for v in ("va", "vb")}), "products")
    lengths = known.groupBy("conv_id").agg(F.max("place").alias("turns"))

    # How each conversation is put together: ``taken`` turns of its base, then its own.
    joints = stage(
        join_spread(heads, lengths.select(F.col("conv_id").alias("base_id"),
                                          F.col("turns").alias("base_turns")),
                    ["base_id"], ["conv_id"], "left")
        .join(lengths, "conv_id", "left")
        .select("conv_id", "base_id", "head",
                F.least("head", F.coalesce("base_turns", F.lit(0))).alias("taken"),
                F.greatest(F.col("turns") - F.col("head"), F.lit(0)).alias("own")), "joints")
    total = F.col("taken") + F.col("own")
    root = joints.select("conv_id", F.lit(0).cast("long").alias("depth"),
                         *(F.lit(0).cast("long").alias(c)
                           for c in ("a", "b", "pa", "pb", "ta", "tb", "bytes")),
                         (total == 0).alias("ends"))

    borrowed = joints.where("taken > 0").select(
        "conv_id", "base_id", F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("place"),
        "taken", total.alias("total"))
    borrowed = stage(join_spread(borrowed, known.withColumnRenamed("conv_id", "base_id"),
                                 ["base_id", "place"], ["conv_id"]), "borrowed")
    head = borrowed.select("conv_id", F.col("place").alias("depth"),
                           F.col("va").alias("a"), F.col("vb").alias("b"),
                           minus("va", F.col("sa")).alias("pa"), minus("vb", F.col("sb")).alias("pb"),
                           "ta", "tb", "bytes", (F.col("place") == F.col("total")).alias("ends"))

    # Own turns move up where the base had fewer turns than were to be taken: their
    # products are divided by the missing places and added to that of the head.
    inverse = [pow(b, -1, PRIME) for b in bases]
    moved = (joints.where("own > 0")
             .join(borrowed.where("place = taken").select(
                 "conv_id", F.col("va").alias("ha"), F.col("vb").alias("hb")), "conv_id", "left")
             .join(known.select("conv_id", F.col("place").alias("head"), F.col("va").alias("oa"),
                                F.col("vb").alias("ob")), ["conv_id", "head"], "left")
             .na.fill(0, ["ha", "hb", "oa", "ob"])
             .withColumn("w", powers(inverse)(F.col("head") - F.col("taken")))
             .select("conv_id", "head", "taken", total.alias("total"), "ha", "hb", "oa", "ob",
                     F.col("w.a").alias("wa"), F.col("w.b").alias("wb"))
             .select("conv_id", "head", "taken", "total", "wa", "wb",
                     minus("ha", times("oa", "wa")).alias("da"),
                     minus("hb", times("ob", "wb")).alias("db")))
    own = join_spread(known, moved, ["conv_id"], ["place"]).where("place > head")
    depth = F.col("place") - F.col("head") + F.col("taken")
    own = own.select("conv_id", depth.alias("depth"), plus("da", times("va", "wa")).alias("a"),
                     plus("db", times("vb", "wb")).alias("b"), times("sa", "wa").alias("sa"),
                     times("sb", "wb").alias("sb"), "ta", "tb", "bytes",
                     (depth == F.col("total")).alias("ends"))
    own = own.select("conv_id", "depth", "a", "b", minus("a", F.col("sa")).alias("pa"),
                     minus("b", F.col("sb")).alias("pb"), "ta", "tb", "bytes", "ends")
    return root.union(head).union(own)


# ---------------------------------------------------------------- the tree

def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids (column ``conv_id``), ascending with commas.

    Ids are joined in pieces side by side; only the digest runs over a node's
    pieces one by one, and holds none of them.
    """
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / LISTED_TOGETHER).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")),
                                            lambda c: c.cast("string")), ",").alias("ids")))

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *now, ids in batch.itertuples(index=False):
                if now == node:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        done.append((*node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if digest:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
            .mapInPandas(digested, "depth long, a long, b long, ends_sha256 string"))


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per node; ``clash`` tells that its members do not end in equal turns
    behind equal beginnings."""
    same = ["ta", "tb", "pa", "pb"]
    found = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("bytes").alias("bytes"), *(F.min(c).alias(c) for c in same),
        *(F.max(c).alias(f"max_{c}") for c in same))
    clash = F.lit(False)
    for c in same:
        clash = clash | (F.col(c) != F.col(f"max_{c}"))
    return found.withColumn("clash", clash).drop(*(f"max_{c}" for c in same))


def prefix_tree(conversations: DataFrame, heads: DataFrame | None = None,
                bases: Sequence[Sequence[int]] = BASES) -> DataFrame:
    """Every distinct beginning of the rebuilt conversations, as the nodes of a tree.

    ``conversations`` has conv_id, turn, role and text.  Turns count in the order
    of turn (null first), then role and text; null roles and texts are empty,
    and turns without a conv_id belong to no conversation.  ``heads`` (conv_id,
    base_id, head), one row per conversation, has each begin with the first
    ``head`` turns of ``base_id``, as far as there are any, followed by its own
    turns after its first ``head``; by default they stay as they are.

    Returns per node: ``conv_id``, its smallest member; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``,
    nodes without children below it or itself; ``saved_tokens``, the bytes of last
    turns that members after the first repeat, summed over its subtree; and
    ``ends_sha256`` of the ids of members without further turns.  Without
    conversations there is no node.
    """
    if heads is None:
        heads = conversations.select("conv_id", F.col("conv_id").alias("base_id"),
                                     F.lit(0).alias("head")).distinct()
    heads = stage(heads.where("conv_id IS NOT NULL").select(
        "conv_id", "base_id", F.col("head").cast("long").alias("head")), "heads")
    turns = stage(stored_turns(conversations), "turns")
    for pair in bases:
        paths = stage(beginnings(turns, heads, pair), "beginnings")
        nodes = stage(_nodes(paths), "nodes")
        if nodes.where("clash").isEmpty():
            break
    else:
        raise RuntimeError("different beginnings share a product under all bases")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"),
                         F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    children = (nodes.where("depth > 0")
                .groupBy((F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"),
                         F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stage(
        join_spread(nodes, above, ["depth", "pa", "pb"], ["conv_id"], "left")
        .join(children, NODE, "left").na.fill(0, ["n_children"])
        .withColumns({"saved": (F.col("n_convs") - 1) * F.col("bytes"),
                      "leaf": (F.col("n_children") == 0).cast("long")})
        .select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "saved", "leaf"),
        "nodes")

    sums = {"saved": F.col("saved"), "leaf": F.col("leaf")}
    owned = nodes.groupBy("conv_id").agg(*(F.sum(v).alias(f"all_{n}") for n, v in sums.items()))
    below = (join_spread(paths.select("conv_id", *NODE), owned, ["conv_id"], ["depth"])
             .groupBy(*NODE).agg(*(F.sum(f"all_{n}").alias(f"all_{n}") for n in sums)))
    higher = running_sums(nodes, "conv_id", "depth", ["depth"],
                          {f"to_{n}": v for n, v in sums.items()})
    subtree = {n: (F.col(f"all_{n}") - F.col(f"to_{n}") + F.col(n)).cast("long") for n in sums}
    return (higher.join(below, NODE)
            .join(list_digests(paths.where("ends").select("conv_id", *NODE)), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    subtree["leaf"].alias("n_leaves"), subtree["saved"].alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
                    .alias("ends_sha256")))


FAMILY = 5
LONGEST_HEAD = 8


def family_heads(conversations: DataFrame) -> DataFrame:
    """Conversations of a family begin like its first; a checksum says how far."""
    ids = conversations.select("conv_id").distinct()
    return ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("base_id"),
                      (F.crc32(F.col("conv_id").cast("string").cast("binary"))
                       % (LONGEST_HEAD + 1)).alias("head"))


def conversation_tree(spark: SparkSession, tables: str) -> DataFrame:
    """The tree of the ``conversations`` table, each begun like the first of its family."""
    conversations = spark.read.parquet(f"{tables}/conversations.parquet")
    return prefix_tree(conversations, family_heads(conversations))
