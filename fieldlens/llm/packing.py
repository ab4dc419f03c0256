"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes full windows and one remainder.  The remainders are
known by a histogram of at most ``window`` lengths, whatever the size of the
corpus.  Shallow combinations of two to four lengths that fill a window are
enumerated; non-negative least squares finds how often each must repeat to use
up the histogram.  The rounded counts and a greedy filling of what is left make
a plan, and each remainder finds its sequence by its length and its rank among
the remainders of that length.

Where the documents' order matters, it is cut into stretches of as many pieces.
Each stretch is planned by itself, and its sequences follow their longest pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.llm.mixing import source_key
from fieldlens.llm.tables import rank_within, stage
from fieldlens.llm.tokens import default_tokenizer, encoder
from fieldlens.plans.numbering import number_rows

WINDOW = 2048
END_ID = 1
PARTNERS = 12  # combinations of three and of four lengths that each length starts
STEPS = 300
STRETCH = 2048  # pieces planned together where their order matters
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def cut_pieces(documents: DataFrame, tokenizer: str, window: int,
               group: Column | None = None) -> DataFrame:
    """Every document's ids, closed by ``END_ID``, as windows and a remainder,
    each with the document's ``group``, a string."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = END_ID.to_bytes(4, "little")
        with encoder(tokenizer).task() as ids:
            for batch in batches:
                rows = []
                for doc, text, own in zip(batch["doc_id"], batch["text"], batch["group"],
                                          strict=True):
                    data = ids(text) + end
                    total = len(data) // 4
                    for start in range(0, total, window):
                        piece = data[4 * start:4 * (start + window)]
                        rows.append((doc, start, len(piece) // 4, crc32(piece), total, own))
                yield pd.DataFrame(rows, columns=[*(c.split()[0] for c in PIECES.split(", ")),
                                                  "group"])

    group = F.lit("") if group is None else group
    return documents.select(F.col("doc_id").cast("long"), "text", group.alias("group")
                            ).mapInPandas(cut, f"{PIECES}, group string")


# ---------------------------------------------------------------- the plan

def combinations(histogram: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combinations of up to four present lengths that fill a window exactly.

    All pairs, and for each length ``PARTNERS`` triples and quadruples with
    partners drawn as often as they occur.  One row each, padded with 0.
    """
    window = len(histogram) - 1
    there = np.flatnonzero(histogram)
    draw = np.random.default_rng(seed)
    made = [np.stack([there, window - there, 0 * there, 0 * there], 1)]
    for parts in (3, 4):
        first = np.repeat(there, PARTNERS)
        some = draw.choice(there, (len(first), 2), p=histogram[there] / histogram.sum())
        if parts == 3:
            some[:, 1] = 0
        made.append(np.column_stack([first, some, window - first - some.sum(1)]))
    rows = np.concatenate(made)
    rows = rows[(rows[:, 1:].min(1) >= 0) & (rows.sum(1) == window)]
    rows = rows[(histogram[rows] > 0).all(1) | (rows == 0).any(1)]
    rows = np.unique(-np.sort(-rows, 1), axis=0)
    return rows[((rows == 0) | (histogram[rows] > 0)).all(1)]


def repeats(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: how often each
    combination repeats so that their lengths together match the histogram."""
    want = histogram.astype(float)
    want[0] = 0
    used = rows > 0
    pull = (want[rows] * used).sum(1)
    x = np.full(len(rows), want.sum() / max(used.sum(), 1))
    for _ in range(STEPS):
        have = np.bincount(rows.ravel(), (x[:, None] * used).ravel(), len(want))
        x *= pull / np.maximum((have[rows] * used).sum(1), 1e-9)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, count): sequences to build, using up the histogram exactly."""
    window = len(histogram) - 1
    left = histogram.astype(np.int64)
    left[0] = 0
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0

    def take(lengths: list[int], most: int) -> None:
        each = {n: lengths.count(n) for n in lengths}
        count = min(most, *(int(left[n]) // k for n, k in each.items()))
        if count > 0:
            plan.append((tuple(lengths), count))
            for n, k in each.items():
                left[n] -= count * k

    if left.any():
        rows = combinations(left)
        x = repeats(rows, left)
        for k in np.argsort(-x, kind="stable"):
            if x[k] >= 0.5:
                take([int(n) for n in rows[k] if n], round(x[k]))
    there = np.flatnonzero(left).tolist()
    while there:  # greedily: the longest piece, then the longest that still fits
        room, lengths = window, []
        while room > 0 and (k := bisect_right(there, room)):
            fitting = next((n for n in reversed(there[:k]) if left[n] > lengths.count(n)), None)
            if fitting is None:
                break
            lengths.append(fitting)
            room -= fitting
        take(lengths, int(left.max()))
        there = [n for n in there if left[n]] if any(not left[n] for n in lengths) else there
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """The plan by length and rank: rows (length, first rank, first sequence,
    offset), sorted, each valid up to the next row of its length."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, count in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + count
            offset += n
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.

    A null or empty text is one piece holding only the closing id.  Repeated
    rows are packed each.  An empty table gives an empty result.  The plan has
    at most a few rows per combination of lengths, so its size depends on
    ``window`` and not on the corpus.
    """
    pieces = stage(cut_pieces(documents, tokenizer, window).drop("group"), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    table = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(histogram)))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = table.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            wanted = (batch["length"].to_numpy() << 48) + batch["rank"].to_numpy()
            found = rows[np.searchsorted(keys, wanted, "right") - 1]
            batch["sequence_id"] = found[:, 2] + batch["rank"].to_numpy() - found[:, 1]
            batch["offset"] = found[:, 3]
            yield batch.drop(columns="rank")

    ranked = rank_within(pieces, ["length"], ["doc_id", "start", "ids_crc32"])
    return ranked.select(*pieces.columns, F.col("rank").cast("long")).mapInPandas(
        placed, f"{PIECES}, sequence_id long, offset long")


def pack_in_order(documents: DataFrame, order: DataFrame, tokenizer: str, window: int = WINDOW,
                  stretch: int = STRETCH) -> DataFrame:
    """As ``pack``, but reading the sequences in order follows ``order``.

    That is a table (doc_id, source, position) with one row for each document.
    Every ``stretch`` pieces in that order share their sequences with no others.
    """
    # Only the pieces, not the texts, are joined and sorted.
    pieces = stage(cut_pieces(documents, tokenizer, window, source_key()), "pieces")
    order = order.select(F.col("doc_id").cast("long").alias("_doc"), source_key().alias("_key"),
                         F.col("position").alias("_position"))
    placed = pieces.join(order, F.col("doc_id").eqNullSafe(F.col("_doc"))
                         & (F.col("group") == F.col("_key")))
    pieces = number_rows(placed, ["_position", "doc_id", "start", "ids_crc32"], "_n")

    def planned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_n", ignore_index=True)
        length = rows["length"].to_numpy()
        table = places(plan_sequences(np.bincount(length, minlength=window + 1)))
        rank = rows.groupby("length").cumcount().to_numpy()
        found = table[np.searchsorted((table[:, 0] << 48) + table[:, 1], (length << 48) + rank,
                                      "right") - 1]
        sequence = found[:, 2] + rank - found[:, 1]
        # Every sequence starts with its longest piece, and these are in order.
        turn = np.empty(sequence.max() + 1, np.int64)
        turn[sequence[found[:, 3] == 0]] = np.arange(len(turn))
        return rows.drop(columns="_n").assign(sequence_id=turn[sequence], offset=found[:, 3])

    columns = [c.split()[0] for c in PIECES.split(", ")]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = stage(
        pieces.select(*columns, "_n", F.floor((F.col("_n") - 1) / stretch).alias("_stretch"))
        .repartition(parts, "_stretch").groupBy("_stretch")
        .applyInPandas(planned, f"{PIECES}, _stretch long, sequence_id long, offset long"), "filled")
    # One row for each stretch.
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = filled.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("_size")).select(
        "_stretch", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return filled.join(sizes, "_stretch").select(
        *columns, (F.col("_before") + F.col("sequence_id")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
