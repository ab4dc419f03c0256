"""Interleaving sources of documents to target weights: earliest deadline first.

Each source's documents form runs of half a block.  The source's weight gives
every run a release, before which it would put the source a block ahead, and a
deadline, from which on the source would be a block behind.  Both keep a
tenth of a run clear of the whole block, so that rounded weights never reach it.
Slots are filled one by one with the released run whose deadline comes first.

To do so side by side, slots are cut into segments, and a tree tells which runs
belong in each.  Sources are joined in pairs, the two lightest first, until one
tree holds them all.  Where two sides meet, run i of a side with share p of the
pair takes turn (i + 1/2) / p, rounded down for one side and up for the other,
which fills every turn once.  A pair adds at most half a run of deviation, scaled
by the source's share of the pair; as shares shrink at least like Fibonacci
numbers on the way up, a source is never 1.7 runs off.  So the runs of a segment
can all meet their deadlines within it, and then earliest deadline first does.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.tables import rank_within

BLOCK = 16
SEGMENT = 64  # slots
DAMPING = 0.5
WHOLE = 10 ** 17  # weights count in such parts, finer than a double tells them apart
TURNS = ("source string, weight decimal(18,0), total decimal(18,0), "
         "path array<struct<whole: decimal(18,0), twice: decimal(18,0), less: int>>")


def turns(weights: Mapping[str | None, float]) -> list[tuple]:
    """Rows of ``TURNS``: each source's weight and its pairs, innermost first."""
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    total = sum(map(Fraction, weights.values()))
    parts = {s: max(1, round(Fraction(w) / total * WHOLE)) for s, w in weights.items()}
    paths: dict[str | None, list[tuple]] = {s: [] for s in parts}
    sides = [(w, i, [s]) for i, (s, w) in enumerate(
        sorted(parts.items(), key=lambda x: (x[0] is not None, x[0] or "")))]
    heapq.heapify(sides)
    for i in range(len(parts), 2 * len(parts) - 1):
        pair = [heapq.heappop(sides), heapq.heappop(sides)]
        whole = pair[0][0] + pair[1][0]
        for less, (own, _, sources) in enumerate(pair):
            for s in sources:
                paths[s].append((Decimal(whole), Decimal(2 * own), less))
        heapq.heappush(sides, (whole, i, pair[0][2] + pair[1][2]))
    every = Decimal(sum(parts.values()))
    return [(s, Decimal(w), every, paths[s]) for s, w in parts.items()]


def damped_weights(documents: DataFrame, damping: float = DAMPING) -> dict[str | None, float]:
    """Target weights from the sources' sizes: large sources are held back,
    small ones lifted.  Sources are few; one row each comes to the caller."""
    return {r["source"]: r["count"] ** damping
            for r in documents.groupBy("source").count().collect()}


def source_key() -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))


def earliest_first(segment: str, docs: str) -> Column:
    """A map from the slots that the tree gave a segment's runs to their final slots.

    ``docs`` is an array with the documents of the segment; the one at place 0
    stands for its run.  A slot without a released run stays empty.
    """
    runs = (f"transform(filter({docs}, d -> d.place = 0), "
            "d -> struct(d.deadline as deadline, d.turn as turn, d.release as release))")
    return F.expr(f"""map_from_entries(aggregate(
        sequence({segment} * {SEGMENT}L, {segment} * {SEGMENT}L + {SEGMENT - 1}L),
        struct({runs} as open, cast(array() as array<struct<turn: bigint, slot: bigint>>) as done),
        (state, now) -> transform(
            array(array_min(filter(state.open, run -> run.release <= now))),
            next -> if(next is null, state, struct(
                filter(state.open, run -> run.turn <> next.turn) as open,
                concat(state.done, array(struct(next.turn as turn, now as slot))) as done)))[0],
        state -> state.done))""")


def mix(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
        block: int = BLOCK) -> DataFrame:
    """(doc_id, source, slot, release, deadline, position), one row per document.

    Reading the documents by ``position`` gives every prefix the target
    weights, to less than one block per source, as long as all sources last;
    then the others go on in their proportions.  A slot holds a run of half a
    block, taken from slot ``release`` on and before ``deadline``.  Positions rise but may
    leave gaps.  Within a source the order is that of a hash of doc_id.
    ``weights`` must name every source, null included; by default they come
    from the sources' sizes.  Repeated rows share one position.  An empty table
    gives an empty result.
    """
    if block < 2:
        raise ValueError("a block holds two documents or more")
    run = block // 2
    if weights is None:
        weights = damped_weights(documents)
    # One row per source.
    table = documents.sparkSession.createDataFrame(turns(weights), TURNS).withColumn(
        "_key", source_key()).drop("source")
    each = documents.select("doc_id", "source").distinct().withColumn("_key", source_key())
    placed = (rank_within(each, ["_key"], ["doc_id"])
              .withColumn("_run", F.floor(F.col("rank") / run))
              .join(F.broadcast(table), "_key")
              .select("doc_id", "source", (F.col("rank") % run).alias("place"),
                      F.expr("aggregate(path, _run, (n, pair) -> (cast(2 * n + 1 as decimal(19,0)) * pair.whole"
                             " - pair.less) div pair.twice)").alias("turn"),
                      F.expr("greatest(0L, cast(10 * _run - 9 as decimal(19,0)) * total div (10 * weight))").alias("release"),
                      F.expr("(cast(10 * _run + 19 as decimal(19,0)) * total + 10 * weight - 1) div (10 * weight)")
                      .alias("deadline")))
    # A segment holds at most SEGMENT runs, whatever the sizes of the sources.
    segments = (placed.groupBy(F.expr(f"turn div {SEGMENT}").alias("_segment"))
                .agg(F.collect_list(F.struct(*placed.columns)).alias("_docs"))
                .withColumn("_slots", earliest_first("_segment", "_docs")))
    return (segments.select("_slots", F.inline("_docs"))
            .withColumn("slot", F.col("_slots")[F.col("turn")])
            .select("doc_id", "source", "slot", "release", "deadline",
                    (F.col("slot") * run + F.col("place")).alias("position")))


def in_mixed_order(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
                   block: int = BLOCK) -> DataFrame:
    """``documents`` with all columns, laid out in the order of ``mix``: reading
    the partitions one after the other follows the target weights."""
    order = mix(documents, weights, block).select(
        F.col("doc_id").alias("_doc"), source_key().alias("_key"), F.col("position").alias("_position"))
    rows = documents.join(order, documents["doc_id"].eqNullSafe(F.col("_doc"))
                          & (source_key() == F.col("_key")))
    return (rows.repartitionByRange("_position").sortWithinPartitions("_position")
            .select(*(documents[c] for c in documents.columns)))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table interleaved to damped source weights."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
