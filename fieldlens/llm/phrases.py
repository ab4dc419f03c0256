"""Collocations: phrases of two to four words that occur together more than apart.

The words of all texts form a weighted graph: its nodes are runs of three words,
its edges the runs of four that lead from one node to the next.  Only these
longest runs are counted, and the shorter ones with which a piece of text ends.
All shorter counts follow from the flow through the graph: a run of words occurs
as often as the runs that prolong it, plus the times a piece ends with it.

A word that is too rare for any phrase ends a run as the end of a piece does,
which keeps most of the graph from being built at all.  A run whose flow nearly
all passes through one longer run lies on a path without branches; such paths
are compacted into their longest runs, and only those are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import join_spread, stage
from fieldlens.llm.words import byte_set, hash_words

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
BREAKS = byte_set(b".,;:!?\n\v\f\r")
GAPS = BREAKS | byte_set(b" \t")

MIN_COUNT = 30
TOP = 2000
COMPACTED = 80  # percent of a run's flow that one longer run carries on a path without branches
PART_BYTES = 1 << 22
FILTER_BITS = 1 << 24  # of the filter for rare words, whatever the number of words
TOP_PARTS = 256


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """The texts of one language after the other, each closed by a break, in parts."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            raw = text.encode().lower()
            held.setdefault(lang, []).append(raw)
            size += len(raw) + 1
            if size >= PART_BYTES:
                yield from ((k, b"\n".join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, text, n): how often each word occurs, ``word`` being its hash.

    One more row per language, with an empty text, counts all its words.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, data in _by_language(batches):
            start, end, hashes = hash_words(data, GAPS)
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            text = [data[i:j].decode() for i, j in zip(start[at], end[at], strict=True)]
            yield pd.DataFrame({"lang": lang, "word": np.append(word.view(np.int64), 0),
                                "text": [*text, ""], "n": np.append(n, len(hashes))})

    return (texts.mapInPandas(counted, "lang string, word long, text string, n long")
            .groupBy("lang", "word", "text").agg(F.sum("n").alias("n")))


def frequent_bits(words: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets every word of ``words`` pass, and few others."""
    bit = F.pmod("word", F.lit(FILTER_BITS))
    rows = (words.select(F.floor(bit / 32).alias("at"), (bit % 32).cast("int").alias("bit"))
            .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return table


def longest_runs(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, w1..w4, n): the edges, and runs of two or three words that end a piece.

    From each word a run goes on to the fourth word, the end of its piece or a
    rare word; missing words are 0.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, data in _by_language(batches):
            start, _, hashes = hash_words(data, GAPS)
            piece = np.searchsorted(np.flatnonzero(BREAKS[np.frombuffer(data, np.uint8)]), start)
            bit = hashes % np.uint64(FILTER_BITS)
            known = (frequent[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 > 0
            onward = np.zeros(len(hashes) + LONGEST, bool)  # does the run reach the next word?
            onward[:max(len(hashes) - 1, 0)] = known[:-1] & known[1:] & (piece[:-1] == piece[1:])
            padded = np.append(hashes, np.zeros(LONGEST, np.uint64)).view(np.int64)
            first = np.flatnonzero(onward)
            columns, reached = {"lang": lang, "w1": padded[first]}, np.ones(len(first), bool)
            for k, name in enumerate(WORDS[1:]):
                reached = reached & onward[first + k]
                columns[name] = np.where(reached, padded[first + k + 1], 0)
            yield pd.DataFrame(columns)

    return (texts.mapInPandas(runs, "lang string, " + ", ".join(f"{w} long" for w in WORDS))
            .groupBy("lang", *WORDS).agg(F.count(F.lit(1)).alias("n")))


def flow(runs: DataFrame, length: int) -> DataFrame:
    """(lang, w1.., a): counts of the runs of ``length`` words, from those that prolong them."""
    words = WORDS[:length]
    return (runs.where(F.col(words[-1]) != 0).groupBy("lang", *words)
            .agg(F.sum("n").alias("a")))


def _with_parts(runs: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """``runs`` with the counts of their first 1, 2... words (``heads``) and of the
    rest behind each (``tails``), from the two shorter runs that overlap in them."""
    words, inner = WORDS[:length], WORDS[:length - 1]
    for side, other, keys in (("heads", "tails", inner), ("tails", "heads", words[1:])):
        counts = F.concat("heads", F.array("a")) if side == "heads" else F.concat(
            F.array("a"), "tails")
        part = shorter.select("lang", *(F.col(w).alias(k) for w, k in zip(inner, keys, strict=True)),
                              counts.alias(side))
        runs = join_spread(runs, part, ["lang", *keys], words)
    return runs


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's best phrases.

    Letters A-Z count as a-z.  Texts are cut at ``.,;:!?`` and line ends, and
    words at spaces and tabs; phrases stay within a piece.  Null texts are empty,
    and a null lang is ``und``.  ``a`` is how often the phrase occurs, ``n`` the
    number of words in the language.  The phrase is cut in two where that gives
    the lowest score, floor(2000000 * a / (l + r)) with the counts ``l`` and
    ``r`` of its parts; of equal scores the first cut counts.  Phrases that
    occur less than ``min_count`` times are left out, and so are those of which
    COMPACTED percent lie in one longer phrase.  The best ``top`` come by score,
    then count, then phrase.  Repeated rows count each; other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    enough = F.col("n") >= min_count
    words = stage(count_words(texts).where(enough | (F.col("text") == "")), "words")
    totals = words.where("text = ''").select("lang", F.col("n").alias("all_words"))
    words = words.where((F.col("text") != "") & enough)
    runs = stage(longest_runs(texts, frequent_bits(words)), "runs")

    none = F.array().cast("array<long>")
    shorter = words.select("lang", F.col("word").alias("w1"), F.col("n").alias("a"),
                           none.alias("heads"), none.alias("tails"))
    levels = []
    for length in range(2, LONGEST + 1):
        found = stage(flow(runs, length).where(F.col("a") >= min_count), "flow")
        shorter = stage(_with_parts(found, shorter, length), "parts")
        levels.append(shorter)

    scored = None
    for length, level in enumerate(levels, 2):
        keys = ["lang", *WORDS[:length]]
        if length < LONGEST:  # compact paths without branches into their longer runs
            longer = levels[length - 1]
            onward = longer.select(*keys, F.col("a").alias("most")).union(
                longer.select("lang", *WORDS[1:length + 1], "a"))
            level = (level.join(onward.groupBy(*keys).agg(F.max("most").alias("most")), keys, "left")
                     .where(f"most IS NULL OR most < a * {COMPACTED / 100}BD"))
        level = level.withColumns({w: F.lit(0).cast("long") for w in WORDS[length:]})
        level = level.select("lang", *WORDS, "a", F.expr(
            "array_min(transform(heads, (l, i) -> struct("
            "(2000000BD * a) div (cast(l as decimal(20,0)) + tails[i]) as score,"
            " i as cut, l as l, tails[i] as r)))").alias("best"))
        scored = level if scored is None else scored.union(level)
    scored = stage(scored.select("lang", *WORDS, "a", "best.l", "best.r", "best.score"), "scored")
    return _named(_best(scored, top), words, top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language and those level with the last,
    found in parts side by side and then among what these leave."""
    order = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64(*WORDS), F.lit(TOP_PARTS))
    for keys in (["lang", "_part"], ["lang"]):
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
        scored = scored.withColumn("_part", part).withColumn("_rank", rank).where(
            F.col("_rank") <= top).drop("_rank", "_part")
    return stage(scored, "best")


def _named(best: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """``best`` with its words written out, ranked."""
    each = best.select("lang", *WORDS, F.posexplode(F.array(*WORDS)).alias("at", "word")).where(
        "word <> 0")
    text = (join_spread(each, words.select("lang", "word", "text"), ["lang", "word"], WORDS)
            .groupBy("lang", *WORDS).agg(F.array_sort(F.collect_list(F.struct("at", "text")))
                                         .alias("texts"))
            .select("lang", *WORDS, F.array_join("texts.text", " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(
        F.desc("score"), F.desc("a"), "phrase"))
    return (best.join(text, ["lang", *WORDS]).withColumn("rank", rank.cast("long"))
            .where(F.col("rank") <= top))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of each language in the ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
