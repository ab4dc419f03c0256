"""Scoring whole documents with a gated recurrent language model.

Word counts are taken over all training documents.  The 131,072 most frequent
words are known to the recurrent model, each by itself; any other word is
predicted as a rare one and then weighed by its own count.  All training documents also train the weights: each
task passes over its part from common weights, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.gru import REST, WORDS, Gru, run, start_model
from fieldlens.llm.tables import stage
from fieldlens.llm.words import word_hashes

END = np.uint64(0)  # closes every text and counts as a word
ADDED = 0.1  # pseudo-count of every word, and of one unseen word
WARM_UP = 2000  # documents that the common weights are first fitted on, at most about
SLICE = 1 << 14  # weights averaged in one group
COUNTED_WORDS = 2_000_000  # words whose counts are gathered before they are passed on
FIRST_BITS = 18  # of a hash, by which a known word is looked up
LN10 = np.log(10.0)


class Vocabulary(NamedTuple):
    """The words that the model knows by hash, with their counts and numbers in it.

    Their counts go to every task; those of other words are joined.
    """

    words: np.ndarray  # sorted
    counts: np.ndarray
    numbers: np.ndarray
    train_tokens: int
    distinct: int
    rest_tokens: int  # training tokens of words that the model does not know


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in ten, by a checksum of its id, is not learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, closed by END, and where each text begins."""
    words, first = word_hashes(texts)
    words = np.insert(np.where(words == END, np.uint64(1), words), first[1:], END)
    return words, first + np.arange(len(first))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): the occurrences of every word in a table of texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def summed() -> pd.DataFrame:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"word": word.view(np.int64), "n": n})

        for batch in batches:
            held.append(tokens(list(batch["text"]))[0])
            size += len(held[-1])
            if size > COUNTED_WORDS:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    return (texts.select("text").mapInPandas(counted, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The vocabulary from the counts of all words."""
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS).toPandas()
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    order, n = np.argsort(word), top["n"].to_numpy(np.int64)
    return Vocabulary(word[order], n[order], order, int(total["n"] or 0), int(total["v"]),
                      int(total["n"] or 0) - int(n.sum()))


def find(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word is in the sorted ``table``, or any place if it is not there.

    Hashes spread evenly, so their first bits lead close to the place.
    """
    shift, last = np.uint64(64 - FIRST_BITS), len(table) - 1
    starts = np.minimum(np.searchsorted(table, np.arange(1 << FIRST_BITS, dtype=np.uint64) << shift), last)
    at = starts.take((words >> shift).view(np.int64))
    going = np.flatnonzero((table.take(at) < words) & (at < last))
    while len(going):
        at[going] += 1
        place = at[going]
        going = going[(table.take(place) < words[going]) & (place < last)]
    return at


def look_up(known: Vocabulary, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each word and its number in the model; 0 and REST if it is not known there."""
    if not len(known.words):
        return np.zeros(len(words), np.int64), np.full(len(words), REST)
    at = find(known.words, words)
    there = known.words[at] == words
    return (np.where(there, known.counts[at], 0),
            np.where(there, known.numbers[at], REST))


# ---------------------------------------------------------------- training

def _changes(start: Gru, trained: Gru) -> np.ndarray:
    """By how much training moved each weight, in half precision to spare the shuffle."""
    return np.concatenate([(new - old).ravel() for new, old in
                           zip(trained.weights(), start.weights(), strict=True)]).astype(np.float16)


def _average(sets: pd.DataFrame) -> pd.DataFrame:
    """The mean change of one slice of the weights, by the words that each set learned from."""
    size = sets["words"].to_numpy(float)
    mean = sum(np.frombuffer(w, np.float16) * np.float32(n / size.sum())
               for w, n in zip(sets["changes"], size, strict=True))
    return pd.DataFrame({"slice": sets["slice"][:1], "changes": [mean.astype(np.float32).tobytes()]})


def train(texts: DataFrame, known: Vocabulary) -> Gru:
    """Weights learned from all ``texts``."""
    net = start_model(known.counts[np.argsort(known.numbers)], known.rest_tokens)
    total = texts.count()
    if total == 0:
        return net
    share = min(1.0, WARM_UP / total)
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    words, first = tokens(list(some.orderBy("doc_id").toPandas()["text"]))
    run(net, look_up(known, words)[1], first, train=True)
    shared = texts.sparkSession.sparkContext.broadcast((net, known))

    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, vocabulary = shared.value
        mine, size = start.copy(), 0
        for batch in batches:
            words, first = tokens(list(batch["text"]))
            run(mine, look_up(vocabulary, words)[1], first, train=True)
            size += len(words)
        if size:
            changes = _changes(start, mine)
            for i in range(0, len(changes), SLICE):
                yield pd.DataFrame({"slice": [i], "changes": [changes[i:i + SLICE].tobytes()],
                                    "words": [size]})

    sets = texts.select("text").mapInPandas(passed, "slice int, changes binary, words long")
    mean = sets.groupBy("slice").applyInPandas(_average, "slice int, changes binary").toPandas()
    change = np.frombuffer(b"".join(mean.sort_values("slice")["changes"]), np.float32)
    edges = np.cumsum([w.size for w in net.weights()])[:-1]
    for w, part in zip(net.weights(), np.split(change, edges), strict=True):
        w += part.reshape(w.shape)
    return net


# ---------------------------------------------------------------- scoring

def score(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Both scores are log10 probabilities of the whole text with its closing
    token: ``base_score`` from word counts alone, ``score`` from the recurrent
    model.  ``n_known`` counts tokens seen in training.  A null or empty text
    is its closing token alone.  Repeated rows are scored each.  Without
    training documents every word is unseen.
    """
    training = documents.where(~held_out()).select("doc_id", "text")
    counts = stage(count_words(training), "counts")
    known = frequent_words(counts)
    net = train(training, known)
    shared = documents.sparkSession.sparkContext.broadcast((net, known))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, vocabulary = shared.value
        for batch in batches:
            words, first = tokens(list(batch["text"]))
            n, number = look_up(vocabulary, words)
            doc = np.repeat(np.arange(len(batch)), np.diff(first))
            like = run(weights, number, first)
            seen = number != REST

            def total(values: np.ndarray, doc: np.ndarray = doc, size: int = len(batch)):
                return np.bincount(doc, values, size)

            weight = np.where(seen, np.log10(n + ADDED), 0.0)
            rare = np.flatnonzero(~seen)
            yield pd.DataFrame({
                "row": batch["row"], "doc_id": batch["doc_id"], "n_tokens": np.diff(first),
                "n_known": total(seen).astype(np.int64), "weight": total(weight),
                "model": total(like) / LN10,
                "rare": np.split(words[rare].view(np.int64),
                                 np.searchsorted(rare, first[1:-1]))})

    rows = stage(
        documents.select(F.monotonically_increasing_id().alias("row"),
                         F.col("doc_id").cast("long"), "text")
        .mapInPandas(scored, "row long, doc_id long, n_tokens long, n_known long, weight double, "
                             "model double, rare array<long>"),
        "scores")
    # Words that the model does not know meet their counts by a join; none of them is common.
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("_weight")))
    added = F.coalesce("_weight", F.lit(0.0))
    whole = np.log10(known.train_tokens + ADDED * (known.distinct + 1))
    rest = np.log10(known.rest_tokens + ADDED * (max(known.distinct - WORDS, 0) + 1))
    return rows.join(rare, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(known.train_tokens).cast("long").alias("train_tokens"),
        (F.col("weight") + added - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("model") + added - F.size("rare") * float(rest)).alias("score"))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihoods of the ``documents`` table."""
    return score(spark.read.parquet(f"{tables}/documents.parquet"))
