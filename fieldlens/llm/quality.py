"""Choosing good documents by importance resampling.

Two hashed n-gram models are counted, one over documents labelled good and one
over all documents.  The ratio of the two says how much more likely a text is
among the good ones.  As many documents as the labelled rows suggest are then
drawn without replacement by adding Gumbel noise to the log-weights and taking
the highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.tables import stage
from fieldlens.llm.words import BASE, in_parts, mix, word_hashes
from fieldlens.plans.numbering import number_rows

BUCKETS = 1 << 17
LABELLED_ROWS = 200_000  # labelled documents used, at most about
PRIOR = 20.0  # pseudo-counts that pull rare n-grams towards a ratio of 1
LENGTH = 1000.0  # texts count as if this long, so that length itself earns nothing
GOOD_OVER_BAD = 20.0  # losing a good document costs as much as keeping so many bad ones
NO_WORDS = -1e6


class Selection(NamedTuple):
    """Log-ratios by n-gram bucket and the lowest perturbed log-weight that is drawn."""

    ratios: np.ndarray
    cut: float


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each is from.

    A word repeated at once is one n-gram of its own, whatever the word.
    """
    words, first = word_hashes(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = np.where(words[1:] == words[:-1], np.uint64(1),
                     mix(words[:-1] * np.uint64(BASE) + words[1:]))
    inside = doc[1:] == doc[:-1]
    return (np.concatenate([words, pairs[inside]]) % np.uint64(BUCKETS)).astype(np.int64), \
        np.concatenate([doc, doc[1:][inside]])


def count_ngrams(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts by bucket over the rows marked ``good`` and over all rows."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, whole = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in (b.iloc[part] for b in batches for part in in_parts(len(b))):
            bucket, doc = ngrams(list(batch["text"]))
            whole += np.bincount(bucket, minlength=BUCKETS)
            good += np.bincount(bucket[batch["good"].to_numpy(bool)[doc]], minlength=BUCKETS)
        there = np.flatnonzero(whole)
        yield pd.DataFrame({"bucket": there, "good": good[there], "whole": whole[there]})

    rows = (documents.select("text", "good")
            .mapInPandas(counted, "bucket long, good long, whole long")
            .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("whole").alias("whole"))
            .toPandas())  # at most BUCKETS rows
    out = np.zeros((2, BUCKETS))
    out[:, rows["bucket"].to_numpy(np.int64)] = rows[["good", "whole"]].to_numpy(float).T
    return out[0], out[1]


def log_weight(ratios: np.ndarray):
    """A column function: the log-weight of a text, as if it were ``LENGTH`` n-grams long."""

    @F.pandas_udf("double")
    def weighed(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), NO_WORDS)
        for part in in_parts(len(texts)):
            bucket, doc = ngrams(list(texts.iloc[part]))
            n = np.bincount(doc, minlength=len(out[part]))
            total = np.bincount(doc, ratios[bucket], len(n))
            out[part] = np.where(n > 0, LENGTH * total / np.maximum(n, 1), NO_WORDS)
        return pd.Series(out)

    return weighed


def gumbel(doc_id: str) -> Column:
    """Gumbel noise that is always the same for one document."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return -F.log(-F.log(uniform))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log-weight that parts good from bad labelled documents at the least cost."""
    if not len(weights) or good.all():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.cumsum(good) / max(good.sum(), 1) * GOOD_OVER_BAD
    kept = 1 - np.cumsum(~good) / (~good).sum()
    cost = np.concatenate([[1.0], lost + kept])
    k = int(np.flatnonzero(cost == cost.min()).mean())
    if k == 0:
        return -np.inf
    return float((weights[k - 1] + weights[min(k, len(weights) - 1)]) / 2)


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``quality`` (null without a label) and ``held_out``."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_q"))
    share = min(1.0, LABELLED_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select(
        F.col("doc_id").alias("_doc"), "_q")
    rows = documents.select("doc_id", "text")
    return rows.join(F.broadcast(known), rows["doc_id"] == known["_doc"], "left").select(
        "doc_id", "text", F.col("_q").alias("quality"),
        (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) == 0).alias("held_out"))


def learn(documents: DataFrame, labels: DataFrame) -> tuple[Selection, DataFrame]:
    """The selection for ``documents``, and their (doc_id, log_weight, perturbed)."""
    rows = with_labels(documents, labels)
    good = (F.col("quality") == 1) & ~F.col("held_out")
    target, whole = count_ngrams(rows.withColumn("good", F.coalesce(good, F.lit(False))))
    expected = whole * (target.sum() / max(whole.sum(), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    scored = stage(rows.select("doc_id", "quality", "held_out",
                               log_weight(ratios)("text").alias("log_weight"))
                   .withColumn("perturbed", F.col("log_weight") + gumbel("doc_id")), "quality")
    held = scored.where("held_out and quality is not null").select("log_weight", "quality")
    judged = held.toPandas()  # a fifth of at most LABELLED_ROWS
    cut = best_cut(judged["log_weight"].to_numpy(), judged["quality"].to_numpy() == 1)
    size = scored.where((F.col("log_weight") >= float(cut)) & (F.col("log_weight") > NO_WORDS)).count()
    last = number_rows(scored.select("perturbed"), [F.desc("perturbed")], "pos").where(
        F.col("pos") == size).first()
    lowest = last["perturbed"] if last else np.inf
    return Selection(ratios, float(lowest)), scored.select("doc_id", "log_weight", "perturbed")


def choose(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, log_weight, perturbed, kept) of every row of ``documents``.

    ``labels`` holds (doc_id, quality 0/1); unlabelled documents only count
    towards the model of all text.  Null texts and texts without words are not
    kept.  Repeated rows get the same decision.  Without bad labels every text
    with words is kept.
    """
    selection, scored = learn(documents, labels)
    return scored.withColumn("kept", F.col("perturbed") >= selection.cut)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``choose`` keeps, with their columns.

    Scores are worked out again beside the texts, which spares a shuffle of them.
    """
    selection, _ = learn(documents, labels)
    perturbed = log_weight(selection.ratios)("text") + gumbel("doc_id")
    return documents.where(perturbed >= selection.cut)


def chosen_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality decisions for the ``documents`` table from the ``labels`` table."""
    return choose(spark.read.parquet(f"{tables}/documents.parquet"),
                  spark.read.parquet(f"{tables}/labels.parquet"))
