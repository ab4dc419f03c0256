"""Collocations against counts of every phrase of every piece."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from fieldlens.llm import phrases
from fieldlens.llm.phrases import collocations, document_collocations
from fieldlens.llm.words import hash_words, word_hashes

from conftest import data_dir


def counted_by_hand(rows, min_count=30, top=2000):
    counts, total = {}, Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            mine = counts.setdefault(lang or "und", Counter())
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                mine.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = {q[i:j] for q, b in found.items() for i in range(len(q))
                   for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * b >= 80 * f[q[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in dropped:
                score, _, left, right = min(
                    (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                    for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_equals_counts_of_every_phrase(spark, scale):
    table = pd.read_parquet(os.path.join(data_dir(scale), "documents.parquet"))
    rows = [(None if pd.isna(x) else x, None if pd.isna(t) else t)
            for x, t in zip(table["lang"], table["text"], strict=True)]
    out = sorted(tuple(r) for r in document_collocations(spark, data_dir(scale)).collect())
    assert out == counted_by_hand(rows)
    assert len(out) > 50


def test_odd_texts_and_small_limits(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 200)
    rows = [("en", "New York is big. new york, New\tYork  city!a b c d e f"), ("en", None),
            ("en", ""), (None, "a a a a a a"), ("de", "\n.,;"), ("fr", "Été à É. a b"),
            ("en", "in new york city\x0bnew york city\rnew york city"), ("fr", "Été à É")] * 2
    rows += [("en", "one two three four " * 40)] + [("en", f"rare{i} new york rare{i}") for i in range(5)]
    df = spark.createDataFrame([(1, t, x, 7, "w") for x, t in rows],
                               "doc_id long, text string, lang string, a int, word string")
    for min_count, top in ((2, 2000), (3, 4), (1, 7)):
        out = sorted(tuple(r) for r in collocations(df, min_count, top).collect())
        assert out == counted_by_hand(rows, min_count, top)
    assert collocations(df.limit(0)).collect() == []


def test_words_hash_alike_in_any_block():
    long = "x" * 1_200_000
    text = f"{long} " + "some words here " * 60_000 + long + " end"
    hashes, first = word_hashes([text, None, long, "words"])
    assert list(first) == [0, 180_003, 180_003, 180_004, 180_005]
    assert hashes[0] == hashes[180_001] == hashes[180_003]
    assert hashes[2] == hashes[-1] and len(set(hashes)) == 5
    start, end, _ = hash_words(text.encode())
    assert (end - start).tolist() == [len(w) for w in text.split()]
