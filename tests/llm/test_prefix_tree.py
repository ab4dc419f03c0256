"""The tree of shared beginnings against one built turn by turn.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fieldlens.llm import prefix_tree
from fieldlens.llm.prefix_tree import conversation_tree, family_heads
from fieldlens.llm.prefix_tree import prefix_tree as build

from conftest import data_dir

COLUMNS = "conv_id long, turn long, role string, text string, depth int, a string"


def rebuilt_by_hand(rows):
    """{conv_id: [(role, text), ...]} by the family rule."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    out = {}
    for c in own:
        head = zlib.crc32(str(c).encode()) % 9
        out[c] = own.get(c - c % 5, [])[:head] + own[c][head:]
    return out


def tree_by_hand(rebuilt):
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    saved, leaves = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += node not in children
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                 children.get(node, 0), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_equals_a_tree_built_turn_by_turn(spark, scale):
    table = pd.read_parquet(os.path.join(data_dir(scale), "conversations.parquet"))
    rows = [tuple(None if pd.isna(v) else v for v in r)
            for r in table[["conv_id", "turn", "role", "text"]].itertuples(index=False)]
    out = [tuple(r) for r in conversation_tree(spark, data_dir(scale)).collect()]
    assert len(out) == len(set(out))
    assert set(out) == tree_by_hand(rebuilt_by_hand(rows))


def odd_rows():
    shared = [(t, "user" if t % 2 == 0 else "assistant", f"turn {t}") for t in range(12)]
    rows = [(c, *t) for c in (5, 6, 7, 8, 9, 31, 32) for t in shared]  # 31, 32: no base
    rows += [(c, 0, "user", "turn 0") for c in range(40, 60)]  # one turn, most often replaced
    rows += [(60, None, None, None), (60, None, "", ""), (60, 3, "user", None), (60, 3, "a", "z")]
    rows += [(61, 1, "ab", "c"), (62, 1, "a", "bc")] + [(61, 1, "ab", "c")] * 2
    return rows + [(63, t, "user", "yes" if t % 3 else "no") for t in range(70)]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK", 16)  # so that the longest takes several
    monkeypatch.setattr(prefix_tree, "LISTED_TOGETHER", 3)
    rows = odd_rows()
    df = spark.createDataFrame([(*r, 1, "x") for r in [*rows, (None, 1, "user", "lost")]], COLUMNS)
    out = [tuple(r) for r in build(df, family_heads(df)).collect()]
    assert len(out) == len(set(out))
    assert set(out) == tree_by_hand(rebuilt_by_hand(rows))
    assert build(df.limit(0)).collect() == []


def test_products_that_clash_are_found_and_replaced(spark):
    # With base 1 the order of turns makes no difference to their product.
    df = spark.createDataFrame([(1, 0, "u", "a"), (1, 1, "u", "b"), (2, 0, "u", "b"),
                                (2, 1, "u", "a")], "conv_id long, turn long, role string, text string")
    with pytest.raises(RuntimeError):
        build(df, bases=[(1, 1)])
    found = build(df, bases=[(1, 1), prefix_tree.BASES[0]])
    assert {(r.depth, r.conv_id, r.n_convs) for r in found.collect()} == {
        (0, 1, 2), (1, 1, 1), (2, 1, 1), (1, 2, 1), (2, 2, 1)}


def test_products_equal_plain_arithmetic():
    rng = np.random.default_rng(1)
    x, y = (rng.integers(0, prefix_tree.PRIME, 1000, dtype=np.uint64) for _ in range(2))
    x[:2] = y[1:3] = prefix_tree.PRIME - 1
    assert prefix_tree._times(x, y).tolist() == [
        int(a) * int(b) % prefix_tree.PRIME for a, b in zip(x, y, strict=True)]
