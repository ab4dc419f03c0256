"""Linking near-duplicate embeddings through spherical-cap filters.

A structured random product code gives filter directions: the space is rotated
and cut into blocks, each with a few random code words, and every combination
of words is a direction.  A vector passes all filters whose cap it lies in, where
the caps reach a set depth below the direction nearest to the vector; these are
listed block by block without trying all combinations.  Vectors that
pass a common filter are candidates and are verified by their exact cosine.

Crowds of near copies would make pairs without end, so vectors that lie close
around a common centre first become one cell.  All members of a cell are linked
to each other by their distance from the centre, and so are two cells whose
centres are near enough; only where the distances leave a doubt are members
compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.tables import components, stage
from fieldlens.llm.vectors import comparable, cosines, directions, matrix

COSINE = 0.95
PASSED = 32  # filters that a vector passes on average
BLOCKS = 3
CELL_ROWS = 2000  # members of one cell, at most about
GROUP_ROWS = 8000  # rows handled together, at most about
SLACK = 1e-5  # angle within which distances in single precision don't decide
WIDEST = float(np.arccos(COSINE))


class Code(NamedTuple):
    """A rotation, the code words of each block, and how far below a vector's
    highest filter it still passes."""

    rotation: np.ndarray
    edges: list[int]
    words: list[np.ndarray]
    depth: float


def product_code(dimension: int, vectors: int, seed: int = 0) -> Code:
    """A code with several filters for each vector."""
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.normal(size=(dimension, dimension)))[0]
    blocks = min(BLOCKS, dimension)
    edges = [dimension * b // blocks for b in range(blocks + 1)]
    count = max(8, round((8 * vectors) ** (1 / blocks)))
    words = [draw.normal(size=(count, b - a)) for a, b in zip(edges, edges[1:], strict=False)]
    words = [w / np.sqrt((w * w).sum(1, keepdims=True) * blocks) for w in words]
    # How far below its highest filter a random vector has PASSED others.
    below = 0.0
    some = directions(draw.normal(size=(2000, dimension)))
    for a, b, w in zip(edges, edges[1:], words, strict=False):
        part = some[:, a:b] @ w.T
        below = below + part.max(1, keepdims=True) - np.take_along_axis(
            part, draw.integers(0, count, (2000, 2000)), 1)
    return Code(rotation, edges, words,
                float(np.quantile(below, min(1.0, PASSED / count ** blocks))))


def heights(code: Code, rows: np.ndarray) -> list[np.ndarray]:
    """By block, the part that each word adds to the height of each vector."""
    turned = rows @ code.rotation
    return [turned[:, a:b] @ w.T
            for a, b, w in zip(code.edges, code.edges[1:], code.words, strict=False)]


def best_filter(code: Code, rows: np.ndarray) -> np.ndarray:
    """The filter that each vector lies deepest in."""
    out = np.zeros(len(rows), np.int64)
    for part in heights(code, rows):
        out = out * part.shape[1] + part.argmax(1)
    return out


def passed_filters(code: Code, rows: np.ndarray) -> list[np.ndarray]:
    """All filters whose cap each vector lies in."""
    parts = heights(code, rows)
    rest = np.cumsum([p.max(1) for p in parts[::-1]], 0)[::-1]  # most that blocks b.. can add
    out = []
    for i in range(len(rows)):
        name, height = np.zeros(1, np.int64), np.zeros(1)
        lowest = rest[0][i] - code.depth - 1e-12
        for b, part in enumerate(parts):
            needed = lowest - (rest[b + 1][i] if b + 1 < len(parts) else 0.0)
            total = height[:, None] + part[i][None]
            old, word = np.nonzero(total >= needed)
            name, height = name[old] * part.shape[1] + word, total[old, word]
        out.append(name)
    return out


def angles(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def segments(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def make_cells(rows: pd.DataFrame) -> pd.DataFrame:
    """Cells of the vectors with one best filter and salt.  Members too far from
    the centre stand alone; the centre and radius are on the row that names the cell."""
    rows = rows.sort_values(["key", "salt", "id"], ignore_index=True)
    start = segments(rows["key"].to_numpy() * 1_000_003 + rows["salt"].to_numpy())
    group = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(rows)]))
    unit = directions(matrix(rows["embedding"]))
    centre = np.add.reduceat(unit, start)
    centre /= np.maximum(np.sqrt((centre * centre).sum(1, keepdims=True)), 1e-300)
    away = angles((unit * centre[group]).sum(1))
    inside = away <= WIDEST / 2 - SLACK
    ids = rows["id"].to_numpy()
    members = pd.DataFrame({"group": group[inside], "id": ids[inside], "away": away[inside]})
    by = members.groupby("group").agg(cell=("id", "min"), radius=("away", "max"), n=("id", "size"))
    named = np.full(len(start), -1)
    named[by.index] = np.where(by["n"] > 1, by["cell"], -1)
    wide = np.zeros(len(start))
    wide[by.index] = by["radius"]
    joined = inside & (named[group] >= 0)
    cell = np.where(joined, named[group], ids)
    heads = joined & (cell == ids)
    rows["cell"] = cell
    rows["radius"] = np.where(heads, wide[group], 0.0)
    rows["centre"] = list(np.where(heads[:, None], centre[group], unit).astype(np.float32))
    rows.loc[cell != ids, "centre"] = None
    return rows[["id", "copies", "embedding", "cell", "radius", "centre"]]


def compare_cells(rows: pd.DataFrame) -> pd.DataFrame:
    """(a, b, sure) for cells that pass a common filter and may hold linked members."""
    rows = rows.sort_values(["filter", "cell"], ignore_index=True)
    start = segments(rows["filter"].to_numpy())
    end = np.repeat(np.r_[start[1:], len(rows)], np.diff(np.r_[start, len(rows)]))
    unit, cell = directions(matrix(rows["centre"])), rows["cell"].to_numpy()
    radius = rows["radius"].to_numpy()
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    step, left = 1, np.flatnonzero(np.arange(len(rows)) + 1 < end)
    while len(left):
        right = left + step
        apart = angles((unit[left] * unit[right]).sum(1))
        reach = radius[left] + radius[right]
        linked, maybe = apart + reach <= WIDEST - SLACK, apart - reach <= WIDEST + SLACK
        out.append((cell[left[maybe]], cell[right[maybe]], linked[maybe]))
        step += 1
        left = left[left + step < end[left]]
    a, b, sure = (np.concatenate(x) for x in zip(*out, strict=True))
    return pd.DataFrame({"a": a, "b": b, "sure": sure}).drop_duplicates(["a", "b"])


def compare_members(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the members of two cells: (id, links) of members that have any."""
    left, right = (rows[rows["side"] == s] for s in (0, 1))
    one, two = matrix(left["embedding"]), matrix(right["embedding"])
    near = directions(one) @ directions(two).T
    x, y = np.nonzero(np.abs(near - COSINE) < 1e-9)
    near[x, y] = cosines(one[x], two[y])
    linked = near >= COSINE
    out = pd.DataFrame({"id": np.r_[left["id"], right["id"]],
                        "links": np.r_[linked @ right["copies"].to_numpy(),
                                       left["copies"].to_numpy() @ linked]})
    out["a"], out["b"] = rows["a"].iloc[0], rows["b"].iloc[0]
    return out[out["links"] > 0]


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per vec_id.

    ``n_links`` counts the other vectors of cosine 0.95 or more;
    ``component_id`` is the smallest vec_id reachable by links.  Vectors that
    are null, zero or hold null or non-finite components link with nothing,
    nor do those of another length than most.  Equal vectors are linked.  Rows
    that repeat a vec_id count once.
    """
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    rows = stage(comparable(embeddings).dropDuplicates(["vec_id"]).select(
        "vec_id", "embedding", F.md5(F.to_json(F.struct("embedding"))).alias("same")), "vectors")
    distinct = rows.groupBy("same").agg(F.min("vec_id").alias("id"),
                                        F.count(F.lit(1)).alias("copies"))
    distinct = stage(distinct, "vectors")
    total = distinct.count()
    if total == 0:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                          F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    code = product_code(rows.select(F.size("embedding")).first()[0], total)
    shared = rows.sparkSession.sparkContext.broadcast(code)

    @F.pandas_udf("long")
    def deepest(vectors: pd.Series) -> pd.Series:
        return pd.Series(best_filter(shared.value, directions(matrix(vectors))))

    @F.pandas_udf("array<long>")
    def passed(vectors: pd.Series) -> pd.Series:
        return pd.Series(passed_filters(shared.value, directions(matrix(vectors))))

    def groups(size: int) -> int:
        return max(1, -(-size // GROUP_ROWS))

    keyed = (rows.join(distinct.select(F.col("id").alias("vec_id"), "copies"), "vec_id")
             .select(F.col("vec_id").alias("id"), "copies", "embedding",
                     deepest("embedding").alias("key")))
    keyed = stage(keyed, "vectors")
    crowds = keyed.groupBy("key").count().where(F.col("count") > CELL_ROWS).select(
        "key", F.ceil(F.col("count") / CELL_ROWS).alias("_parts"))
    salted = keyed.join(crowds, "key", "left").withColumn(
        "salt", F.pmod(F.xxhash64("id"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    members = stage(
        salted.groupBy(F.pmod(F.xxhash64("key", "salt"), F.lit(groups(total))).alias("_group"))
        .applyInPandas(make_cells, "id long, copies long, embedding array<double>, cell long, "
                                   "radius double, centre array<float>"), "cells")
    cells = members.where("centre is not null").select(
        "cell", "radius", "centre", F.explode(passed("centre")).alias("filter"))
    pairs = stage(
        cells.groupBy(F.pmod(F.xxhash64("filter"), F.lit(groups(total * PASSED // 4))).alias("_group"))
        .applyInPandas(compare_cells, "a long, b long, sure boolean").distinct(), "pairs")
    sides = [pairs.where("not sure").select("a", "b", F.col(c).alias("cell"), F.lit(s).alias("side"))
             for s, c in enumerate("ab")]
    doubtful = sides[0].union(sides[1]).join(
        members.select("cell", "id", "copies", "embedding"), "cell")
    compared = stage(doubtful.groupBy("a", "b").applyInPandas(
        compare_members, "id long, links long, a long, b long"), "links")
    sure = pairs.where("sure").select("a", "b")
    weight = members.groupBy("cell").agg(F.sum("copies").alias("weight"))
    beside = (sure.union(sure.select("b", "a")).toDF("cell", "other")
              .join(weight.withColumnRenamed("cell", "other"), "other")
              .groupBy("cell").agg(F.sum("weight").alias("_beside")))
    single = compared.groupBy("id").agg(F.sum("links").alias("_single"))
    classes = components(sure.union(compared.select("a", "b").distinct())).select(
        F.col("node").alias("cell"), "component")
    found = (members.select("id", "cell").join(weight, "cell").join(beside, "cell", "left")
             .join(classes, "cell", "left").join(single, "id", "left")
             .select("id", (F.col("weight") - 1 + F.coalesce("_beside", F.lit(0))
                            + F.coalesce("_single", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "cell").alias("component_id")))
    every = rows.select("vec_id", "same").join(distinct.select("same", "id"), "same").join(
        found, "id").select("vec_id", "n_links", "component_id")
    return (ids.join(every, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links of the ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
