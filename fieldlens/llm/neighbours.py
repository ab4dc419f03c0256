"""Nearest neighbours of vectors by a forest of random-projection trees.

Every tree halves the space again and again at the median of a random
projection.  A query walks all trees at once through one priority queue, always
opening the branch that lies least far beyond a boundary, and collects leaves
until they hold a set share of the rows.  The vectors in these leaves are then
ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import stage
from fieldlens.llm.vectors import comparable, cosines, directions, matrix

TREES = 4
SAMPLE = 20_000  # vectors that the trees are fitted on, at most about
LEAF = 40  # sampled vectors in a leaf, at most
NEAREST = 5
RECALL = 0.98  # wanted on sampled queries when the searched share is chosen
BLOCK_ROWS = 4096  # vectors compared in one group
QUERIES_AT_ONCE = 20_000


class Forest(NamedTuple):
    """Nodes of all trees: a plane and its offset, and two children; a child
    below 0 is the leaf of that number (-1 is leaf 0)."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    sizes: np.ndarray  # sampled vectors by leaf


def grow(rows: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 0) -> Forest:
    """Trees over unit vectors.  Rows that no plane parts stay in one leaf."""
    draw = np.random.default_rng(seed)
    planes, offsets, children, sizes = [], [], [], []

    def node(members: np.ndarray) -> int:
        if len(members) > leaf:
            plane = draw.normal(size=rows.shape[1])
            plane /= np.sqrt(plane @ plane)
            height = rows[members] @ plane
            offset = np.median(height)
            above = height > offset
            if above.any():
                planes.append(plane)
                offsets.append(offset)
                children.append([0, 0])
                me = len(planes) - 1
                children[me] = [node(members[~above]), node(members[above])]
                return me
        sizes.append(len(members))
        return -len(sizes)

    roots = [node(np.arange(len(rows))) for _ in range(trees)]
    return Forest(np.array(planes).reshape(-1, rows.shape[1]), np.array(offsets),
                  np.array(children, np.int64).reshape(-1, 2), roots, np.array(sizes))


def leaves_of(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """The leaf of every row in every tree."""
    out = np.empty((len(rows), len(forest.roots)), np.int64)
    for t, root in enumerate(forest.roots):
        at = np.full(len(rows), root)
        while (inner := np.flatnonzero(at >= 0)).size:
            here = at[inner]
            above = (rows[inner] * forest.planes[here]).sum(1) > forest.offsets[here]
            at[inner] = forest.children[here, above.astype(int)]
        out[:, t] = -at - 1
    return out


def search(forest: Forest, query: np.ndarray, share: float) -> list[int]:
    """Leaves for a query, nearest boundaries first, until they hold ``share`` of each tree."""
    height = forest.planes @ query - forest.offsets if len(forest.planes) else []
    wanted = share * forest.sizes.sum()
    queue = [(0.0, root) for root in forest.roots]
    heapq.heapify(queue)
    found, seen = [], 0
    while queue and seen < wanted:
        beyond, at = heapq.heappop(queue)
        if at < 0:
            found.append(-at - 1)
            seen += forest.sizes[-at - 1]
            continue
        low, high = forest.children[at]
        near, far = (high, low) if height[at] > 0 else (low, high)
        heapq.heappush(queue, (beyond, near))
        heapq.heappush(queue, (max(beyond, abs(height[at])), far))
    return found


def share_for(forest: Forest, rows: np.ndarray, recall: float = RECALL) -> float:
    """The smallest tried share that finds the sample's own neighbours often enough."""
    asked = np.arange(0, len(rows), max(1, len(rows) // 200))
    near = rows[asked] @ rows.T
    near[np.arange(len(asked)), asked] = -2
    best = np.argsort(-near, 1)[:, :NEAREST]
    member = leaves_of(forest, rows)
    for share in (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7):
        hit = [np.isin(member[b], search(forest, rows[q], share)).any(1).mean()
               for q, b in zip(asked, best, strict=True)]
        if np.mean(hit) >= recall:
            return share
    return 1.0


def nearest(queries: DataFrame, embeddings: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest cosine for each query.

    Both tables hold (vec_id, embedding); a query never finds its own vec_id.
    Equal scores rank by smaller vec_id.  Vectors without a direction take no
    part, nor do those of another length than most.  Rows that repeat a vec_id
    count once.  Every row is indexed; the trees are fitted on about ``SAMPLE``
    of them, drawn by a hash of vec_id.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = embeddings.sparkSession
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    copies = Window.partitionBy("_same").orderBy("vec_id")
    rows = (comparable(embeddings).dropDuplicates(["vec_id"])
            .withColumn("_same", F.md5(F.to_json(F.struct("embedding"))))
            .withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
            .select("vec_id", "embedding"))
    rows = stage(rows, "vectors")
    total = rows.count()
    if total == 0:
        return spark.createDataFrame([], schema)
    share = min(1.0, SAMPLE / total)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = directions(matrix(drawn.orderBy("vec_id").toPandas()["embedding"])) if share else None
    if not len(sample):
        sample = directions(matrix(rows.limit(1).toPandas()["embedding"]))
    forest = grow(sample)
    part = share_for(forest, sample)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("array<long>")
    def leaves(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(leaves_of(shared.value, directions(matrix(vectors)))))

    @F.pandas_udf("array<long>")
    def opened(vectors: pd.Series) -> pd.Series:
        return pd.Series([search(shared.value, v, part) for v in directions(matrix(vectors))])

    indexed = stage(rows.withColumn("leaf", F.explode(leaves("embedding"))), "leaves")
    # One row per leaf, and no more leaves than sampled vectors: neighbouring leaves share
    # a block, a leaf with many rows is dealt over several.
    filled = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    first, pieces, block, room = [], [], 0, BLOCK_ROWS
    for leaf in range(len(forest.sizes)):
        size = filled.get(leaf, 0)
        if size > room:
            block, room = block + 1, BLOCK_ROWS
        first.append(block)
        pieces.append(max(1, -(-size // BLOCK_ROWS)))
        block, room = block + pieces[-1] - 1, room - size if size <= room else 0
    where = spark.createDataFrame(
        pd.DataFrame({"leaf": range(len(first)), "first": first, "pieces": pieces}))
    asked = comparable(queries).dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    groups = max(1, round(asked.count() * part / QUERIES_AT_ONCE))
    group = F.pmod(F.xxhash64("query_id"), F.lit(groups))
    visits = (asked.select("query_id", "query", F.explode(opened("query")).alias("leaf"))
              .join(F.broadcast(where), "leaf")
              .withColumn("block", F.explode(F.expr("sequence(first, first + pieces - 1)")))
              .groupBy("query_id", "block").agg(F.first("query").alias("query"),
                                                F.collect_list("leaf").alias("opened"))
              .withColumn("group", group))
    stored = (indexed.join(F.broadcast(where), "leaf")
              .withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), "pieces"))
              .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(groups - 1).cast("long"))))
              .select("block", "group", "leaf", "vec_id", "embedding"))

    def ranked(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        queries, vectors = matrix(asking["query"]), matrix(there["embedding"])
        ids, leaf = there["vec_id"].to_numpy(), there["leaf"].to_numpy()
        near = directions(queries) @ directions(vectors).T
        # A vector may be there once for each tree, and the products of equal
        # vectors may differ in the last digit.
        keep = 2 * (k + 1) * len(shared.value.roots)
        out = []
        for i, (query, leaves_opened) in enumerate(zip(asking["query_id"], asking["opened"],
                                                       strict=True)):
            row = np.where(np.isin(leaf, leaves_opened) & (ids != query), near[i], -2.0)
            best = np.argpartition(-row, min(keep, len(row) - 1))[:keep]
            best = best[row[best] > -2]
            best = best[np.unique(ids[best], return_index=True)[1]]
            score = cosines(np.repeat(queries[i:i + 1], len(best), 0), vectors[best])
            best_first = np.lexsort((ids[best], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][best_first],
                                     "score": score[best_first]}))
        return pd.concat(out)

    found = (visits.groupBy("block", "group").cogroup(stored.groupBy("block", "group"))
             .applyInPandas(ranked, "query_id long, vec_id long, score double").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for every 50th vector."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(rows.where(F.col("vec_id") % 50 == 0), rows)
