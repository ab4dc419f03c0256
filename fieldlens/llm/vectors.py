"""Embeddings that can be compared by cosine, and the cosine itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def comparable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the usable vectors of the commonest length."""
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(usable())
    most = (rows.groupBy(F.size("embedding").alias("d")).count()
            .orderBy(F.desc("count"), "d").first())
    return rows.where(F.size("embedding") == (most["d"] if most else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors as rows of double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``left`` with the same row of ``right``."""
    return (directions(left) * directions(right)).sum(1)
