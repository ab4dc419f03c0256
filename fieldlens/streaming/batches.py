"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch may run again after a failure with the same batch id.  Each
batch is therefore written to its own ``batch_id`` partition with dynamic
partition overwrite: a replay replaces exactly what the failed attempt may
have left.  Records already stored by earlier batches (a re-fetched
document, a resubmitted form) are dropped by key before writing, so the
stored table holds every key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.plans.store import Warehouse

BATCH = "batch_id"


def unseen(batch: DataFrame, wh: Warehouse, table: str, key: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose key no earlier batch of ``table`` stored.

    The stored keys are semi-joined against this batch's keys first, so only
    the few matches travel back to filter the batch.
    """
    columns = f"{key} {batch.schema[key].dataType.simpleString()}, {BATCH} long"
    stored = (wh.read_files(table, columns).filter(F.col(BATCH) != F.lit(batch_id))
              .select(key).distinct())
    keys = batch.select(key).distinct()
    seen = stored.join(keys, key, "left_semi")
    return batch.join(seen, key, "left_anti")


def write_batch(rows: DataFrame, wh: Warehouse, table: str, batch_id: int) -> None:
    """Write (or rewrite) the ``batch_id`` partition of ``table``."""
    wh.write_files(table, rows.withColumn(BATCH, F.lit(batch_id)), partition=BATCH)


def stored(wh: Warehouse, table: str, schema: str) -> DataFrame:
    """The rows of all batches, also where no batch had any."""
    return wh.read_files(table, schema).drop(BATCH)
