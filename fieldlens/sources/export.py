"""Writing records out as JSON lines, keeping null fields.

Spark's JSON writer drops null fields by default; the consumers of these
exports expect every key present, so ``ignoreNullFields`` is turned off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def json_export(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as JSON lines under ``path`` (replacing it), nulls written as null."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def json_lines_export(df: DataFrame, column: str, path: str) -> None:
    """Write an already-serialized JSON column as one record per line."""
    df.select(column).write.mode("overwrite").text(path)
