"""Stored tables in a shared folder.

Two kinds of stored table are used:

* **snapshot tables** (users, hierarchy, masters, the customer summary) are
  replaced as a whole.  Each replacement is written to a folder ``version=N``
  of its own, with its schema even when it has no rows, and counts once
  Spark has marked it complete.  A replacement therefore never overwrites the
  data it is computed from (the summary merge reads the previous version),
  and a job stopped mid-write leaves the previous version current.
* **batch tables** (sales lines and their quarantine, streamed records) grow
  batch by batch.  Emptying one starts a new folder; nothing is deleted.

The warehouse folder must live on storage every executor can reach; jobs
place it under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def new_warehouse_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{shared_root(spark)}/fieldlens/{job}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str, marker: str = "") -> list[int]:
        """Versions of a snapshot table whose folder, or whose ``marker``, is there."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path(name)}/{VERSION}=*{marker}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return [int(re.search(rf"/{VERSION}=(\d+)", str(f.getPath()))[1]) for f in found or ()]

    def exists(self, name: str) -> bool:
        return bool(self.current_version(name))

    # ------------------------------------------------------------ snapshots

    def current_version(self, name: str) -> int:
        """The last complete version of a snapshot table, 0 without one."""
        return max(self._versions(name, "/_SUCCESS"), default=0)

    def replace(self, name: str, df: DataFrame) -> int:
        """Store ``df`` as the new current version of ``name``; returns its number."""
        version = max(self._versions(name), default=0) + 1
        df.write.parquet(f"{self.path(name)}/{VERSION}={version}")
        return version

    def define(self, name: str, schema: T.StructType, reset: bool = False) -> None:
        """Create ``name`` empty with its declared schema; with ``reset``, also
        replace an existing table by an empty one (drop and recreate)."""
        if reset or not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    def read(self, name: str) -> DataFrame:
        """The current version of a snapshot table (without the version column).

        Only that version's folder is read, so versions written with other
        columns never have to agree on one schema.
        """
        version = self.current_version(name)
        if version == 0:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/{VERSION}={version}")

    # ------------------------------------------------------------ batch tables

    def batch_path(self, name: str) -> str:
        """Where the rows since the last reset of a batch table lie."""
        return f"{self.path(name)}/since={self.current_version(f'{name}_resets')}"

    def reset_batches(self, name: str) -> None:
        """Make a batch table empty."""
        self.replace(f"{name}_resets", self.spark.range(0))

    def has_batches(self, name: str) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.batch_path(name))
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)

    def write_files(self, name: str, df: DataFrame, partition: str = "file_name") -> None:
        """Write rows partitioned by ``partition``, replacing only the partitions present."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(self.batch_path(name)))

    def append(self, name: str, df: DataFrame, *partition: str) -> None:
        df.write.mode("append").partitionBy(*partition).parquet(self.batch_path(name))

    def read_files(self, name: str, schema: str | T.StructType | None = None) -> DataFrame:
        """A batch table.  With its declared ``schema`` it may have no rows yet, and
        partition values keep their type whatever they look like."""
        if schema is None:
            return self.spark.read.parquet(self.batch_path(name))
        if not self.has_batches(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.batch_path(name))
