"""Exact copies of texts, told by an index of digests that outlives a run.

The index holds one row per distinct text: its SHA-256 digest and the id of the
document that stands for it.  It is stored in buckets of the digest, sorted
within each, so new documents are compared with it by a merge join that moves
only the new digests, however large the index has grown.  What the index lacks
is appended.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.tables import join_spread, stage
from fieldlens.plans.store import new_warehouse_path


class DigestIndex:
    """The digests of all texts seen so far, stored under ``path``.

    ``buckets`` counts for a new index only, by default the session's shuffle
    partitions; a stored index keeps the number it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/buckets-*")
        stored = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        if stored:
            buckets = int(re.search(r"buckets-(\d+)$", stored[0].getPath().toString())[1])
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digests_{uuid.uuid4().hex}"  # this session's name for the stored files
        location = f"{path}/buckets-{self.buckets}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def read(self) -> DataFrame:
        """(digest, keep_id), one row per distinct text."""
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Append those of ``texts`` (digest, keep_id), one row per digest, that are new.

        Adding the same texts again, as after a stopped run, changes nothing.
        """
        new = (texts.repartition(self.buckets, "digest").hint("merge")
               .join(self.read(), "digest", "left_anti"))
        new.select("digest", "keep_id").write.insertInto(self.table)


def mark_copies(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``documents``.

    Texts are equal when they are identical; null counts as empty.  A text that
    the index knows is a copy of the document it names; of equal new texts, the
    one with the largest doc_id stays and enters the index.  ``group_size``
    counts the rows of ``documents`` with that text.  A null doc_id stays only
    where all equal texts have none.  Rows that repeat both id and text share
    one answer.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = stage(documents.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
        .alias("digest")), "digests")
    groups = texts.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    index.add(groups)
    known = groups.drop("keep_id").hint("merge").join(index.read(), "digest")
    return join_spread(texts, known, ["digest"], ["doc_id"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def marked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The exact copies in the ``documents`` table, told by an index made for it."""
    index = DigestIndex(spark, new_warehouse_path(spark, "digest-index"))
    return mark_copies(spark.read.parquet(f"{tables}/documents.parquet"), index)
