"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table, and
returns those it keeps; the last returns the packed pieces.  ``run`` applies
them in order and writes every result to the shared checkpoint folder, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.llm import mixing, near_copies, packing, quality, secrets
from fieldlens.llm.tables import stage
from fieldlens.llm.tokens import default_tokenizer


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling does not draw."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.mask_secrets(docs, secrets.learn(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out so that every stretch has the sources' target weights."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the documents' tokens, in the mixed order.

    Positions depend on ids and sources only, so they are those of the stage before.
    """
    return packing.pack_in_order(docs, mixing.mix(docs), default_tokenizer())


STAGES = [("quality classifier", keep_good_texts), ("near duplicates", drop_near_copies),
          ("secret scan", mask_secrets), ("source mixing", mix_sources),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
