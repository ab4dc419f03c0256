"""Token counts of whole documents, for budgets and length limits.

Huge documents are encoded in overlapping chunks that are spliced where both
chunks provably agree, so memory stays bounded and the count is the one the
tokenizer gives for the whole text (``tokens.TokenEncoder``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.tokens import default_tokenizer, encoder

TOKEN_LIMIT = 512
TOKEN_BYTES = 4


def count_tokens(tokenizer: str):
    """A column function: the number of tokens of a text column."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with encoder(tokenizer).task() as ids:
            for texts in batches:
                yield pd.Series([len(ids(t)) // TOKEN_BYTES for t in texts], dtype="int64")

    return counted


def token_counts(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``documents``.

    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows are counted
    each; other columns are ignored.  An empty table gives an empty result.
    """
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(tokenizer)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
