"""Allowing or blocking web addresses: rules first, a learned verdict for the rest.

A rule names a host and the beginning of a path; it holds for the host and all
its subdomains, and the longest fitting rule decides.  Addresses that no rule
fits are judged by gradient-boosted trees on lexical features, trained on
addresses with a known verdict.  Everything runs as Spark expressions and
Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRAINING_ROWS = 50_000  # labelled addresses that the trees are fitted on, at most
SUFFIX_PRIOR = 20.0
FEATURES = ("length", "host_length", "labels", "depth", "digit_ratio", "entropy", "parameters",
            "suffix_seen", "suffix_blocked")


class Rule(NamedTuple):
    verdict: str  # allow or block
    text: str  # host, then the beginning of the path from its slash


#: The catalogue's standing rules.
RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
         Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def host_and_path(url: str | Column = "url") -> tuple[Column, Column]:
    """Host (letters A-Z lower-cased) and path; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """(text, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the last to fit wins
        name, slash, begin = rule.text.partition("/")
        fits = (((host == name) | host.endswith("." + name)) & path.startswith(slash + begin))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of an address that need no other row; a null address counts as empty."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    entropy = F.lit(0.0)
    for letter in LOWER + "0123456789/.-_?=&%:#":
        share = (F.length(url) - F.length(F.translate(url, letter, ""))) / size
        entropy = entropy - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "labels": F.regexp_count(host, F.lit(r"[^.]+")).cast("double"),
        "depth": F.regexp_count(path, F.lit("[^/]+")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": entropy,
        "parameters": F.regexp_count(query, F.lit("[^&;]+")).cast("double"),
    }


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES,
          training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) of every row of ``pages``.

    ``labelled`` holds addresses (url, blocked 0/1).  At most about
    ``training_rows`` of them, drawn by a hash of the address, fit the trees;
    statistics of host suffixes use all.  Without rows of both kinds there is
    nothing to learn and the verdict is that of the only kind, or else allow.
    Null addresses have an empty host and path and are judged as empty text.
    """
    host, path = host_and_path()
    suffix = F.regexp_extract(F.col("host"), r"([^.]*)\z", 1)

    def described(rows: DataFrame, *keep: str) -> DataFrame:
        parts = rows.select(*keep, "url", host.alias("host"), path.alias("path"))
        return parts.withColumns({**lexical(F.col("url"), F.col("host"), F.col("path")),
                                  "suffix": suffix})

    known = labelled.where("blocked is not null")
    kinds = {r["blocked"]: r["count"] for r in known.groupBy("blocked").count().collect()}
    total, bad = sum(kinds.values()), kinds.get(1, 0)
    everything = described(pages, "page_id").withColumn(
        "_rule", fitting_rule(rules, F.col("host"), F.col("path")))
    if len(kinds) < 2:
        scored = everything.withColumn("block_score", F.lit(1.0 if bad else 0.0))
    else:
        rate = bad / total
        suffixes = (described(known, "blocked").groupBy("suffix")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("blocked").alias("_bad"))
                    .select("suffix", F.log1p("_n").alias("suffix_seen"),
                            ((F.col("_bad") + SUFFIX_PRIOR * rate)
                             / (F.col("_n") + SUFFIX_PRIOR)).alias("suffix_blocked")))

        def vectors(rows: DataFrame) -> DataFrame:
            full = rows.join(suffixes, "suffix", "left").fillna(
                {"suffix_seen": 0.0, "suffix_blocked": rate})
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(full)

        share = min(1.0, training_rows / total)
        drawn = known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))
        trees = GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, stepSize=0.2, seed=1)
        model = trees.fit(vectors(described(drawn, "blocked")))
        scored = model.transform(vectors(everything)).withColumn(
            "block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("_rule.text").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts for the ``pages`` table.  Addresses that a rule decides are the
    labelled ones; the trees carry their verdicts over to the others."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    rule = fitting_rule(RULES, *host_and_path())
    labelled = pages.select("url", (rule["verdict"] == "block").cast("int").alias("blocked"))
    return judge(pages, labelled)
