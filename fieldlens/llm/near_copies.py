"""Classes of near-duplicate documents by ProbMinHash sketches.

A document is the set of its five-word shingles; how often one occurs does not
count.  Every shingle arrives at random registers by a Poisson process of the same
rate; a register keeps its first arrival, and a shingle is done once its next
arrival comes later than all registers hold.  Two registers agree with the
probability Jaccard similarity of the documents.  Groups of registers
(bands) propose pairs, whose shingles are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import components, stage
from fieldlens.llm.words import BASE, in_parts, mix, shingles, word_hashes

WORDS = 5
SIMILARITY = 0.8
APART = (1 - SIMILARITY) / (1 + SIMILARITY)  # of both sizes: the differences of a link
BANDS, ROWS = 26, 5  # a pair of similarity 0.8 shares a band with 99.997 %
CENTRES = 4
HASHED_IDS = 1 << 26


def sketches(texts: list[str | None], registers: int = BANDS * ROWS) -> np.ndarray:
    """One row of registers for each text; 0 where a text has no words."""
    value, doc = shingles(*word_hashes(texts), WORDS)
    # 40 bits tell the shingles of one text apart and leave room for its number.
    key = np.unique((doc.astype(np.uint64) << np.uint64(40)) | (value >> np.uint64(24)))
    doc = (key >> np.uint64(40)).astype(np.int64)
    element = key & np.uint64((1 << 40) - 1)
    first = np.full(len(texts) * registers, np.inf)
    holder = np.zeros(len(texts) * registers, np.uint64)
    time = np.zeros(len(key))
    turn = 0
    while len(element):
        turn += 1
        dice = mix(element * np.uint64(BASE) + np.uint64(turn))
        time += -np.log(((dice >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        place = doc * registers + (mix(dice) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        holder[place[won]] = element[won] + np.uint64(1)
        going = time < first.reshape(-1, registers).max(1)[doc]
        element, doc, time = element[going], doc[going], time[going]
    return holder.reshape(-1, registers)


def sketch(documents: DataFrame) -> DataFrame:
    """(doc_id, content, bands): a digest of the words, null without words, and band keys."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[p] for p in in_parts(len(batch))):
                texts = list(part["text"])
                words, first = word_hashes(texts)
                total = np.zeros((2, len(texts)), np.uint64)
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                place = np.arange(len(words)) - first[doc]
                for k in (0, 1):
                    np.add.at(total[k], doc, mix(words + mix(place.astype(np.uint64) * 2 + k)))
                rows = sketches(texts).reshape(len(texts), BANDS, ROWS)
                keys = np.arange(BANDS, dtype=np.uint64)[None].repeat(len(texts), 0)
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(BASE) + rows[:, :, k])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "content": [f"{a:016x}{b:016x}" if n else None
                                for a, b, n in zip(*total, np.diff(first), strict=True)],
                    "bands": list(keys.view(np.int64))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        made, "doc_id long, content string, bands array<long>")


def band_members(rows: DataFrame) -> DataFrame:
    """(band, doc_id, count): the bands that two or more documents share."""
    keys = stage(rows.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = keys.groupBy("band").count().where("count > 1")
    return stage(keys.join(shared, "band"), "bands")


def band_centres(members: DataFrame) -> DataFrame:
    """(band, centre, place): the documents of each band that share most bands with others.

    The text that many copies derive from is such a one.
    """
    central = members.groupBy("doc_id").agg(F.sum("count").alias("_share"))
    best = Window.partitionBy("band").orderBy(F.desc("_share"), "doc_id")
    return (members.join(central, "doc_id").withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= CENTRES)
            .select("band", F.col("doc_id").alias("centre"), "place"))


def ordered(a: str, b: str) -> list[Column]:
    """Two documents as a pair (a, b), the larger id first."""
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def candidates(members: DataFrame, centres: DataFrame) -> DataFrame:
    """(a, b): each document with the centres of its bands.

    These are all pairs of a band of up to ``CENTRES`` + 1 documents; what
    they leave open in larger ones is up to ``open_pairs``.
    """
    return (members.join(centres, "band").where("doc_id <> centre")
            .select(*ordered("doc_id", "centre")).distinct())


def differences(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, centre, size, centre_size, far, shingle): shingles of one of both texts only.

    ``far`` is their number; a pair without a difference has no row.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[part] for b in batches for part in in_parts(len(b), 50)):
            number = {t: i for i, t in enumerate({*batch["_left"], *batch["_right"]})}
            value, doc = shingles(*word_hashes(list(number)), WORDS)
            edges = np.searchsorted(doc, np.arange(len(number) + 1))
            sets = [np.unique(value[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            for row in batch.itertuples(index=False):
                own, other = sets[number[row[2]]], sets[number[row[3]]]
                apart = np.setxor1d(own, other, assume_unique=True)
                yield pd.DataFrame({"doc_id": row[0], "centre": row[1], "size": len(own),
                                    "centre_size": len(other), "far": len(apart),
                                    "shingle": apart.view(np.int64)})

    return (pairs.join(texts.select(F.col("_doc").alias("doc_id"), F.col("text").alias("_left")), "doc_id")
            .join(texts.select(F.col("_doc").alias("centre"), F.col("text").alias("_right")), "centre")
            .select("doc_id", "centre", "_left", "_right")
            .mapInPandas(listed, "doc_id long, centre long, size long, centre_size long, far long,"
                                 " shingle long"))


def open_pairs(members: DataFrame, centres: DataFrame, compared: DataFrame,
               classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): pairs that share a band, are not compared yet and could still join two classes.

    Most bands lie within one class and need nothing more.  In the others, each
    text is described by its differences from the band's first centre.  Texts
    a and b are alike if they differ in at most APART * (|a| + |b|) shingles,
    so they must share (far_a + far_b - APART * (|a| + |b|)) / 2 differences.
    Of two classes, one text at least is not linked with the centre, which makes
    that number positive.  The rarest difference that both share is then among
    the first far - shared + 1 of either, and only these are joined.  In a crowd
    of texts that are nearly alike, these are mostly words of one text alone.
    """
    large = members.where(F.col("count") > CENTRES + 1).join(
        classes.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    split = large.groupBy("band").agg(F.min("class").alias("_low"), F.max("class").alias("_high"))
    near = (large.join(split.where("_low < _high").select("band"), "band")
            .join(centres.where("place = 1").select("band", "centre"), "band")
            .where("doc_id <> centre").select("doc_id", "centre", "class").distinct())
    near = stage(near, "split")
    apart = stage(differences(near.select("doc_id", "centre"), texts), "differences")
    often = apart.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rarest = Window.partitionBy("centre", "doc_id").orderBy(F.coalesce("_n", F.lit(1)), "shingle")
    # The fewest differences shared with any text that is not linked with the centre ...
    few = (F.col("far") + APART * (F.col("centre_size") - F.col("size"))) / 2
    # ... and those that such a text shares with any other.
    fewest = F.col("far") - APART * (1 + 1 / SIMILARITY) * F.col("size")
    last = {name: F.col("far") + 1 - F.greatest(F.lit(1), F.ceil(least - 1e-6))
            for name, least in (("_short", few), ("_long", fewest))}
    keys = (apart.join(often, ["centre", "shingle"], "left")
            .withColumn("at", F.row_number().over(rarest)).where("_n > 1")
            .withColumn("linked", F.col("far") <= APART * (F.col("size") + F.col("centre_size")) + 1e-6)
            .withColumns(last).where("at <= _short OR (NOT linked AND at <= _long)")
            .join(near, ["doc_id", "centre"]))
    keys = stage(keys.select("centre", "shingle", "doc_id", "class", "size", "far", "at", "linked",
                             (F.col("at") <= F.col("_short")).alias("short")), "rare")
    other = keys.where("NOT linked").select(
        "centre", "shingle", *(F.col(c).alias(f"_{c}") for c in ("doc_id", "class", "size", "far", "at")))
    shared = (F.col("far") + F.col("_far") - APART * (F.col("size") + F.col("_size"))) / 2 - 1e-6
    return (keys.where("short").join(other, ["centre", "shingle"])
            .where((F.col("class") != F.col("_class"))
                   & (F.col("at") <= F.col("far") - shared + 1)
                   & (F.col("_at") <= F.col("_far") - shared + 1)
                   & (shared <= F.least("far", "_far")))
            .select(*ordered("doc_id", "_doc_id")).distinct()
            .join(compared, ["a", "b"], "left_anti"))


def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of the shingle sets of two columns of texts."""
    out = []
    for part in in_parts(len(left)):
        pairs = list(zip(left.iloc[part], right.iloc[part], strict=True))
        texts = list({t for pair in pairs for t in pair})
        value, doc = shingles(*word_hashes(texts), WORDS)
        edges = np.searchsorted(doc, np.arange(len(texts) + 1))
        sets = {t: np.unique(value[a:b])
                for t, a, b in zip(texts, edges[:-1], edges[1:], strict=True)}
        for x, y in ((sets[a], sets[b]) for a, b in pairs):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both / max(len(x) + len(y) - both, 1))
    return pd.Series(out, dtype="float64")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, alike): the similarity of the texts of every pair."""
    alike = F.pandas_udf(similarity, "double")
    return (pairs.join(texts.select(F.col("_doc").alias("a"), F.col("text").alias("_left")), "a")
            .join(texts.select(F.col("_doc").alias("b"), F.col("text").alias("_right")), "b")
            .select("a", "b", alike("_left", "_right").alias("alike")))


def among(ids: DataFrame):
    """A column function: false for most values that ``ids``, a table of one column, lacks.

    It holds one bit for each hash, 8 MB at most however many ids there are,
    so that most rows a join would drop need not be shuffled for it.
    """
    place = F.pmod(F.xxhash64(ids.columns[0]), F.lit(HASHED_IDS)) + 1
    bits = np.zeros(HASHED_IDS // 8, np.uint8)
    for row in (ids.select(place.alias("_p")).groupBy(F.bitmap_bucket_number("_p").alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_p")).alias("bits")).collect()):
        start = (row["part"] - 1) * len(row["bits"])
        bits[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def there(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda value: there(F.pmod(F.xxhash64(value), F.lit(HASHED_IDS)))


def near_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept), one row per document.

    ``class_id`` is the smallest doc_id among the documents reachable by links
    of similarity 0.8 or more, and ``kept`` marks that one.  Texts with the
    same words are one class; a text shorter than five words counts as one
    shingle; a null text or one without words is a class of its own.  Rows
    that repeat a doc_id are one document.
    """
    rows = stage(sketch(documents), "sketches")
    same = rows.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first"))
    chosen = rows.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = band_members(chosen.dropDuplicates(["doc_id"]))
    centres = stage(band_centres(members), "centres")
    pairs = stage(candidates(members, centres), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("_doc")).distinct()
    texts = (documents.select(F.col("doc_id").cast("long").alias("_doc"), "text")
             .where(among(paired)("_doc")).join(paired, "_doc", "left_semi"))
    texts = stage(texts.dropDuplicates(["_doc"]), "texts")
    compared = stage(compare(pairs, texts), "compared")
    links = compared.where(F.col("alike") >= SIMILARITY)
    found = components(links)
    more = stage(compare(open_pairs(members, centres, compared, found, texts), texts)
                 .where(F.col("alike") >= SIMILARITY), "links")
    if not more.isEmpty():
        found = components(links.union(more))
    classes = found.select(F.col("node").alias("first"), "component")
    return (rows.select("doc_id", "content").join(same, "content", "left")
            .withColumn("first", F.coalesce("first", "doc_id")).join(classes, "first", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` with their columns, one document of each class.

    Rows without a doc_id stay, since no class can name them.  Of rows that
    repeat both doc_id and text, one stays.
    """
    named = documents.where("doc_id IS NOT NULL")
    kept = near_copies(named).where("kept").select(F.col("doc_id").alias("_kept_doc"))
    return (named.join(kept, F.col("doc_id").cast("long") == F.col("_kept_doc"), "left_semi")
            .dropDuplicates(["doc_id", "text"]).union(documents.where("doc_id IS NULL")))


def classed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
