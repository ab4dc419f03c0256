"""Survey documents fetched from the visit-survey service.

A document body is JSON: either a bare array of survey records or an object
whose ``value`` is that array; anything else yields no records.  Bodies are first
checked against the JSON grammar, which names what is wrong with those to be
quarantined.  Good ones are parsed into Spark's VARIANT type, which keeps the
exact digits of JSON numbers, so a serial like 46001 or a fraction like
0.604167 comes out as the same text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.numbers import leading_integer
from fieldlens.functions.text import trim_ws

# Record fields read under their spelling and the one with a lower-case first letter.
ALIASED_FIELDS = {
    "customer_code": "CustomerCode",
    "customer_name": "CustomerName",
    "salesman": "Salesman",
    "salesman_code": "SalesmanCode",
    "date_raw": "Date",
    "time_raw": "Time",
}
PHOTO_SLOTS = [f"Photo{i}URL" for i in range(1, 6)]

SURVEY_SCHEMA = ("doc_id long, position int, customer_code string, customer_name string, "
                 "rating int, date_raw string, time_raw string, salesman string, "
                 "salesman_code string, photo_urls array<string>, photo_count int")
SURVEY_COLUMNS = [field.split()[0] for field in SURVEY_SCHEMA.split(", ")]


def _get(record: Column, key: str) -> Column:
    path = "$['" + key.replace("'", "\\'") + "']"
    # JSON numbers with an exponent arrive as doubles; write them out in full.
    exponent = F.schema_of_variant(F.try_variant_get(record, path, "variant")) == "DOUBLE"
    plain = F.regexp_replace(F.try_variant_get(record, path, "decimal(38,18)").cast("string"),
                             r"\.?0*$", "")
    text = F.try_variant_get(record, path, "string")
    return F.when(exponent, F.coalesce(plain, text)).otherwise(text)


def resolve_alias(record: Column, key: str) -> Column:
    """First non-blank value among ``key`` and its lower-initial spelling, trimmed, else ''."""
    alt = key[0].lower() + key[1:]
    vals = [trim_ws(_get(record, k)) for k in (key, alt)]
    return F.coalesce(*[F.nullif(v, F.lit("")) for v in vals], F.lit(""))


def resolve_aliases(records: DataFrame, record_col: str, aliases: dict[str, str]) -> DataFrame:
    """Adds one column per alias entry, resolved from the VARIANT record column."""
    rec = F.col(record_col)
    return records.withColumns({out: resolve_alias(rec, key) for out, key in aliases.items()})


VARIANT_CHARS = 4_000_000  # longer bodies are parsed record by record, as VARIANT has a size limit


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def check_body(body: str | None) -> tuple[str | None, list[str] | None]:
    """(what is wrong with a body, its records as texts where they need rewriting).

    A body must be one JSON text by RFC 8259.  Objects that repeat a key keep its
    last value; VARIANT takes neither these nor very long texts, so their
    records are written out one by one.  Texts nested deeper than Python's
    parser can follow count as wrong.
    """
    repeated = False

    def members(pairs: list) -> dict:
        nonlocal repeated
        made = dict(pairs)
        repeated = repeated or len(made) < len(pairs)
        return made

    try:
        value = json.loads(body or "", object_pairs_hook=members, parse_constant=_not_json,
                           parse_int=lambda digits: int(digits) if len(digits) < 4000 else digits)
    except (ValueError, RecursionError) as wrong:
        return str(wrong), None
    if not repeated and len(body) <= VARIANT_CHARS:
        return None, None
    records = value.get("value") if isinstance(value, dict) else value
    return None, [json.dumps([r]) for r in records] if isinstance(records, list) else []


def checked_bodies(body: str) -> Column:
    """``check_body`` over a column, as a struct of ``reason`` and ``records``."""

    @F.pandas_udf("reason string, records array<string>")
    def checked(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([check_body(b) for b in bodies], columns=["reason", "records"])

    return checked(body)


def invalid_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not valid JSON, with the reason, for quarantine."""
    return (docs.withColumn("reason", checked_bodies("body")["reason"])
            .filter(F.col("reason").isNotNull())
            .select("doc_id", "fetched_at", "body", "reason"))


def quarantine_report(docs: DataFrame) -> DataFrame:
    """(fetch_day, doc_id, reason, day_invalid) of every document that is not valid
    JSON; ``day_invalid`` counts those fetched on the same day."""
    wrong = invalid_documents(docs).select(F.to_date("fetched_at").alias("fetch_day"), "doc_id",
                                           "reason")
    days = wrong.groupBy(F.col("fetch_day").alias("_day")).agg(
        F.count(F.lit(1)).alias("day_invalid"))
    return wrong.join(days, F.col("fetch_day").eqNullSafe(F.col("_day"))).drop("_day")


def survey_feed_ingest(docs: DataFrame) -> DataFrame:
    """One clean survey row per record object of every document.

    position is the record's 0-based index in its array.  Aliased fields
    are resolved (first non-blank, trimmed, else '').  rating is the integer
    at the start of the Rating text, else 0.  photo_urls keeps the non-blank
    Photo1URL..Photo5URL values in slot order, as given.
    """
    checked = docs.select("doc_id", "body", checked_bodies("body").alias("c")).filter("c.reason IS NULL")
    parts = checked.select("doc_id", F.posexplode(F.coalesce("c.records", F.array("body")))
                           .alias("_part", "body"))
    parsed = parts.select("doc_id", "_part", F.try_parse_json("body").alias("v"))
    arr = F.coalesce(F.try_variant_get(F.col("v"), "$", "array<variant>"),
                     F.try_variant_get(F.col("v"), "$.value", "array<variant>"))
    elems = (parsed.select("doc_id", "_part", F.posexplode(arr).alias("_at", "rec"))
             .withColumn("position", F.col("_part") + F.col("_at")))
    objs = elems.filter(F.try_variant_get(F.col("rec"), "$", "map<string,variant>").isNotNull())
    rec = F.col("rec")
    slots = F.array(*[_get(rec, k) for k in PHOTO_SLOTS])
    photos = F.filter(slots, lambda x: x.isNotNull() & (trim_ws(x) != F.lit("")))
    out = (resolve_aliases(objs, "rec", ALIASED_FIELDS)
           .withColumn("rating", leading_integer(resolve_alias(rec, "Rating")))
           .withColumn("photo_urls", photos)
           .withColumn("photo_count", F.size(photos))
           .withColumn("position", F.col("position").cast("int")))
    return out.select(*SURVEY_COLUMNS)
