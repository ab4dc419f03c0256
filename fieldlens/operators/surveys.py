"""Visit surveys: normalised display values, per-customer history and counts,
the photo gallery, and validation and outbound records of app submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.dates import normalize_date_text, normalize_time_text
from fieldlens.functions.text import EDGE_WHITESPACE, trim_ws
from fieldlens.plans.numbering import number_rows
from fieldlens.sources.survey_feed import SURVEY_COLUMNS

MAX_PHOTOS = 10
IMAGE_MIME_PREFIX = "image/"


def survey_date_time_normalize(surveys: DataFrame) -> DataFrame:
    """Display text of each survey's visit date and time."""
    return surveys.select("doc_id", "position",
                          normalize_date_text("date_raw").alias("visit_date"),
                          normalize_time_text("time_raw").alias("visit_time"))


def survey_history(surveys: DataFrame, customer: str | None) -> DataFrame:
    """One customer's surveys in feed order (doc_id, position), numbered from 1.

    The code matches exactly after trimming the parameter; a blank parameter
    matches records whose code is ''.
    """
    key = (customer or "").strip(EDGE_WHITESPACE)
    rows = surveys.filter(F.col("customer_code") == F.lit(key))
    numbered = number_rows(rows, ["doc_id", "position"])
    return numbered.select(F.col("pos").cast("int"), *SURVEY_COLUMNS)


def survey_counts(surveys: DataFrame, customers: DataFrame) -> DataFrame:
    """Surveys held per master customer code (trimmed), 0 when none."""
    per_code = surveys.groupBy("customer_code").agg(F.count(F.lit(1)).alias("surveys"))
    codes = customers.select(trim_ws("customer_code").alias("customer_code")).distinct()
    return (codes.join(per_code, "customer_code", "left")
            .select("customer_code", F.coalesce("surveys", F.lit(0)).cast("long")
                    .alias("surveys")))


def survey_photo_list(surveys: DataFrame) -> DataFrame:
    """Every kept photo link, numbered 1..photo_count in slot order."""
    return surveys.select("doc_id", "position",
                          F.posexplode("photo_urls").alias("p", "url")).select(
        "doc_id", "position", (F.col("p") + 1).cast("int").alias("photo_no"), "url")


def _is_image(p):
    return F.coalesce(p["mime"].startswith(IMAGE_MIME_PREFIX), F.lit(False))


def rejection_reason() -> F.Column:
    """'bad_rating', else 'too_many_photos' (counted before any is dropped), else null."""
    rating = F.col("rating")
    return (F.when(rating.isNull() | (rating < 1) | (rating > 10), F.lit("bad_rating"))
            .when(F.size("photos") > MAX_PHOTOS, F.lit("too_many_photos")))


def survey_validate(forms: DataFrame) -> DataFrame:
    """valid, reason ('bad_rating' / 'too_many_photos') and image count per form."""
    reason = rejection_reason()
    return forms.select("form_id", reason.isNull().alias("valid"), reason.alias("reason"),
                        F.size(F.filter("photos", _is_image)).cast("int").alias("image_count"))


def payload_column() -> F.Column:
    """Compact JSON of one form, keys in the outbound order, nulls kept."""
    photos = F.transform(
        F.filter("photos", _is_image),
        lambda p: F.struct(p["name"].alias("name"),
                           F.coalesce(F.split_part(p["data_url"], F.lit(","), F.lit(2)),
                                      F.lit("")).alias("content")))
    record = F.struct(
        F.date_format(F.col("submitted_at").cast("date"), "dd MMM yyyy").alias("date"),
        # From the parts, which no time zone can shift.
        F.concat_ws(":", F.lpad(F.hour("submitted_at").cast("string"), 2, "0"),
                    F.lpad(F.minute("submitted_at").cast("string"), 2, "0")).alias("time"),
        F.col("supervisor").alias("Supervisor"),
        F.col("supervisor_code").alias("SupervisorCode"),
        F.col("customer_name").alias("customerName"),
        F.col("customer_code").alias("customerCode"),
        F.col("rating").alias("rating"),
        photos.alias("photos"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def survey_payloads(forms: DataFrame) -> DataFrame:
    """(form_id, payload) for every valid form."""
    return (forms.filter(rejection_reason().isNull())
            .select("form_id", payload_column().alias("payload")))
