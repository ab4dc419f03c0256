"""Continuous ingestion of survey documents and app visit forms.

Both streams read landed Parquet files oldest first and write through
idempotent ``foreachBatch`` sinks (see :mod:`fieldlens.streaming.batches`),
with the stream checkpoint under the warehouse, so a restart neither loses
nor repeats a document or form.

* survey documents become clean survey rows; documents whose body is not
  valid JSON are quarantined once and never retried;
* visit forms are validated; each valid form emits its outbound JSON record
  once, and each rejected form is recorded with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldlens.operators.surveys import payload_column, rejection_reason
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import INPUT_SCHEMAS
from fieldlens.sources.survey_feed import SURVEY_SCHEMA, invalid_documents, survey_feed_ingest
from fieldlens.streaming.batches import stored, unseen, write_batch

SURVEYS, SURVEY_QUARANTINE = "surveys", "survey_quarantine"
PAYLOADS, REJECTED_FORMS = "survey_payloads", "rejected_forms"


def _landed(spark: SparkSession, table: str, landing_dir: str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(INPUT_SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def start_survey_stream(spark: SparkSession, landing_dir: str, wh: Warehouse,
                        max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the clean survey table current as survey documents land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = unseen(batch.dropDuplicates(["doc_id"]), wh, SURVEYS, "doc_id", batch_id)
        docs = unseen(docs, wh, SURVEY_QUARANTINE, "doc_id", batch_id)
        write_batch(invalid_documents(docs), wh, SURVEY_QUARANTINE, batch_id)
        write_batch(survey_feed_ingest(docs), wh, SURVEYS, batch_id)

    return _start(_landed(spark, "survey_feed", landing_dir, max_files), handle,
                  wh.path("_checkpoints/survey_stream"), available_now)


def run_survey_stream(spark: SparkSession, landing_dir: str, wh: Warehouse,
                      max_files: int = 1) -> DataFrame:
    """Process every landed document and return the stored survey rows."""
    _finish(start_survey_stream(spark, landing_dir, wh, max_files))
    return stored(wh, SURVEYS, SURVEY_SCHEMA)


def start_visit_form_stream(spark: SparkSession, landing_dir: str, wh: Warehouse,
                            max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Validate forms as they land; emit each valid form's outbound record once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        forms = unseen(batch.dropDuplicates(["form_id"]), wh, PAYLOADS, "form_id", batch_id)
        forms = unseen(forms, wh, REJECTED_FORMS, "form_id", batch_id)
        checked = forms.withColumn("reason", rejection_reason())
        write_batch(checked.filter(F.col("reason").isNotNull())
                    .select("form_id", "submitted_at", "reason"), wh, REJECTED_FORMS, batch_id)
        write_batch(checked.filter(F.col("reason").isNull())
                    .select("form_id", payload_column().alias("payload")), wh, PAYLOADS, batch_id)

    return _start(_landed(spark, "visit_forms", landing_dir, max_files), handle,
                  wh.path("_checkpoints/visit_form_stream"), available_now)


def run_visit_form_stream(spark: SparkSession, landing_dir: str, wh: Warehouse,
                          max_files: int = 1) -> DataFrame:
    """Process every landed form and return the emitted (form_id, payload) records."""
    _finish(start_visit_form_stream(spark, landing_dir, wh, max_files))
    return stored(wh, PAYLOADS, "form_id long, payload string")
