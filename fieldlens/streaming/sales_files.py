"""Continuous loading of delivered sales files.

Delivered files land in a folder as Parquet (one landing file per delivery).
A file-source stream picks them up oldest first, ``max_files`` at a time,
and every micro-batch goes through the same loader as the daily batch job
(:func:`fieldlens.plans.loads.load_sales_files`):

* lines already stored are told by file and line number, so a replayed
  micro-batch or a redelivery, even days later, adds nothing, and a file
  whose parts arrive in several micro-batches is stored whole;
* the stream's checkpoint records which landing files were consumed, so a
  restarted stream resumes after the last committed micro-batch.

Together this gives exactly-once results in the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldlens.plans.loads import load_sales_files, stored_sales
from fieldlens.plans.store import Warehouse
from fieldlens.schemas import INPUT_SCHEMAS


def sales_file_stream(spark: SparkSession, landing_dir: str, max_files: int = 1) -> DataFrame:
    """Streaming DataFrame of delivered sales lines, oldest landing file first."""
    return (spark.readStream.schema(INPUT_SCHEMAS["sales_feed"])
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def start_sales_stream(spark: SparkSession, landing_dir: str, wh: Warehouse,
                       checkpoint: str | None = None, max_files: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the continuous sales loader; returns the running query.

    With ``available_now`` the query processes every file already landed
    and stops; otherwise it keeps polling for new files.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_sales_files(batch, wh, report=False)

    writer = (sales_file_stream(spark, landing_dir, max_files).writeStream
              .foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint or wh.path("_checkpoints/sales_stream")))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_sales_stream(spark: SparkSession, landing_dir: str, wh: Warehouse,
                     max_files: int = 1) -> DataFrame:
    """Process every landed file and return the stored sales table."""
    query = start_sales_stream(spark, landing_dir, wh, max_files=max_files)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return stored_sales(wh)
