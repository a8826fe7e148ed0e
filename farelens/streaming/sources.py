"""Streaming readers of arriving table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.clock import as_instant
from farelens.sources.schemas import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the state store on disk unless the session names one, for state that
    may outgrow memory."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ON_DISK)


def table_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the parquet files arriving under ``source_dir`` as ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def document_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                    event_time_delay: str | None = None) -> DataFrame:
    """Driver events, one row per document.

    By default files may arrive in any order and however late: the ids of all
    documents are remembered in the query's state, so none is dropped and no
    copy counts again.  With ``event_time_delay`` the stream keeps only timed
    events and has a watermark on ``event_instant``, for jobs that finalise by
    event time; events later than the delay are then dropped.
    """
    events = table_stream(spark, source_dir, "booking_impression", max_files_per_trigger)
    if event_time_delay is None:
        keep_state_on_disk(spark)
        return events.dropDuplicates(["_id"])
    events = events.where(F.col("event_time").isNotNull()).withColumn("event_instant", as_instant(F.col("event_time")))
    return events.withWatermark("event_instant", event_time_delay).dropDuplicatesWithinWatermark(["_id"])
