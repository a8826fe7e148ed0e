"""Alerts for bookings that no driver opened soon after their fare was added.

Every batch of the stream is reduced to a few rows per booking, which are added to
a history kept beside the checkpoint.  The bookings whose wait ended with the
batch are then compared with that history by plain joins.

A batch that is repeated after a failure adds the same rows again.  That changes
nothing: the history is only asked for first and last times, and a booking that
is in the alert table does not alert again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.clock import as_wall_clock, epoch_micros, shift_minutes
from farelens.params import DETAILS_OPEN, FareParams
from farelens.sources.sinks import folder_names, read_pointer, write_pointer
from farelens.streaming.sources import table_stream

#: How long dispatch waits for a driver to open the booking, in microseconds.
WAIT = 10 * 60 * 1_000_000

_HISTORY = "booking_id string, slot long, added long, first long, last long, batch long"
_ALERTS = "booking_id string, fare_added_at timestamp_ntz, alert_at timestamp_ntz"


def fares_and_events(log: DataFrame, events: DataFrame, bookings: DataFrame, params: FareParams) -> DataFrame:
    """Fare additions (``added``) and events (``arrived``, and ``opened`` for opens)
    by public booking code, in microseconds of the booking clock.

    Opens count by their arrival, since dispatch knows nothing earlier.
    """
    codes = bookings.select(F.col("id").alias("booking_id"), F.col("booking_id").alias("code"))
    none = F.lit(None).cast("long")
    fares = log.where(F.col("action") == params.action).join(codes, "booking_id").select(
        F.col("code").alias("booking_id"), epoch_micros(F.col("created_at")).alias("added"),
        none.alias("arrived"), none.alias("opened"))
    arrived = epoch_micros(shift_minutes(F.col("received_at"), params.clock_offset_minutes))
    return fares.unionByName(events.select(
        "booking_id", none.alias("added"), arrived.alias("arrived"),
        F.when(F.col("event_name") == DETAILS_OPEN, arrived).alias("opened")))


def _slot(time: Column) -> Column:
    return F.floor(time / F.lit(WAIT)).cast("long")


def reduced(rows: DataFrame, batch: int) -> DataFrame:
    """First fare addition of each booking (without a slot), and its first and last
    open in every ten-minute slot.

    That is all an alert needs: a wait that starts within a slot ends in the next
    one, so an open falls into it when the slot's last open is not before the start
    or the next slot's first open is not after the end.
    """
    useful = rows.where(F.col("added").isNotNull() | F.col("opened").isNotNull())
    return useful.groupBy("booking_id", _slot(F.col("opened")).alias("slot")).agg(
        F.min("added").alias("added"), F.min("opened").alias("first"), F.max("opened").alias("last")).select(
        "*", F.lit(batch).cast("long").alias("batch"))


def quiet_bookings(history: DataFrame, batch: int, before: int | None, now: int) -> DataFrame:
    """Bookings whose wait ended after ``before`` and until ``now``, or whose fare
    addition came with this batch, and that nobody opened in time."""
    due = F.col("added") + WAIT
    is_new = F.lit(True) if before is None else (due > before) | (F.col("batch") == batch)
    fares = history.where(F.col("added").isNotNull()).groupBy("booking_id").agg(
        F.min("added").alias("added"), F.max("batch").alias("batch")).where((due <= now) & is_new)
    # A batch's events are mostly of one time, so this range skips the files of most other batches.
    span = fares.agg(F.min(_slot(F.col("added"))).alias("low"), F.max(_slot(F.col("added")) + 1).alias("high")).first()
    opens = history.where(F.col("slot").between(*[F.lit(s).cast("long") for s in span])).select(
        F.col("booking_id").alias("code"), "slot", "first", "last")
    start = _slot(F.col("added"))
    in_time = ((F.col("slot") == start) & (F.col("last") >= F.col("added"))) | (
        (F.col("slot") == start + 1) & (F.col("first") <= due))
    return fares.join(opens, (F.col("booking_id") == F.col("code")) & in_time, "left_anti").select(
        "booking_id", as_wall_clock(F.timestamp_micros("added")).alias("fare_added_at"),
        as_wall_clock(F.timestamp_micros(due)).alias("alert_at"))


def add_alerts(rows: DataFrame, batch: int, table_dir: str, history_dir: str) -> None:
    """Take in one batch and append the alerts that are due by its newest event."""
    spark = rows.sparkSession
    done = read_pointer(spark, f"{history_dir}/clock")
    last = done.first() if done is not None else None
    if last and last.batch >= batch:
        return  # The stream stopped after the batch was done and before that was noted.
    clock = Observation()
    reduced(rows.observe(clock, F.max("arrived").alias("now")), batch).write.mode("append").parquet(
        f"{history_dir}/bookings")
    before = last.now if last else None
    now = max((t for t in (before, clock.get["now"]) if t is not None), default=None)
    alerts = spark.createDataFrame([], _ALERTS)
    if now is not None:
        history = spark.read.schema(_HISTORY).parquet(f"{history_dir}/bookings")
        alerts = quiet_bookings(history, batch, before, now)
    if folder_names(spark, table_dir):
        alerts = alerts.join(spark.read.schema(_ALERTS).parquet(table_dir).select("booking_id"), "booking_id", "left_anti")
    alerts.write.mode("append").parquet(table_dir)
    write_pointer(spark.createDataFrame([(batch, now)], "batch long, now long"), f"{history_dir}/clock")


def start_quiet_booking_alerts(spark: SparkSession, log_dir: str, events_dir: str, bookings: DataFrame, table_dir: str,
                               checkpoint_dir: str, params: FareParams | None = None, available_now: bool = True
                               ) -> StreamingQuery:
    """Append one alert per booking that nobody opened within ten minutes of its
    first fare addition, as soon as any later event shows that the time is over.

    Both streams may run ahead of each other.  A restart neither repeats nor loses
    an alert.
    """
    log = table_stream(spark, log_dir, "app_bookingmodificationlog")
    events = table_stream(spark, events_dir, "booking_impression")
    history_dir = f"{checkpoint_dir.rstrip('/')}/history"
    writer = fares_and_events(log, events, bookings, params or FareParams()).writeStream.option(
        "checkpointLocation", checkpoint_dir).foreachBatch(
        lambda rows, batch: add_alerts(rows, batch, table_dir, history_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
