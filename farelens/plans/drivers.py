"""Driver activity in the app: profiles, daily activity, sessions and weekly
retention, all from the event table with one row per document.

Work is aggregated per (driver, booking) or (driver, day) before any
per-driver step, so the rows a single driver contributes to one task stay
bounded by bookings or days, not by events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import local_date, seconds_between
from farelens.plans.event_audit import documents

LOCAL_OFFSET_MINUTES = 330


def _driver_events(spark: SparkSession, base_dir: str, with_time: bool = True) -> DataFrame:
    ev = documents(spark, base_dir).where(F.col("driver_id").isNotNull())
    return ev.where(F.col("event_time").isNotNull()) if with_time else ev


def driver_engagement_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: documents, bookings seen and opened, open rate and the first
    and last event time (UTC)."""
    name = F.col("event_name")
    per_booking = _driver_events(spark, base_dir, with_time=False).groupBy("driver_id", "booking_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(name == "booking_impression").alias("seen"),
        F.max(name == "booking_details_open").alias("opened"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    out = per_booking.groupBy("driver_id").agg(
        F.sum("events").alias("events"),
        F.count_if(F.col("seen")).alias("bookings_seen"),
        F.count_if(F.col("opened")).alias("bookings_opened"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
    )
    rate = F.when(F.col("bookings_seen") > 0, F.col("bookings_opened") / F.col("bookings_seen"))
    return out.select("driver_id", "events", "bookings_seen", "bookings_opened", rate.alias("open_rate"),
                      "first_event_time", "last_event_time")


def driver_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver and local day: events, distinct bookings, and the events of
    the trailing seven days ending that day."""
    ev = _driver_events(spark, base_dir).withColumn(
        "local_date", local_date(F.col("event_time"), LOCAL_OFFSET_MINUTES))
    daily = ev.groupBy("driver_id", "local_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("booking_id").alias("bookings"))
    week = Window.partitionBy("driver_id").orderBy(F.unix_date("local_date")).rangeBetween(-6, 0)
    return daily.withColumn("events_7d", F.sum("events").over(week))


def driver_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Split each driver's activity into sessions separated by more than
    ``gap_minutes`` of silence (exactly the gap continues a session).

    Sessions are found inside (driver, hour) chunks first; a per-driver pass
    over the chunk summaries (one row per active hour) then decides whether
    each chunk's first event continues the previous chunk's session and
    numbers the sessions.  No step orders more than one hour of a driver's
    events in one task, however active the driver.
    """
    gap = gap_minutes * 60.0
    ev = _driver_events(spark, base_dir).withColumn("chunk", F.date_trunc("hour", "event_time"))
    in_chunk = Window.partitionBy("driver_id", "chunk").orderBy("event_time", "_id")
    prev = F.lag("event_time").over(in_chunk)
    marked = ev.withColumn("opens_in_chunk", prev.isNull() | (seconds_between(prev, F.col("event_time")) > gap))
    marked = marked.withColumn("first_in_chunk", prev.isNull())

    chunks = marked.groupBy("driver_id", "chunk").agg(
        F.min("event_time").alias("chunk_start"), F.max("event_time").alias("chunk_end"),
        F.count_if(F.col("opens_in_chunk")).alias("opens"))
    by_chunk = Window.partitionBy("driver_id").orderBy("chunk")
    prev_end = F.lag("chunk_end").over(by_chunk)
    chunks = chunks.withColumn(
        "continues", prev_end.isNotNull() & (seconds_between(prev_end, F.col("chunk_start")) <= gap))
    # Sessions that began in earlier chunks: their openings minus the
    # chunk-first events that turned out to continue a session.
    started = F.col("opens") - F.col("continues").cast("int")
    chunks = chunks.withColumn(
        "sessions_before",
        F.coalesce(F.sum(started).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    numbered = marked.join(chunks.select("driver_id", "chunk", "continues", "sessions_before"),
                           ["driver_id", "chunk"])
    opens = F.col("opens_in_chunk") & ~(F.col("first_in_chunk") & F.col("continues"))
    running = F.sum(opens.cast("int")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    numbered = numbered.withColumn("session_number", (F.col("sessions_before") + running).cast("int"))
    # A chunk whose first event continues the previous session adds 0 here,
    # so its first events carry the previous session's number.
    return numbered.groupBy("driver_id", "session_number").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("booking_id").alias("bookings"))


def driver_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts of drivers by first local activity week (weeks start on
    Monday) and how many are active in each later week."""
    day = local_date(F.col("event_time"), LOCAL_OFFSET_MINUTES)
    weeks = _driver_events(spark, base_dir).select(
        "driver_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = weeks.groupBy("driver_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "driver_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    out = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_drivers"))
    return out.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_drivers",
        (F.col("active_drivers") / F.col("cohort_size")).alias("retention"))


