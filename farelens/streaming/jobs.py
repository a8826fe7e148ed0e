"""The streaming jobs.  Each ``start_*`` function returns the running query;
``available_now`` processes what has arrived and stops, otherwise the query
keeps running on a one-minute trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.clock import as_instant, as_wall_clock, minutes_between, shift_minutes
from farelens.functions.fares import leading_integer
from farelens.functions.metadata import is_json_object, key_number, parse_meta
from farelens.sources.schemas import EVENT_COLUMNS
from farelens.streaming.sinks import start_append, start_upsert
from farelens.streaming.sources import document_stream, table_stream

CLOCK_OFFSET_MINUTES = 330


def start_event_append(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append arriving events to the event table, one row per document."""
    events = document_stream(spark, source_dir).select(*EVENT_COLUMNS)
    return start_append(events, table_dir, checkpoint_dir, available_now)


def booking_event_counts(events: DataFrame) -> DataFrame:
    """Live per (booking, event name): documents, distinct drivers, latest time."""
    return events.groupBy("booking_id", "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("driver_id")).cast("bigint").alias("drivers"),
        F.max("event_time").alias("last_event_time"),
    )


def start_booking_event_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep per-booking event counts by name current in an upserted table."""
    return start_upsert(booking_event_counts(document_stream(spark, source_dir)), table_dir, checkpoint_dir,
                        ["booking_id", "event_name"], available_now)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Per UTC event hour and name: documents and distinct drivers."""
    timed = events.where(F.col("event_time").isNotNull()).withColumn(
        "event_instant", as_instant(F.col("event_time")))
    out = timed.groupBy(F.window("event_instant", "1 hour").alias("w"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("driver_id")).cast("bigint").alias("drivers"))
    return out.select(as_wall_clock(F.col("w.start")).alias("window_start"), "event_name", "events", "drivers")


def start_hourly_impressions(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Hourly event counts by name, never dropping late events: every
    micro-batch upserts the hours it touched."""
    return start_upsert(hourly_counts(document_stream(spark, source_dir)), table_dir, checkpoint_dir,
                        ["window_start", "event_name"], available_now)


def start_hourly_impressions_watermarked(spark: SparkSession, source_dir: str, table_dir: str,
                                         checkpoint_dir: str, delay: str = "2 hours",
                                         available_now: bool = True) -> StreamingQuery:
    """Hourly event counts finalised once the event-time watermark passes the
    hour plus ``delay``; events arriving after that are dropped.  Each hour
    is appended once, final."""
    timed = document_stream(spark, source_dir, event_time_delay=delay)
    out = timed.groupBy(F.window("event_instant", "1 hour").alias("w"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("driver_id")).cast("bigint").alias("drivers"))
    out = out.select(as_wall_clock(F.col("w.start")).alias("window_start"), "event_name", "events", "drivers")
    return start_append(out, table_dir, checkpoint_dir, available_now)


def fare_state(log: DataFrame) -> DataFrame:
    """Per booking: fare changes, first addition and the latest value by
    (created_at, id), whatever order the rows arrive in."""
    fares = log.where(F.col("action") == "optional_fare")
    out = fares.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("created_at").alias("first_added_at"),
        F.max(F.struct("created_at", "id", "new_value")).alias("latest"),
    )
    return out.select("booking_id", "changes", "first_added_at", F.col("latest.new_value").alias("current_value"),
                      leading_integer(F.col("latest.new_value")).alias("current_amount"))


def start_fare_state_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep a per-booking current fare table from the change-log stream."""
    log = table_stream(spark, source_dir, "app_bookingmodificationlog")
    return start_upsert(fare_state(log), table_dir, checkpoint_dir, ["booking_id"], available_now)


def phase_labels(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Arriving events of fare-added bookings labelled before or after the
    first fare addition (a stream-static join on the booking code)."""
    meta = parse_meta(F.col("meta_data"))
    joined = events.join(facts.select("booking_id", "pickup_fare_additions"), "booking_id").where(
        is_json_object(F.col("meta_data")))
    shifted = shift_minutes(F.col("event_time"), CLOCK_OFFSET_MINUTES)
    pf = key_number(meta, "pf", 0.0)
    labelled = joined.select("_id", "booking_id", "driver_id", "event_name", shifted.alias("shifted_time"),
                             pf.alias("pf"), "pickup_fare_additions")
    category = F.when((F.col("pickup_fare_additions") > F.col("shifted_time")) & (F.col("pf") == 0),
                      "before_adding").otherwise("after_adding")
    return labelled.withColumn("category", category).drop("pickup_fare_additions")


def start_phase_labelled_events(spark: SparkSession, source_dir: str, facts: DataFrame, table_dir: str,
                                checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append labelled events of the bookings in ``facts`` to a table."""
    return start_append(phase_labels(document_stream(spark, source_dir), facts), table_dir, checkpoint_dir,
                        available_now)


def offer_event_matches(offers: DataFrame, events: DataFrame, bookings: DataFrame, within: str = "2 hours"
                        ) -> DataFrame:
    """Offers joined with the offered driver's events on that booking within
    ``within`` after the offer (event time on the booking clock).

    Both sides carry watermarks, so the join state is released once an
    offer's window has passed.
    """
    codes = bookings.select(F.col("id").alias("booking_id"), F.col("booking_id").alias("code"))
    o = offers.join(codes, "booking_id").where(F.col("driver_id").isNotNull()).select(
        F.col("id").alias("offer_id"), F.col("booking_id").alias("booking_ref"), "code",
        F.col("driver_id").alias("offer_driver"), F.col("created_at").alias("offered_at"),
        as_instant(F.col("created_at")).alias("offered_instant"),
    ).withWatermark("offered_instant", within)
    e = events.where(F.col("driver_id").isNotNull()).select(
        "_id", F.col("booking_id").alias("event_code"), F.col("driver_id").alias("event_driver"), "event_name",
        shift_minutes(F.col("event_time"), CLOCK_OFFSET_MINUTES).alias("reacted_at"), "event_instant",
    )
    # The event watermark is on the UTC event instant; the booking clock is
    # that instant plus the fixed offset.
    reacted = F.col("event_instant") + F.expr(f"INTERVAL {CLOCK_OFFSET_MINUTES} MINUTES")
    cond = (
        (F.col("code") == F.col("event_code")) & (F.col("offer_driver") == F.col("event_driver"))
        & (reacted >= F.col("offered_instant"))
        & (reacted <= F.col("offered_instant") + F.expr(f"INTERVAL {within}"))
    )
    return o.join(e, cond).select(
        "offer_id", F.col("booking_ref").alias("booking_id"), F.col("offer_driver").alias("driver_id"),
        "offered_at", "_id", "event_name", "reacted_at",
        minutes_between(F.col("offered_at"), F.col("reacted_at")).alias("minutes_to_react"))


def start_offer_event_match(spark: SparkSession, offers_dir: str, events_dir: str, bookings: DataFrame,
                            table_dir: str, checkpoint_dir: str, within: str = "2 hours",
                            available_now: bool = True) -> StreamingQuery:
    """Append (offer, reacting event) pairs within ``within`` of the offer."""
    offers = table_stream(spark, offers_dir, "dispatch_broadcastbooking")
    events = document_stream(spark, events_dir, event_time_delay=within)
    return start_append(offer_event_matches(offers, events, bookings, within), table_dir, checkpoint_dir,
                        available_now)
