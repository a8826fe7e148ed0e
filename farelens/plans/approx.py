"""Approximate summaries for the whole event history: distinct drivers,
lateness and assignment-time quantiles, and heavy-hitter bookings.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), which
returns actual values with a bounded rank error and merges partial sketches
map-side.  Distinct counts per (city, day) use HyperLogLog++; per booking the
exact two-level distinct count is cheaper than a sketch, because a booking
has few drivers and a sketch per booking would outweigh its (booking, driver)
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.clock import local_date, minutes_between, seconds_between
from farelens.params import FareParams
from farelens.plans.bookings import fare_facts
from farelens.plans.event_audit import documents
from farelens.session import cut_lineage
from farelens.sources.tables import Tables

QUANTILE_ACCURACY = 10_000
LOCAL_OFFSET_MINUTES = 330


def approx_distinct_drivers_per_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booking code: distinct non-null drivers among its events, and all
    its event rows (repeated deliveries included)."""
    events = Tables(spark, base_dir).booking_impression
    return events.groupBy("booking_id").agg(
        F.count_distinct("driver_id").cast("double").alias("drivers_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_drivers_per_city_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated active drivers per city and local day (HyperLogLog++).

    Events are first reduced to distinct (booking, day, driver) triples, so
    a hot booking enters the join with bookings as a handful of rows per
    driver and day.
    """
    tables = Tables(spark, base_dir)
    triples = Tables(spark, base_dir).booking_impression.where(
        F.col("driver_id").isNotNull() & F.col("event_time").isNotNull()
    ).select("booking_id", local_date(F.col("event_time"), LOCAL_OFFSET_MINUTES).alias("local_date"),
             "driver_id").distinct()
    cities = tables.app_booking.select("booking_id", "city_id")
    return triples.join(cities, "booking_id").groupBy("city_id", "local_date").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_estimate"))


def approx_lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event name: documents with a time, and the 50th, 90th and 99th
    percentiles of receive delay in seconds, to size streaming watermarks."""
    ev = documents(spark, base_dir).where(F.col("event_time").isNotNull())
    late = seconds_between(F.col("event_time"), F.col("received_at"))
    q = F.percentile_approx(late, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = ev.groupBy("event_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("event_name", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_assign_minutes_quantiles(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per city: assigned fare bookings and the median and 90th percentile of
    minutes from fare addition to driver assignment."""
    facts = fare_facts(Tables(spark, base_dir), params or FareParams()).where(
        F.col("driver_assigned_at").isNotNull())
    minutes = minutes_between(F.col("pickup_fare_additions"), F.col("driver_assigned_at"))
    q = F.percentile_approx(minutes, [0.5, 0.9], QUANTILE_ACCURACY)
    out = facts.groupBy("city_id").agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
    return out.select("city_id", "bookings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_hitter_bookings(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Bookings drawing at least ``share`` of all event rows.

    Counts are exact: each task counts its own rows first, so even a booking
    with most of the events is shuffled as one row per task, and the events are
    read once.
    """
    events = Tables(spark, base_dir).booking_impression
    counts = cut_lineage(events.groupBy("booking_id").agg(F.count(F.lit(1)).alias("events")))
    total = counts.agg(F.coalesce(F.sum("events"), F.lit(0))).first()[0]
    return counts.where(F.col("booking_id").isNotNull() & (F.col("events") >= total * share)).select(
        "booking_id", F.col("events").alias("events_estimate"))
