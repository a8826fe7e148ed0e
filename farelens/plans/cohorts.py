"""Cohort summaries over the labelled events: per booking before versus after
the fare, and broadcast versus non-broadcast side by side.

All count distinct drivers from the per-driver engagement rows of the
reports, whose class inputs ignore the offer fan-out: repeated offer rows
never change a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.bookings import fare_keys
from farelens.plans.events import AFTER, BEFORE, driver_engagement, is_broadcast
from farelens.sources.tables import Tables


def _booking_phases(spark: SparkSession, base_dir: str, params: FareParams | None) -> DataFrame:
    """One row per (booking, cohort, phase) with its drivers and those who opened it.

    Built from the reports' per-driver engagement rows, which read the
    events once; the 'after' eligibility split is merged back per driver.
    """
    params = params or FareParams()
    tables = Tables(spark, base_dir)
    engagement = driver_engagement(tables, params, fare_keys(tables, params))
    drivers = engagement.groupBy("booking_id", "category", "driver_id").agg(
        F.max(F.col("opens") > 0).alias("opened"), F.max("matched").alias("matched"))
    phases = drivers.groupBy("booking_id", "category").agg(
        F.count("driver_id").alias("drivers"),
        F.count_if(F.col("driver_id").isNotNull() & F.col("opened")).alias("openers"),
        F.max("matched").alias("matched"))
    return phases.withColumn("is_broadcast", is_broadcast("matched")).where(F.col("category").isNotNull()).drop("matched")


def _in_phase(measure: str, phase: str) -> Column:
    return F.sum(F.when(F.col("category") == phase, F.col(measure)).otherwise(0))


def before_after_engagement_delta(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per booking: drivers and openers before and after the fare was added,
    and the change in drivers."""
    rows = _booking_phases(spark, base_dir, params)
    out = rows.groupBy("booking_id", "is_broadcast").agg(
        _in_phase("drivers", BEFORE).alias("drivers_before"),
        _in_phase("drivers", AFTER).alias("drivers_after"),
        _in_phase("openers", BEFORE).alias("opens_before"),
        _in_phase("openers", AFTER).alias("opens_after"),
    )
    return out.withColumn("driver_delta", F.col("drivers_after") - F.col("drivers_before"))


def cohort_comparison_summary(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per cohort and phase: bookings, booking-driver pairs, drivers per
    booking, pairs that opened the booking and their share."""
    rows = _booking_phases(spark, base_dir, params)
    out = rows.groupBy("is_broadcast", "category").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("drivers").alias("booking_drivers"),
        F.sum("openers").alias("opening_pairs"),
    )
    return out.select(
        "is_broadcast", "category", "bookings", "booking_drivers",
        (F.col("booking_drivers") / F.col("bookings")).alias("drivers_per_booking"),
        "opening_pairs",
        F.when(F.col("booking_drivers") > 0, F.col("opening_pairs") / F.col("booking_drivers")).alias("open_share"),
    )


def booking_cohort_daily_trend(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per local pickup day and cohort (``broadcast`` / ``non_broadcast``):
    bookings with labelled events, those with a 'before' and an 'after'
    event, and the drivers and openers of each phase.

    It follows the two cohorts day by day across the run's range.  Summed
    over the days, the non-broadcast bookings give the run's stage counts
    4 to 6 and the drivers before the fare give the driver totals of the two
    'before' reports.  Work is reduced to one row per booking before the
    join with its pickup day, so the final grouping sees bookings, not events.
    """
    params = params or FareParams()
    facts = fare_keys(Tables(spark, base_dir), params)
    phases = _booking_phases(spark, base_dir, params)
    before, after = F.col("category") == BEFORE, F.col("category") == AFTER
    per_booking = phases.groupBy("booking_id", "is_broadcast").agg(
        F.max(before).alias("has_before"),
        F.max(after).alias("has_after"),
        _in_phase("drivers", BEFORE).alias("drivers_before"),
        _in_phase("drivers", AFTER).alias("drivers_after"),
        _in_phase("openers", BEFORE).alias("openers_before"),
        _in_phase("openers", AFTER).alias("openers_after"),
    )
    days = facts.select("booking_id", F.to_date("pickup_datetime").alias("pickup_date"))
    cohort = F.when(F.col("is_broadcast"), "broadcast").otherwise("non_broadcast")
    out = per_booking.join(days, "booking_id").groupBy("pickup_date", cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("has_before")).alias("bookings_with_before"),
        F.count_if(F.col("has_after")).alias("bookings_with_after"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("drivers_before", "drivers_after", "openers_before", "openers_after")],
    )
    return out
