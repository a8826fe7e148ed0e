"""Booking fare facts: one row per booking in a pickup-date range that had an
optional pickup fare added.

Plan: the change log is reduced to one row per booking (largest parsed fare,
earliest addition) and joined to the filtered bookings.  The child tables are
stacked and reduced together to one row per booking, then left-joined: one
reduction and one join need a fraction of the memory that a task would take for
one of each per table.  Cancellations, whose first row is kept, stand apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.clock import minutes_between
from farelens.functions.fares import driver_payout, fare_share, leading_integer
from farelens.operators.reduce import extremes, first_row_by, looked_up
from farelens.params import FareParams
from farelens.sources.tables import Tables

FACT_COLUMNS = (
    "booking_id", "status", "city_id", "is_picknow", "created_at", "pickup_datetime",
    "driver_assigned_at", "assigned_driver_id", "cancelled_at", "distance", "pickup_fare_added",
    "additional_charge", "pickup_fare_charged_from_customer", "trip_incentive", "total_to_driver",
    "pickup_fare_additions", "first_name", "last_name", "customer_mobile", "cancellation_reason",
    "time_after_pickup_fare_added", "time_cancelled_after_pickup_added",
)


def ntz(d) -> F.Column:
    """A TIMESTAMP_NTZ literal at midnight of date ``d``."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def fare_changes(log: DataFrame, params: FareParams) -> DataFrame:
    """Per booking (surrogate id): largest parsed fare and earliest addition time."""
    fares = log.where(F.col("action") == params.action)
    return fares.groupBy(F.col("booking_id").alias("id")).agg(
        F.max(leading_integer(F.col("new_value"))).alias("pickup_fare_added"),
        F.min("created_at").alias("pickup_fare_additions"),
    )


def selected_bookings(booking: DataFrame, params: FareParams) -> DataFrame:
    """Bookings whose local pickup date is in range and whose mobile is a real
    customer's: non-null and not textually one of the excluded values."""
    pickup = F.col("pickup_datetime")
    mobile = F.col("customer_mobile")
    return booking.where(
        (pickup >= ntz(params.start_date))
        & (pickup < ntz(params.end_exclusive))
        & mobile.isNotNull()
        & ~mobile.isin(*params.excluded_mobiles)
    )


def _fare_bookings(tables: Tables, params: FareParams) -> DataFrame:
    """Selected bookings joined with their reduced fare changes."""
    return selected_bookings(tables.app_booking, params).join(
        looked_up(fare_changes(tables.app_bookingmodificationlog, params)), "id"
    )


def fare_keys(tables: Tables, params: FareParams) -> DataFrame:
    """What the event jobs need of the facts, without the child tables: per
    qualifying booking its public code (``booking_id``), status, pickup time
    and first fare addition, one row per booking.

    The same bookings as ``fare_facts``; joining the events with this instead
    of the facts keeps the child and account tables out of the event plans.
    """
    return _fare_bookings(tables, params).select(
        "booking_id", "status", "pickup_datetime", "pickup_fare_additions")


def fare_facts(tables: Tables, params: FareParams) -> DataFrame:
    """One row of facts per qualifying booking; see the module docstring."""
    bookings = _fare_bookings(tables, params)
    measures = (
        tables.app_bookingsummary.select("booking_id", "driver_assigned_at"),
        tables.app_bookingassigndetail.select("booking_id", "distance"),
        tables.app_bookingfare.select("booking_id", "additional_charge"),
        tables.settlements_driverearning.select("booking_id", "trip_incentive"),
    )
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    reduced = extremes(stacked, ["booking_id"], driver_assigned_at=("min", "driver_assigned_at"), distance=("max", "distance"),
                       additional_charge=("max", "additional_charge"), trip_incentive=("max", "trip_incentive"))
    cancellation = first_row_by(tables.app_cancellationlog, ["booking_id"],
                                order=["cancelled_at", "cancellation_reason"],
                                values=["cancelled_at", "cancellation_reason"])
    users = tables.auth_user.select(F.col("id").alias("user_id"), "first_name", "last_name")

    joined = bookings.withColumnRenamed("booking_id", "code").withColumnRenamed("id", "booking_id")
    for part in (reduced, cancellation):
        joined = joined.join(part, "booking_id", "left")
    joined = joined.join(users, "user_id", "left")

    charge_col, rate = F.col("additional_charge"), params.driver_share
    return joined.select(
        F.col("code").alias("booking_id"),
        "status", "city_id", "is_picknow", "created_at", "pickup_datetime", "driver_assigned_at",
        F.col("driver_id").alias("assigned_driver_id"),
        "cancelled_at", "distance", "pickup_fare_added", "additional_charge",
        fare_share(charge_col, rate).alias("pickup_fare_charged_from_customer"),
        "trip_incentive",
        driver_payout(charge_col, F.col("trip_incentive"), rate).alias("total_to_driver"),
        "pickup_fare_additions", "first_name", "last_name", "customer_mobile", "cancellation_reason",
        minutes_between(F.col("created_at"), F.col("pickup_fare_additions")).alias("time_after_pickup_fare_added"),
        minutes_between(F.col("pickup_fare_additions"), F.col("cancelled_at")).alias(
            "time_cancelled_after_pickup_added"),
    )


def booking_fare_facts(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Booking facts of every booking that had an optional pickup fare added
    and whose local pickup date lies in ``params``' range."""
    return fare_facts(Tables(spark, base_dir), params or FareParams())
