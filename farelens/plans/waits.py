"""How bookings fare after an optional pickup fare: the wait for a driver, and
driver engagement at every fare level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import epoch_micros, shift_minutes
from farelens.functions.fares import leading_integer
from farelens.operators.dedup import one_row_per_document
from farelens.params import DETAILS_OPEN, FareParams
from farelens.plans.bookings import fare_facts, fare_keys
from farelens.plans.events import broadcast_bookings
from farelens.sources.tables import Tables

#: Tasks over which the events of one booking are spread.
DRIVER_PARTS = 16


def waiting_curve(waits: DataFrame) -> DataFrame:
    """Share of bookings still waiting after each minute in which one was assigned.

    ``waits`` has one row per booking: ``is_broadcast``, the ``minute`` its wait
    ended and whether it ended by assignment.  A booking that was cancelled or
    never assigned counts as at risk until then, which keeps the share
    unbiased.  The windows run over one row per minute, not per booking.
    """
    minutes = waits.groupBy("is_broadcast", "minute").agg(
        F.count("*").alias("ended"), F.count_if("assigned").alias("assigned"))
    cohort = Window.partitionBy("is_broadcast")
    risk = minutes.withColumn("at_risk", F.sum("ended").over(cohort.orderBy(F.desc("minute"))))
    left = F.product(1 - F.col("assigned") / F.col("at_risk")).over(cohort.orderBy("minute"))
    return (risk.withColumn("still_waiting", left).where("assigned > 0")
            .select("is_broadcast", "minute", "at_risk", "assigned", "still_waiting"))


def time_to_assignment_curve(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """How long bookings wait for a driver after the fare was added, broadcast
    against non-broadcast.  A wait ends by assignment, cancellation or, without
    either, at the pickup time."""
    params = params or FareParams()
    tables = Tables(spark, base_dir)
    flags = broadcast_bookings(tables, fare_keys(tables, params))
    start, assigned, cancelled = map(F.col, ("pickup_fare_additions", "driver_assigned_at", "cancelled_at"))
    end = F.coalesce(F.least(assigned, cancelled), F.col("pickup_datetime"))
    waits = fare_facts(tables, params).join(flags, "booking_id", "left").where(end >= start).select(
        F.coalesce("is_broadcast", F.lit(False)).alias("is_broadcast"),
        F.floor((epoch_micros(end) - epoch_micros(start)) / 60_000_000).alias("minute"),
        F.coalesce(assigned == end, F.lit(False)).alias("assigned"))
    return waiting_curve(waits)


def engagement_by_fare_step(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per booking and fare level, the drivers who saw or opened it while that
    fare was in force.  Step 0 is the time before the first fare.

    Events meet their step in a join on the booking and a part of its drivers, so a
    hot booking is spread over several tasks, and are then reduced per driver.
    """
    params = params or FareParams()
    tables = Tables(spark, base_dir)
    changes = tables.app_bookingmodificationlog.where(F.col("action") == params.action)
    raised = changes.groupBy(F.col("booking_id").alias("id"), F.col("created_at").alias("started_at")).agg(
        F.max(leading_integer(F.col("new_value"))).alias("amount"))
    first = raised.select("id").distinct().select(
        "id", F.lit(None).cast("timestamp_ntz").alias("started_at"), F.lit(None).cast("bigint").alias("amount"))
    order = Window.partitionBy("id").orderBy(F.col("started_at").asc_nulls_first())
    steps = raised.unionByName(first).select(
        "*", (F.row_number().over(order) - 1).alias("step"), F.lead("started_at").over(order).alias("ended_at"))
    steps = steps.join(tables.app_booking.select("id", "booking_id"), "id").drop("id")

    events = tables.booking_impression.select("_id", "booking_id", "driver_id", "event_name", "event_time")
    events = one_row_per_document(
        events.where("event_time is not null").join(steps.select("booking_id").distinct(), "booking_id", "left_semi"))
    events = events.withColumn("at", shift_minutes(F.col("event_time"), params.clock_offset_minutes))
    in_force = ((F.col("started_at").isNull() | (F.col("at") >= F.col("started_at")))
                & (F.col("ended_at").isNull() | (F.col("at") < F.col("ended_at"))))
    parts = steps.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(DRIVER_PARTS - 1))))
    events = events.withColumn("part", F.pmod(F.xxhash64("driver_id"), F.lit(DRIVER_PARTS)).cast("int"))
    per_driver = events.join(parts, ["booking_id", "part"]).where(in_force).groupBy("booking_id", "driver_id", "step").agg(
        F.count("*").alias("events"), F.max(F.coalesce(F.col("event_name") == DETAILS_OPEN, F.lit(False))).alias("opened"))
    earliest = F.min("step").over(Window.partitionBy("booking_id", "driver_id"))
    known = F.col("driver_id").isNotNull()
    per_step = per_driver.withColumn("new", F.col("step") == earliest).groupBy("booking_id", "step").agg(
        F.sum("events").alias("events"), F.count("driver_id").alias("drivers"),
        F.count_if(known & F.col("opened")).alias("openers"), F.count_if(known & F.col("new")).alias("new_drivers"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "drivers", "openers", "new_drivers")]
    return steps.join(per_step, ["booking_id", "step"], "left").select(
        "booking_id", "step", "started_at", "amount", *counts)
