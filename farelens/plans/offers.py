"""Broadcast offers: funnels, response latency, conversion by incentive,
assignment outcome and incentive spend.

Offers meet events on (booking code, driver).  Events are first reduced per
(booking, driver) where only an existence or extreme is needed; the one
as-of question (first event after each offer) is answered with windows over
the union of offers and events, hour by hour, so no offer-by-event pairs are
formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import minutes_between, shift_minutes
from farelens.plans.event_audit import documents
from farelens.sources.tables import Tables

CLOCK_OFFSET_MINUTES = 330


def _offers_with_code(tables: Tables) -> DataFrame:
    """Offers with their booking's public code and assigned driver (NULL when
    the booking does not exist)."""
    bookings = tables.app_booking.select(
        F.col("id").alias("booking_id"), F.col("booking_id").alias("code"),
        F.col("driver_id").alias("assigned_driver_id"))
    return tables.dispatch_broadcastbooking.join(bookings, "booking_id", "left")


def booking_engagement_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booking: offers, offered drivers, and drivers who saw, opened or
    tried to accept it, and how many offered drivers engaged at all."""
    tables = Tables(spark, base_dir)
    bookings = tables.app_booking.select(F.col("id"), "booking_id")
    offers = tables.dispatch_broadcastbooking
    offer_counts = offers.groupBy(F.col("booking_id").alias("id")).agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("driver_id").alias("offered_drivers"))
    name = F.col("event_name")
    pairs = documents(spark, base_dir).where(F.col("driver_id").isNotNull()).groupBy("booking_id", "driver_id").agg(
        F.max(name == "booking_impression").alias("seen"),
        F.max(name == "booking_details_open").alias("opened"),
        F.max(name == "booking_accept_click").alias("clicked"),
    )
    event_counts = pairs.groupBy("booking_id").agg(
        F.count_if("seen").alias("drivers_seen"), F.count_if("opened").alias("drivers_opened"),
        F.count_if("clicked").alias("drivers_accept_click"))
    offered_pairs = offers.where(F.col("driver_id").isNotNull()).select(
        F.col("booking_id").alias("id"), "driver_id").distinct()
    engaged = (
        offered_pairs.join(bookings, "id")
        .join(pairs.select("booking_id", "driver_id"), ["booking_id", "driver_id"], "left_semi")
        .groupBy("id").agg(F.count(F.lit(1)).alias("offered_drivers_engaged"))
    )
    out = bookings.join(offer_counts, "id", "left").join(event_counts, "booking_id", "left").join(engaged, "id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "booking_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in (
            "offers", "offered_drivers", "drivers_seen", "drivers_opened", "drivers_accept_click",
            "offered_drivers_engaged")],
    )


def offer_response_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each offer, the offered driver's first event on the booking at or
    after the offer (event times moved onto the booking clock), its name
    (ties broken by the smallest document id) and the minutes it took.

    The as-of lookup runs in two levels so that no task orders more than an
    hour of one (booking, driver) pair's events: inside each (booking,
    driver, hour) chunk a backward walk over offers and events finds the
    first event at or after each offer; an offer with none left in its hour
    takes the first event of the pair's next active hour, found by a walk
    over one summary row per active hour.
    """
    tables = Tables(spark, base_dir)
    offers = _offers_with_code(tables).select(
        F.col("id"), "booking_id", "driver_id", "created_at", "code")
    events = documents(spark, base_dir).where(
        F.col("driver_id").isNotNull() & F.col("event_time").isNotNull()
    ).select(
        F.col("booking_id").alias("code"), "driver_id",
        shift_minutes(F.col("event_time"), CLOCK_OFFSET_MINUTES).alias("at"), "_id", "event_name",
    ).withColumn("chunk", F.date_trunc("hour", "at"))
    offered = offers.where(F.col("driver_id").isNotNull() & F.col("code").isNotNull()).select(
        "code", "driver_id", F.col("created_at").alias("at"), F.col("id").alias("offer_id"),
    ).withColumn("chunk", F.date_trunc("hour", "at"))
    event_type = "struct<at:timestamp_ntz,_id:string,event_name:string>"

    stream = offered.select(
        "code", "driver_id", "chunk", "at", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("_id"),
        "offer_id", F.lit(None).cast(event_type).alias("event"),
    ).unionByName(events.select(
        "code", "driver_id", "chunk", "at", F.lit(1).alias("kind"), "_id",
        F.lit(None).cast("bigint").alias("offer_id"), F.struct("at", "_id", "event_name").alias("event"),
    ))
    # Walk each chunk backwards in time with a running frame: the last event
    # seen before reaching an offer is its first event at or after it.
    # Offers sort before events at the same instant, and among events at one
    # instant the smallest document id comes first.
    backwards = Window.partitionBy("code", "driver_id", "chunk").orderBy(
        F.col("at").desc(), F.col("kind").desc(), F.col("_id").desc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_chunk = stream.withColumn("next_event", F.last("event", ignorenulls=True).over(backwards)).where(
        F.col("kind") == 0).select("offer_id", "code", "driver_id", "chunk", "next_event")

    # The first event of each active hour, and the hours that still need a
    # later one; walking hours backwards, an hour's own events come after
    # its markers, so a marker only sees later hours.
    hour_firsts = events.groupBy("code", "driver_id", "chunk").agg(
        F.min(F.struct("at", "_id", "event_name")).alias("event"))
    pending = in_chunk.where(F.col("next_event").isNull()).select("code", "driver_id", "chunk").distinct()
    hours = pending.select("code", "driver_id", "chunk", F.lit(0).alias("kind"),
                           F.lit(None).cast(event_type).alias("event")).unionByName(
        hour_firsts.select("code", "driver_id", "chunk", F.lit(1).alias("kind"), "event"))
    later = Window.partitionBy("code", "driver_id").orderBy(F.col("chunk").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    next_hour = hours.withColumn("later_event", F.last("event", ignorenulls=True).over(later)).where(
        F.col("kind") == 0).select("code", "driver_id", "chunk", "later_event")

    firsts = in_chunk.join(next_hour, ["code", "driver_id", "chunk"], "left").select(
        F.col("offer_id").alias("id"), F.coalesce("next_event", "later_event").alias("next_event"))
    out = offers.join(firsts, "id", "left")
    return out.select(
        "id", "booking_id", "driver_id", "created_at",
        F.col("next_event.at").alias("first_event_at"),
        minutes_between(F.col("created_at"), F.col("next_event.at")).alias("minutes_to_first_event"),
        F.col("next_event.event_name").alias("first_event_name"),
    )


def offer_conversion_by_incentive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per offer incentive amount (largest of the offer's incentive rows):
    offers, offers whose driver opened the booking after the offer, and
    offers whose driver was assigned the booking."""
    tables = Tables(spark, base_dir)
    incentive = tables.dispatch_incentivebookingbroadcast.groupBy(
        F.col("broadcast_booking_id").alias("id")).agg(F.max("incentive_amount").alias("incentive_amount"))
    offers = _offers_with_code(tables).join(incentive, "id", "left")
    last_open = documents(spark, base_dir).where(
        (F.col("event_name") == "booking_details_open") & F.col("driver_id").isNotNull()
    ).groupBy(F.col("booking_id").alias("code"), "driver_id").agg(
        F.max(shift_minutes(F.col("event_time"), CLOCK_OFFSET_MINUTES)).alias("last_open_at"))
    joined = offers.join(last_open, ["code", "driver_id"], "left")
    has_driver = F.col("driver_id").isNotNull()
    return joined.groupBy("incentive_amount").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(has_driver & (F.col("last_open_at") >= F.col("created_at"))).alias("opened"),
        F.count_if(has_driver & (F.col("driver_id") == F.col("assigned_driver_id"))).alias("assigned"),
    )


def broadcast_assignment_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broadcast booking: first broadcast, offered drivers, whether an
    offered driver was assigned, and minutes from first broadcast to the
    earliest assignment."""
    tables = Tables(spark, base_dir)
    bookings = tables.app_booking.select(F.col("id").alias("booking_id"), F.col("driver_id").alias("assigned"))
    offers = tables.dispatch_broadcastbooking.join(bookings, "booking_id")
    per_booking = offers.groupBy("booking_id").agg(
        F.min("created_at").alias("first_broadcast_at"),
        F.count_distinct("driver_id").alias("offered_drivers"),
        F.coalesce(F.max(F.col("driver_id") == F.col("assigned")), F.lit(False)).alias("assigned_to_offered"),
    )
    assigned_at = tables.app_bookingsummary.groupBy("booking_id").agg(
        F.min("driver_assigned_at").alias("driver_assigned_at"))
    out = per_booking.join(assigned_at, "booking_id", "left")
    return out.select(
        "booking_id", "first_broadcast_at", "offered_drivers", "assigned_to_offered",
        minutes_between(F.col("first_broadcast_at"), F.col("driver_assigned_at")).alias("minutes_to_assign"))


def incentive_spend_by_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incentive money promised on broadcast offers per city and broadcast day."""
    tables = Tables(spark, base_dir)
    offers = tables.dispatch_broadcastbooking.select(
        F.col("id").alias("broadcast_booking_id"), F.col("booking_id").alias("bid"), "created_at")
    bookings = tables.app_booking.select(F.col("id").alias("bid"), "city_id")
    rows = tables.dispatch_incentivebookingbroadcast.join(offers, "broadcast_booking_id").join(bookings, "bid")
    return rows.groupBy("city_id", F.to_date("created_at").alias("broadcast_date")).agg(
        F.count(F.lit(1)).alias("incentive_rows"),
        F.count_distinct("broadcast_booking_id").alias("offers"),
        F.coalesce(F.sum("incentive_amount"), F.lit(0)).cast("decimal(22,2)").alias("incentive_total"),
    )


def top_drivers_by_opens_per_city(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """In every city, the ``n`` drivers who opened the most distinct bookings
    (ties to the smaller driver id).

    Open events are reduced to distinct (booking, driver) pairs before the
    join with bookings, and the ranking window sees one row per driver.
    """
    tables = Tables(spark, base_dir)
    opens = tables.booking_impression.where(
        (F.col("event_name") == "booking_details_open") & F.col("driver_id").isNotNull()
    ).select("booking_id", "driver_id").distinct()
    per_driver = opens.join(tables.app_booking.select("booking_id", "city_id"), "booking_id").groupBy(
        "city_id", "driver_id").agg(F.count(F.lit(1)).alias("bookings_opened"))
    rank = F.row_number().over(
        Window.partitionBy("city_id").orderBy(F.col("bookings_opened").desc(), F.col("driver_id").asc()))
    return per_driver.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select(
        "city_id", "rank", "driver_id", "bookings_opened")


def pf_shown_vs_logged_fare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fare-added booking with events: the largest fare logged on the
    booking, the largest numeric fare drivers were shown, and whether they
    differ."""
    from farelens.functions.fares import leading_integer
    from farelens.functions.metadata import parse_meta

    tables = Tables(spark, base_dir)
    logged = tables.app_bookingmodificationlog.where(F.col("action") == "optional_fare").groupBy(
        F.col("booking_id").alias("id")).agg(F.max(leading_integer(F.col("new_value"))).alias("logged_max"))
    codes = tables.app_booking.select("id", "booking_id").join(logged, "id")
    meta = parse_meta(F.col("meta_data"))
    pf = F.try_variant_get(meta, "$.pf", "variant")
    kind = F.schema_of_variant(pf)
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    is_object = F.coalesce(F.schema_of_variant(meta).startswith("OBJECT"), F.lit(False))
    shown = F.when(is_object & numeric, F.try_variant_get(meta, "$.pf", "double"))
    per_code = documents(spark, base_dir).join(codes.select("booking_id"), "booking_id", "left_semi").groupBy(
        "booking_id").agg(F.max(shown).alias("shown_max"))
    out = per_code.join(codes, "booking_id")
    mismatch = F.coalesce(F.col("shown_max") != F.col("logged_max").cast("double"), F.lit(False))
    return out.select("booking_id", "logged_max", "shown_max", mismatch.alias("mismatch"))
