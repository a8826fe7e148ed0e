"""How offers were spread: drivers close by who got none, and bookings that were
open to the same drivers at the same time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import epoch_micros, shift_minutes
from farelens.operators.reduce import extremes
from farelens.sources.tables import Tables

EARTH_KM = 6371.0
#: A driver is where they were last seen, if that is no longer ago than this.
SEEN_MINUTES = 15
DAY_MICROS = 86_400_000_000


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(side: Column, reach: Column) -> list[Column]:
    """The cubes, ``side`` km wide, that touch a box of ``reach`` km around a point on
    the globe.  Cubes have no seam at the date line and do not narrow towards the poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.sequence(F.floor((EARTH_KM * x - reach) / side), F.floor((EARTH_KM * x + reach) / side)) for x in point]


def _in_cells(rows: DataFrame, side: Column, reach: Column) -> DataFrame:
    for name, cells in zip(("x", "y", "z"), _cells(side, reach)):
        rows = rows.withColumn(name, F.explode(cells))
    return rows


def driver_positions(locations: DataFrame, offset_minutes: int) -> DataFrame:
    """Where drivers were on the booking clock: ``driver_id``, coordinates, ``since``
    and ``until`` (microseconds; the next location takes over at ``until``).

    A location without a coordinate is none, and of several at one time the one
    with the largest id counts.  A driver's locations are put in order slot by
    slot; each also stands in the slot before its own if it can end a position there.
    """
    slot = SEEN_MINUTES * 60_000_000
    seen = locations.dropna(subset=["latitude", "longitude"]).withColumn("since", epoch_micros(shift_minutes(F.col("located_at"), offset_minutes)))
    own = F.floor(F.col("since") / slot)
    slots = seen.withColumn("own", own).withColumn("slot", F.explode(F.array(own - 1, own)))
    order = Window.partitionBy("driver_id", "slot").orderBy("since", "id")
    following = F.lead("since").over(order)
    limit = F.col("since") + slot + 1  # a position still holds when it is exactly that old
    return slots.withColumn("until", F.least(following, limit)).filter("slot = own and until > since").select(
        "driver_id", "latitude", "longitude", "since", "until", "slot")


def nearby_drivers_without_offer(spark: SparkSession, base_dir: str, offset_minutes: int = 330) -> DataFrame:
    """Per broadcast booking with a known area: drivers within its radius when it was
    first offered, those of them who never got an offer, and the closest of those.

    Bookings meet the positions of their own time slot and the one before in a grid
    whose cells are at least as wide as the area, so each reads at most eight cells.
    """
    tables = Tables(spark, base_dir)
    offers = tables.dispatch_broadcastbooking.select("booking_id", "driver_id", "created_at")
    first = offers.groupBy("booking_id").agg(F.min("created_at").alias("first_broadcast_at"))
    areas = tables.dispatch_bookingarea.dropna().join(first, "booking_id")
    # Areas are grouped by size in powers of two; there are few such sizes on a globe.
    size = F.greatest(F.lit(0), F.ceil(F.log2(F.least(F.greatest(F.col("radius_km"), F.lit(0.0)), F.lit(2 * EARTH_KM)) + 1))).cast("int")
    areas = areas.withColumn("size", size).withColumn("at", epoch_micros(F.col("first_broadcast_at")))
    sizes = sorted(r["size"] for r in areas.select("size").distinct().collect())
    side = F.pow(F.lit(2.0), F.col("size") + 1)
    slot = F.floor(F.col("at") / (SEEN_MINUTES * 60_000_000))
    asked = _in_cells(areas.withColumn("slot", F.explode(F.array(slot - 1, slot))), side, F.least(F.col("radius_km"), F.lit(2 * EARTH_KM)))
    asked = asked.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    placed = driver_positions(tables.dispatch_driverlocation, offset_minutes).withColumn("size", F.explode(F.array(*map(F.lit, sizes or [0]))))
    placed = _in_cells(placed, side, F.lit(0.0))

    km = distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    near = asked.join(placed, ["slot", "size", "x", "y", "z"]).filter("since <= at and at < until").withColumn("km", km).filter("km <= radius_km")
    offered = offers.select("booking_id", "driver_id").distinct().withColumn("offered", F.lit(True))
    near = near.join(offered, ["booking_id", "driver_id"], "left").groupBy("booking_id").agg(
        F.count("*").alias("drivers_in_range"),
        F.count_if(F.col("offered").isNull()).alias("without_offer"),
        F.min(F.when(F.col("offered").isNull(), F.col("km"))).alias("nearest_without_offer_km"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("drivers_in_range", "without_offer")]
    return areas.join(near, "booking_id", "left").select("booking_id", "first_broadcast_at", *counts, "nearest_without_offer_km")


def booking_openings(tables: Tables) -> DataFrame:
    """When each booking was open to each driver: from the first offer to them until
    the booking got a driver, was cancelled or its pickup time came."""
    assigned = extremes(tables.app_bookingsummary, ["booking_id"], assigned=("min", "driver_assigned_at"))
    cancelled = extremes(tables.app_cancellationlog, ["booking_id"], cancelled=("min", "cancelled_at"))
    booking = tables.app_booking.select(F.col("id").alias("booking_id"), "pickup_datetime", F.col("driver_id").alias("taker"))
    closed = booking.join(assigned, "booking_id", "left").join(cancelled, "booking_id", "left").select(
        "booking_id", "taker", F.least("pickup_datetime", "assigned", "cancelled").alias("closed_at"))
    offers = tables.dispatch_broadcastbooking.filter("driver_id is not null")
    opened = extremes(offers, ["booking_id", "driver_id"], opened_at=("min", "created_at"))
    return opened.join(closed, "booking_id").filter("opened_at < closed_at")


def competing_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per offered booking: the drivers it was open to, those for whom another booking
    was open at the same time, these other bookings, and drivers who took one of them.

    Of two openings that overlap, one begins while the other is open.  Openings are
    therefore listed on every day they last and meet those that begin that day.
    """
    open_ = booking_openings(Tables(spark, base_dir)).withColumns({
        "start": epoch_micros(F.col("opened_at")), "end": epoch_micros(F.col("closed_at"))})
    day = F.floor(F.col("start") / DAY_MICROS)
    lasting = open_.withColumn("day", F.explode(F.sequence(day, F.floor((F.col("end") - 1) / DAY_MICROS)))).alias("a")
    begun = open_.withColumn("day", day).alias("b")
    first = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.booking_id") < F.col("b.booking_id")))
    met = lasting.join(begun, (F.col("a.driver_id") == F.col("b.driver_id")) & (F.col("a.day") == F.col("b.day"))
                       & first & (F.col("b.start") < F.col("a.end")))

    def rivals(own: str, other: str) -> Column:
        lost = F.coalesce(F.col(f"{other}.taker") == F.col("a.driver_id"), F.lit(False))
        return F.struct(F.col(f"{own}.booking_id").alias("booking_id"), F.col("a.driver_id").alias("driver_id"),
                        F.col(f"{other}.booking_id").alias("rival"), lost.alias("lost"))

    pairs = met.select(F.inline(F.array(rivals("a", "b"), rivals("b", "a"))))
    contested = pairs.groupBy("booking_id", "driver_id").agg(F.max("lost").alias("lost")).groupBy("booking_id").agg(
        F.count("*").alias("contested_drivers"), F.count_if("lost").alias("lost_drivers"))
    others = pairs.select("booking_id", "rival").distinct().groupBy("booking_id").agg(F.count("*").alias("rivals"))
    drivers = open_.groupBy("booking_id").agg(F.count("*").alias("drivers"))
    return drivers.join(contested, "booking_id", "left").join(others, "booking_id", "left").select(
        "booking_id", "drivers", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("contested_drivers", "rivals", "lost_drivers")])
