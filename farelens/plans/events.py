"""Driver events of the selected bookings: the raw extract, the labelled
event rows and the per-driver engagement table the reports are built from.

A booking is *broadcast* when one of its events (with metadata other than JSON null) was
produced by a driver who was offered the booking; a NULL driver matches an
offer without a driver.  That is decided over all such events, before events
whose metadata is not a JSON object are dropped.  An event is *before* the
fare addition when its time, moved onto the booking clock, is strictly earlier
than the first addition and the fare it showed (``pf``) was 0; anything else,
ties and NULLs included, is *after*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.classify import classify_contains, classify_exact
from farelens.functions.clock import shift_minutes
from farelens.functions.metadata import has_value, is_json_object, is_object, key_number, with_meta
from farelens.operators.dedup import one_row_per_document
from farelens.operators.reduce import looked_up
from farelens.params import DETAILS_OPEN, IMPRESSION, FareParams
from farelens.plans.bookings import fare_keys
from farelens.sources.tables import Tables

BEFORE = "before_adding"
AFTER = "after_adding"
WITH_ELG = "with_pf_elg"
WITHOUT_ELG = "without_pf_elg"

EXTRACT_COLUMNS = ("_id", "booking_id", "driver_id", "event_name", "event_time", "meta_data")


def event_extract(tables: Tables, facts: DataFrame) -> DataFrame:
    """Raw events of the selected bookings, one row per document.

    Codes are compared exactly.  The semi join runs before the
    deduplication so only the selected bookings' events are shuffled.
    """
    events = tables.booking_impression.select(*EXTRACT_COLUMNS)
    selected = events.join(looked_up(facts.select("booking_id")), "booking_id", "left_semi")
    return one_row_per_document(selected).select(*EXTRACT_COLUMNS)


def offer_rows(tables: Tables, codes: DataFrame) -> DataFrame:
    """Offers of the given booking codes times their incentive rows.

    Offers without incentives keep one row with NULL incentive columns, and
    nothing is deduplicated.
    """
    booking = tables.app_booking.select(F.col("id").alias("booking_id_org"), F.col("booking_id").alias("code"))
    booking = booking.join(looked_up(codes.select(F.col("booking_id").alias("code"))), "code", "left_semi")
    offers = tables.dispatch_broadcastbooking.select(
        F.col("id").alias("offer_id"), F.col("booking_id").alias("booking_id_org"),
        F.col("driver_id").alias("offer_driver_id"), F.col("created_at").alias("broadcasted_at"),
    ).join(looked_up(booking), "booking_id_org")
    incentives = tables.dispatch_incentivebookingbroadcast.select(
        F.col("broadcast_booking_id").alias("offer_id"),
        F.col("distance").alias("broadcast_distance"), "incentive_amount",
    )
    return offers.join(looked_up(incentives), "offer_id", "left")


def _match(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Join events to offers on booking code and driver, NULL driver matching NULL."""
    cond = (events["booking_id"] == offers["code"]) & events["driver_id"].eqNullSafe(offers["offer_driver_id"])
    return events.join(looked_up(offers), cond, "left")


def _phase(added_at: Column, event_time: Column, pf: Column) -> Column:
    return F.when((added_at > event_time) & (pf == 0), BEFORE).otherwise(AFTER)


def _eligibility(pf_elg: Column) -> Column:
    return F.when(pf_elg == 1, WITH_ELG).otherwise(WITHOUT_ELG)


def _keyed_events(events: DataFrame, bookings: DataFrame, *more: str) -> DataFrame:
    """Events of the bookings, repeated deliveries included, with the bookings' columns.

    One inner join with the bookings (one row each) both restricts the events
    and adds the columns.
    """
    return events.select(*EXTRACT_COLUMNS, *more).join(looked_up(bookings), "booking_id")


def _with_metadata(tables: Tables) -> DataFrame:
    return tables.booking_impression.where(has_value(F.col("meta_data")))


def broadcast_bookings(tables: Tables, facts: DataFrame) -> DataFrame:
    """``is_broadcast`` of every selected booking that has an event with metadata.

    Only who produced events for which booking is read, and repeated deliveries
    change nothing, so this pass over the events is a narrow one.
    """
    events = _with_metadata(tables).select("booking_id", "driver_id")
    drivers = events.join(looked_up(facts.select("booking_id")), "booking_id", "left_semi")
    offered = _offers_per_driver(offer_rows(tables, facts))
    return _match(drivers, offered).groupBy("booking_id").agg(F.max(F.col("offers").isNotNull()).alias("is_broadcast"))


def _label_columns(df: DataFrame, params: FareParams) -> DataFrame:
    """Add pf, pf_elg, shifted time, phase, eligibility and whether the metadata is an object to every row."""
    meta = F.col("meta")
    shifted = shift_minutes(F.col("event_time"), params.clock_offset_minutes)
    return with_meta(df).withColumns({
        "event_time": shifted,
        "is_object": is_object(meta),
        "pf": key_number(meta, "pf", 0.0),
        "pf_elg": key_number(meta, "pf_elg", -1.0),
    }).drop("meta").withColumns({
        "category": _phase(F.col("pickup_fare_additions"), F.col("event_time"), F.col("pf")),
        "pf_elg_category": _eligibility(F.col("pf_elg")),
    })


def _labels(df: DataFrame, params: FareParams) -> DataFrame:
    """Keep JSON-object metadata; add pf, pf_elg, shifted time, phase and eligibility."""
    return _label_columns(df.where(is_json_object(F.col("meta_data"))), params)


def labelled(tables: Tables, params: FareParams, facts: DataFrame | None = None) -> DataFrame:
    """Event rows joined with their offers and labelled; see the module docstring.

    Each event appears once per matching offer-and-incentive row, or once
    with NULL offer columns when no offer matches.
    """
    facts = fare_keys(tables, params) if facts is None else facts
    # Every booking that has an event with metadata has a flag.
    bookings = facts.select("booking_id", "pickup_fare_additions").join(looked_up(broadcast_bookings(tables, facts)), "booking_id")
    events = one_row_per_document(_keyed_events(_with_metadata(tables), bookings))
    return _match(_labels(events, params), offer_rows(tables, facts)).select(
        "booking_id", "driver_id", "event_name", "event_time", "meta_data", "pickup_fare_additions",
        "booking_id_org", "broadcasted_at", "broadcast_distance", "incentive_amount",
        "pf", "pf_elg", "category", "pf_elg_category", "is_broadcast",
    )


def _offers_per_driver(offers: DataFrame) -> DataFrame:
    return offers.groupBy("code", "offer_driver_id").agg(F.count(F.lit(1)).alias("offers"))


ENGAGEMENT_KEYS = ("booking_id", "category", "pf_elg_category", "driver_id")


def engagement_counts(tables: Tables, params: FareParams, facts: DataFrame, *more: str) -> DataFrame:
    """Event counts per (booking, phase, eligibility group, driver) and per the
    event columns in ``more``.

    They add up: counts over parts of the events can be summed, and ``matched``
    (a driver who was offered the booking) maximised.  Rows whose metadata is not
    a JSON object are kept with a NULL phase because they still decide whether a
    booking is broadcast.
    """
    rows = _label_columns(_keyed_events(_with_metadata(tables), facts.select("booking_id", "pickup_fare_additions"), *more), params)
    # Repeated deliveries are identical, so they also are once the metadata is read.
    # Flags instead of texts keep the rows small that are sorted to find them.
    names = sorted({*params.event_names, IMPRESSION, DETAILS_OPEN})
    after = F.col("category") == AFTER
    events = one_row_per_document(rows.select(
        "_id", *more, "booking_id", "driver_id",
        F.array_position(F.lit(names), F.col("event_name")).alias("name"),
        F.when(F.col("is_object"), after).alias("after"),
        F.when(F.col("is_object") & after, F.col("pf_elg_category") == WITH_ELG).alias("with_elg")))
    seen = {n: F.count_if(F.col("name") == i) for i, n in enumerate(names, 1)}
    keys = [*more, *ENGAGEMENT_KEYS]
    counts = events.groupBy(*more, "booking_id", "after", "with_elg", "driver_id").agg(
        *[seen[n].alias(f"n__{n}") for n in params.event_names],
        seen[IMPRESSION].alias("impressions"),
        seen[DETAILS_OPEN].alias("opens"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumns({
        "category": F.when(F.col("after"), AFTER).when(~F.col("after"), BEFORE),
        "pf_elg_category": F.when(F.col("with_elg"), WITH_ELG).when(~F.col("with_elg"), WITHOUT_ELG),
    })
    # All events of a driver for a booking meet the same offers.
    weight = F.coalesce(F.col("offers"), F.lit(1))
    return _match(counts, _offers_per_driver(offer_rows(tables, facts))).select(
        *keys, *[(F.col(f"n__{n}") * weight).alias(f"n__{n}") for n in params.event_names],
        "impressions", "opens", "rows", F.col("offers").isNotNull().alias("matched"))


def is_broadcast(matched: str, *more: str) -> Column:
    """Whether a row's booking is broadcast, for every combination of the columns in ``more``.

    All rows of a booking meet in one task, so drivers are reduced to a few groups per
    booking first, each with its largest ``matched``.
    """
    return F.max(matched).over(Window.partitionBy("booking_id", *more))


def classified_engagement(counts: DataFrame) -> DataFrame:
    """Engagement counts with both driver classes."""
    return counts.withColumns({
        "exact_class": F.when(F.col("driver_id").isNotNull(),
                              classify_exact(F.col("impressions"), F.col("opens"), F.col("rows"))),
        "contains_class": F.when(F.col("driver_id").isNotNull(),
                                 classify_contains(F.col("impressions"), F.col("opens"))),
    })


def driver_engagement(tables: Tables, params: FareParams, facts: DataFrame) -> DataFrame:
    """One row per (booking, phase, eligibility group, driver).

    The eligibility group is NULL for 'before' rows, whose reports do not
    split by it.  A NULL driver forms its own group so its events still
    count.  Per-name counts are weighted (offer fan-out); the class inputs
    count each event once.

    The events are read and shuffled once: rows are first reduced per
    (booking, phase, group, driver).  A booking is broadcast if any of its rows is
    ``matched``, those without a phase included (see ``is_broadcast``).
    """
    return classified_engagement(engagement_counts(tables, params, facts))


def booking_event_extract(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Raw driver events of every booking selected by the booking facts, one
    row per document, before any metadata filter or clock shift."""
    params = params or FareParams()
    tables = Tables(spark, base_dir)
    return event_extract(tables, fare_keys(tables, params))


def labelled_events(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Selected bookings' events joined with broadcast offers and labelled
    with cohort, before/after phase and fare eligibility."""
    return labelled(Tables(spark, base_dir), params or FareParams())


def stage_counts(tables: Tables, params: FareParams) -> DataFrame:
    """Distinct bookings surviving each of the eight stages of a run.

    1 bookings with an extracted event; 2 those with an event that has metadata,
    which are looked up for offers; 3 broadcast bookings; 4 non-broadcast
    bookings with JSON-object metadata; 5 and 6 those of stage 4 with a
    'before' / 'after' event; 7 broadcast bookings again; 8 broadcast bookings
    with JSON-object metadata and status 5.
    """
    facts = fare_keys(tables, params)
    events = with_meta(_keyed_events(tables.booking_impression, facts.select("booking_id", "pickup_fare_additions")))
    is_obj = is_object(F.col("meta"))
    phase = _phase(F.col("pickup_fare_additions"),
                   shift_minutes(F.col("event_time"), params.clock_offset_minutes),
                   key_number(F.col("meta"), "pf", 0.0))
    # Every flag is a maximum, which repeated deliveries do not change, so events need
    # no grouping before they meet the offers.
    flags = {"known": has_value(F.col("meta_data")), "has_object": is_obj,
             "has_before": is_obj & (phase == BEFORE), "has_after": is_obj & (phase == AFTER)}
    flagged = events.select("booking_id", "driver_id", *[flag.alias(name) for name, flag in flags.items()])
    per_booking = _match(flagged, _offers_per_driver(offer_rows(tables, facts))).groupBy("booking_id").agg(
        *[F.max(name).alias(name) for name in flags],
        F.max(F.col("known") & F.col("offers").isNotNull()).alias("broadcast"),
    ).join(looked_up(facts.select("booking_id", "status")), "booking_id")
    b, obj = F.col("broadcast"), F.col("has_object")
    totals = per_booking.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if("known").alias("s2"),
        F.count_if(b).alias("s3"),
        F.count_if(~b & obj).alias("s4"),
        F.count_if(~b & F.col("has_before")).alias("s5"),
        F.count_if(~b & F.col("has_after")).alias("s6"),
        F.count_if(b & obj & (F.col("status") == 5)).alias("s8"),
    )
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(src).cast("bigint").alias("bookings"))
        for stage, src in ((1, "s1"), (2, "s2"), (3, "s3"), (4, "s4"), (5, "s5"), (6, "s6"), (7, "s3"), (8, "s8"))
    ])))


def stage_booking_counts(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Distinct bookings surviving each stage of the run, to audit the funnel."""
    return stage_counts(Tables(spark, base_dir), params or FareParams())
