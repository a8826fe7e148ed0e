"""Audits and clean-up of the raw driver event table.

Each job reads ``booking_impression`` once.  Jobs that count documents first
keep one row per ``_id`` (repeated deliveries are identical rows); the
deduplication shuffles by document id, which spreads a hot booking's events
over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.clock import minutes_between, shift_minutes
from farelens.functions.metadata import is_json_object, is_object, key_kind, key_number, key_string, meta_shape, with_meta
from farelens.operators.dedup import one_row_per_document
from farelens.session import scratch_path, written
from farelens.sources.schemas import EVENT_COLUMNS, SCHEMAS
from farelens.sources.sinks import folder_names, write_parquet
from farelens.sources.tables import Tables

_MAX_UNSIGNED_63 = (1 << 63) - 1


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event table with one row per document."""
    return one_row_per_document(Tables(spark, base_dir).booking_impression)


def event_name_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event name sent (exact text, NULL a group) with volume, drivers
    and first and last sighting, to fix the report's event columns."""
    return documents(spark, base_dir).groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("driver_id").alias("drivers"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def duplicate_event_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents delivered more than once: how often, their booking and receive time."""
    events = Tables(spark, base_dir).booking_impression
    return (
        events.groupBy("_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("booking_id").alias("booking_id"),
             F.min("received_at").alias("received_at"))
        .where(F.col("deliveries") > 1)
    )


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC receive day: events, events without a time, events received
    more than an hour late, events from clocks running ahead, and the largest
    delay in minutes."""
    ev = documents(spark, base_dir)
    lateness = minutes_between(F.col("event_time"), F.col("received_at"))
    one_hour_late = F.col("received_at") > shift_minutes(F.col("event_time"), 60)
    return ev.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_time").isNull()).alias("no_event_time"),
        F.count_if(one_hour_late).alias("late_1h"),
        F.count_if(F.col("event_time") > F.col("received_at")).alias("clock_ahead"),
        F.max(lateness).alias("max_lateness_minutes"),
    )


def hourly_event_heatmap(spark: SparkSession, base_dir: str, offset_minutes: int = 330) -> DataFrame:
    """Events and drivers by local weekday (1 = Monday) and hour, per event name."""
    local = shift_minutes(F.col("event_time"), offset_minutes)
    ev = documents(spark, base_dir).where(F.col("event_time").isNotNull())
    return ev.groupBy(
        (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"), "event_name"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("driver_id").alias("drivers"))


def meta_data_shape_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often metadata is missing, malformed, not an object, or lacks the
    fare keys: rows per (shape, pf kind, pf_elg kind)."""
    meta = F.col("meta")
    return with_meta(documents(spark, base_dir)).groupBy(
        meta_shape(F.col("meta_data"), meta).alias("meta_shape"),
        key_kind(meta, "pf").alias("pf_kind"),
        key_kind(meta, "pf_elg").alias("pf_elg_kind"),
    ).agg(F.count(F.lit(1)).alias("events"))


def events_per_app_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per app version and event name, with how many lack the fare key."""
    meta = F.col("meta")
    missing = ~is_object(meta) | F.try_variant_get(meta, "$.pf", "variant").isNull()
    return with_meta(documents(spark, base_dir)).groupBy(
        F.when(is_object(meta), key_string(meta, "app_ver")).alias("app_ver"), "event_name"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_if(missing).alias("fare_key_missing"))


def eligibility_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """(booking, driver) pairs whose fare-eligibility flag flips between events."""
    meta = F.col("meta")
    eligible = F.coalesce(key_number(meta, "pf_elg", None) == 1, F.lit(False))
    ev = with_meta(documents(spark, base_dir).where(F.col("driver_id").isNotNull())).where(is_object(meta))
    return (
        ev.groupBy("booking_id", "driver_id")
        .agg(F.count_if(eligible).alias("eligible_events"), F.count_if(~eligible).alias("ineligible_events"))
        .where((F.col("eligible_events") > 0) & (F.col("ineligible_events") > 0))
    )


def clean_events(events: DataFrame) -> DataFrame:
    """One row per document with its metadata shape, numeric fare fields and event date."""
    meta = F.col("meta")
    return with_meta(one_row_per_document(events)).select(
        *EVENT_COLUMNS,
        meta_shape(F.col("meta_data"), meta).alias("meta_shape"),
        F.when(is_object(meta), key_number(meta, "pf", None)).alias("pf"),
        F.when(is_object(meta), key_number(meta, "pf_elg", None)).alias("pf_elg"),
        F.to_date("event_time").alias("event_date"),
    )


def ingest_events(events: DataFrame, table_dir: str) -> None:
    """Add the clean events that the table does not hold yet, partitioned by UTC
    receive date.

    Copies of a document share their receive time, so a document is only looked
    up in its own date's partition.  Loading the same files again adds nothing.
    """
    out = clean_events(events).withColumn("received_date", F.to_date("received_at"))
    if folder_names(events.sparkSession, table_dir):
        # One value a day; only these partitions are read.
        days = [r[0] for r in events.select(F.to_date("received_at")).distinct().collect()]
        held = _event_table(events.sparkSession, table_dir).filter(F.col("received_date").isin(days)).select("received_date", "_id")
        out = out.join(held, ["received_date", "_id"], "left_anti")
    out.write.mode("append").partitionBy("received_date").parquet(table_dir)


def _event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table, read with its schema because an empty one has no files."""
    fields = [*SCHEMAS["booking_impression"].fields, T.StructField("meta_shape", T.StringType()), T.StructField("pf", T.DoubleType()),
              T.StructField("pf_elg", T.DoubleType()), T.StructField("event_date", T.DateType()), T.StructField("received_date", T.DateType())]
    return spark.read.schema(T.StructType(fields)).parquet(table_dir)


def ingest_booking_impression(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load raw event files into the clean event table and return the table."""
    table_dir = table_dir or scratch_path(spark, "event-table")
    ingest_events(Tables(spark, base_dir).booking_impression, table_dir)
    return _event_table(spark, table_dir).drop("received_date")


def with_occurrence(events: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Number the rows of each document 1, 2, ... in receive order.

    Copies received at the same instant are interchangeable, so their order
    among themselves is free.  Documents of at most ``rows_per_bucket`` rows are
    numbered in one shuffle.  The others, of which there is at most one per
    ``rows_per_bucket`` input rows, are numbered in parts.
    """
    crowded = F.broadcast(events.groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_bucket).select("_id"))
    order = Window.partitionBy("_id").orderBy(F.col("received_at").asc_nulls_first())
    usual = events.where(F.col("_id").isNotNull()).join(crowded, "_id", "left_anti").select(
        *events.columns, F.row_number().over(order).alias("occurrence"))
    return usual.unionByName(_occurrence_in_parts(events, crowded, rows_per_bucket))


def _occurrence_in_parts(events: DataFrame, crowded: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Number the rows of the ``crowded`` documents.

    A large group of copies received at one instant is split into buckets of about
    ``rows_per_bucket`` rows and numbered inside each bucket; a per-document
    running count over one summary row per (receive time, bucket) then offsets
    each bucket.  No task numbers more than one bucket, however often a document
    was delivered.

    A row's bucket is a hash of its position in the input, taken before any
    shuffle, so a recomputed task puts every row in the same bucket again.
    """
    same_time = ["_id", "received_at"]
    placed = events.withColumn("__row", F.monotonically_increasing_id()).join(crowded, "_id", "left_semi")
    ties = events.join(crowded, "_id", "left_semi").groupBy(*same_time).agg(F.count(F.lit(1)).alias("tie_rows"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("tie_rows") / F.lit(rows_per_bucket))).cast("bigint")
    cond = (placed["_id"] == ties["_id"]) & placed["received_at"].eqNullSafe(ties["received_at"])
    salted = placed.join(ties, cond).select(
        *[placed[c] for c in events.columns], F.pmod(F.xxhash64(placed["__row"]), buckets).cast("int").alias("bucket"))
    in_bucket = F.row_number().over(Window.partitionBy(*same_time, "bucket").orderBy("_id"))
    numbered = salted.withColumn("local", in_bucket)
    sizes = salted.groupBy(*same_time, "bucket").agg(F.count(F.lit(1)).alias("bucket_rows"))
    earlier = Window.partitionBy("_id").orderBy(F.col("received_at").asc_nulls_first(), "bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_id").alias("o_id"), F.col("received_at").alias("o_received_at"), F.col("bucket").alias("o_bucket"),
        F.coalesce(F.sum("bucket_rows").over(earlier), F.lit(0)).alias("offset"))
    cond = ((numbered["_id"] == offsets["o_id"]) & numbered["received_at"].eqNullSafe(offsets["o_received_at"])
            & (numbered["bucket"] == offsets["o_bucket"]))
    return numbered.join(offsets, cond).select(
        *events.columns, (F.col("offset") + F.col("local")).cast("int").alias("occurrence"))


def quarantine_reasons(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every input row with its occurrence number and the first reason it
    cannot be used, or NULL when it can."""
    codes = bookings.select("booking_id").distinct().withColumn("known", F.lit(True))
    rows = with_occurrence(events).join(codes, "booking_id", "left")
    reason = (
        F.when(F.col("occurrence") > 1, "duplicate")
        .when(F.col("known").isNull(), "unknown_booking")
        .when(F.col("driver_id").isNull(), "no_driver")
        .when(F.col("event_name").isNull(), "no_event_name")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(~is_json_object(F.col("meta_data")), "bad_meta_data")
    )
    return rows.withColumn("reason", reason).select(*EVENT_COLUMNS, "occurrence", "reason")


def quarantine_bad_events(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Split events into usable rows and quarantined rows with a reason.

    Usable rows go to ``<table_dir>/events``, the rest with their reason to
    ``<table_dir>/quarantine``; the returned table lists every input row.
    """
    tables = Tables(spark, base_dir)
    table_dir = (table_dir or scratch_path(spark, "quarantine")).rstrip("/")
    # Stored once, since both tables are written from it.
    classified = written(quarantine_reasons(tables.booking_impression, tables.app_booking), "classified-events")
    write_parquet(classified.where(F.col("reason").isNull()).drop("reason"), f"{table_dir}/events")
    write_parquet(classified.where(F.col("reason").isNotNull()), f"{table_dir}/quarantine")
    clean = spark.read.parquet(f"{table_dir}/events").select(
        "_id", "occurrence", F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{table_dir}/quarantine").select("_id", "occurrence", "reason")
    return clean.unionByName(bad).withColumn("quarantined", F.col("reason").isNotNull())


def unmatched_event_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event booking codes matching no booking exactly, with the booking code
    that trimming and upper-casing would repair them to."""
    tables = Tables(spark, base_dir)
    codes = tables.app_booking.select("booking_id")
    unmatched = documents(spark, base_dir).join(codes, "booking_id", "left_anti")
    per_code = unmatched.groupBy("booking_id").agg(F.count(F.lit(1)).alias("events"))
    repaired = F.upper(F.regexp_replace(F.col("booking_id"), r"(?U)^\s+|\s+$", ""))
    candidates = codes.select(F.col("booking_id").alias("repaired_code"))
    return per_code.join(candidates, repaired == F.col("repaired_code"), "left").select(
        "booking_id", "events", "repaired_code")


def sampled_event_extract(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A reproducible sample of documents: each ``_id`` is kept with
    probability ``fraction``, decided by a seeded hash of the id.

    The decision depends only on the id and the seed, so copies of a document
    are kept or dropped together, reruns give the same rows whatever the
    partitioning, and only the sample is shuffled for deduplication.
    """
    events = Tables(spark, base_dir).booking_impression
    unit = (F.xxhash64(F.lit(seed), F.col("_id")).bitwiseAND(F.lit(_MAX_UNSIGNED_63))) / float(_MAX_UNSIGNED_63 + 1)
    return one_row_per_document(events.where(unit < fraction)).select(*EVENT_COLUMNS)


def top_bookings_by_drivers(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` bookings seen by the most distinct drivers, ranked by
    drivers, then events, then booking code."""
    per_booking = documents(spark, base_dir).groupBy("booking_id").agg(
        F.count_distinct("driver_id").alias("drivers"), F.count(F.lit(1)).alias("events"))
    order = [F.col("drivers").desc(), F.col("events").desc(), F.col("booking_id").asc()]
    top = per_booking.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "booking_id", "drivers", "events")


def booking_event_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booking, when drivers first saw, opened and tried to accept it (UTC)
    and the minutes from first sight to first open."""
    ev = documents(spark, base_dir).where(F.col("event_time").isNotNull())
    name, t = F.col("event_name"), F.col("event_time")
    out = ev.groupBy("booking_id").agg(
        F.min(F.when(name == "booking_impression", t)).alias("first_impression_at"),
        F.min(F.when(name == "booking_details_open", t)).alias("first_open_at"),
        F.min(F.when(name == "booking_accept_click", t)).alias("first_accept_click_at"),
    )
    return out.withColumn("minutes_impression_to_open",
                          minutes_between(F.col("first_impression_at"), F.col("first_open_at")))


