"""Event sequences that lead a driver to try to accept a booking."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.operators.dedup import one_row_per_document
from farelens.sources.tables import Tables

ACCEPT_CLICK = "booking_accept_click"
LEAST_SHARE = 0.02
_ANY_LENGTH = 2**31 - 1


def accept_paths(events: DataFrame) -> DataFrame:
    """One ``path`` per booking and driver with an accept click: the names of their
    earlier events in order, a name that directly repeats once.  Paths may be empty."""
    keys = ["booking_id", "driver_id"]
    events = one_row_per_document(events.select("_id", *keys, "event_time", "event_name").dropna(subset=["driver_id", "event_time", "event_name"]))
    clicks = events.filter(F.col("event_name") == ACCEPT_CLICK).groupBy(*keys).agg(F.min("event_time").alias("clicked_at"))
    earlier = events.join(clicks, keys).filter("event_time < clicked_at")
    before = F.lag("event_name").over(Window.partitionBy(*keys).orderBy("event_time", "_id"))
    steps = earlier.withColumn("before", before).filter("before is null or before <> event_name")
    paths = steps.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("event_time", "_id", "event_name"))).alias("steps"))
    return clicks.join(paths, keys, "left").select(F.coalesce("steps.event_name", F.array().cast("array<string>")).alias("path"))


def frequent_patterns(paths: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``pattern``, ``paths`` and ``share`` of every sequence of names that at least
    ``least_share`` of all paths contain in that order, with or without others between."""
    total = paths.count()
    spans = PrefixSpan(minSupport=least_share, maxPatternLength=_ANY_LENGTH)
    found = spans.findFrequentSequentialPatterns(paths.select(F.transform("path", lambda name: F.array(name)).alias("sequence")))
    return found.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("paths"), (F.col("freq") / F.lit(float(max(total, 1)))).alias("share"))


def accept_event_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event sequences found in at least two per cent of the paths to an accept click."""
    return frequent_patterns(accept_paths(Tables(spark, base_dir).booking_impression))
