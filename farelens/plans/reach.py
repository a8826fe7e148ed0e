"""Active drivers over any range of days, from stored daily summaries.

A summary is a sketch of the drivers seen in a city on a day.  Sketches combine, so
a driver who was active on several days counts once, and the events are read only
when a day is summarised.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import local_date
from farelens.session import scratch_path
from farelens.sources.tables import Tables

#: A sketch has 2**13 registers: about 1.2 per cent standard error in 8 KB.
SKETCH_BITS = 13


def driver_summaries(tables: Tables, offset_minutes: int = 330) -> DataFrame:
    """``city_id``, ``local_date`` and ``drivers``, a sketch of those with an event.
    Repeated deliveries leave a sketch as it is, so they need not be removed."""
    events = tables.booking_impression.filter("driver_id is not null and event_time is not null")
    seen = events.select("booking_id", "driver_id", local_date(F.col("event_time"), offset_minutes).alias("local_date"))
    cities = tables.app_booking.select("booking_id", "city_id")
    return seen.join(cities, "booking_id").groupBy("city_id", "local_date").agg(
        F.hll_sketch_agg("driver_id", F.lit(SKETCH_BITS)).alias("drivers"))


def active_drivers(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Estimated distinct drivers per city from ``first`` to ``last``, both included."""
    days = summaries.filter(F.col("local_date").between(F.lit(first), F.lit(last)))
    return days.groupBy("city_id").agg(F.hll_sketch_estimate(F.hll_union_agg("drivers")).cast("double").alias("drivers"))


def active_driver_reach(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the daily summaries and return, per city and day with events, estimated
    drivers of the last 7 and the last 28 days."""
    table_dir = table_dir or scratch_path(spark, "driver-summaries")
    driver_summaries(Tables(spark, base_dir)).write.mode("overwrite").parquet(table_dir)
    day = F.unix_date("local_date")

    def over(days: int) -> Column:
        window = Window.partitionBy("city_id").orderBy(day).rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("drivers").over(window)).cast("double").alias(f"drivers_{days}d")

    return spark.read.parquet(table_dir).select("city_id", "local_date", over(7), over(28))
