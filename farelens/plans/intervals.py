"""How sure a difference between cohorts is: intervals from resampled bookings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.cohorts import before_after_engagement_delta

MEASURES = ("drivers_before", "drivers_after", "opens_before", "opens_after", "driver_delta")

#: Chance that a booking is drawn at most 0, 1, 2, ... times into a sample.
_AT_MOST = tuple(accumulate(exp(-1) / factorial(k) for k in range(12)))


def difference_intervals(rows: DataFrame, treated: str, measures: Sequence[str], id_col: str, by: Sequence[str] = (),
                         samples: int = 400, level: float = 0.95) -> DataFrame:
    """Per measure (and group in ``by``): both cohorts' means, their difference and
    an interval that covers the true difference with probability ``level``.

    Every sample draws each row a Poisson number of times, decided by a hash of the
    sample and the row's id.  No row has to know of the others, so one pass makes
    all samples, sums combine before the shuffle, and a rerun gives the same figures.
    NULL values are left out; a cohort without values gives NULLs.
    """
    unit = F.xxhash64("sample", id_col) / 2.0**64 + 0.5
    drawn = sum(((unit >= c).cast("int") for c in _AT_MOST), F.lit(0))
    # Sample 0 is the data themselves.
    weighted = rows.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples)))).withColumn(
        "weight", F.when(F.col("sample") == 0, 1).otherwise(drawn))

    def mean(measure: str, side: bool) -> Column:
        here = (F.col(treated) == F.lit(side)) & F.col(measure).isNotNull()
        return F.try_divide(F.sum(F.when(here, F.col("weight") * F.col(measure).cast("double"))), F.sum(F.when(here, F.col("weight"))))

    means = weighted.groupBy(*by, "sample").agg(*[
        F.struct(F.lit(m).alias("measure"), mean(m, True).alias("a"), mean(m, False).alias("b")).alias(f"m{i}")
        for i, m in enumerate(measures)])
    each = means.select(*by, "sample", F.inline(F.array(*[f"m{i}" for i in range(len(measures))])))
    data, gap = F.col("sample") == 0, F.col("a") - F.col("b")
    tail = (1 - level) / 2
    return each.groupBy(*by, "measure").agg(
        F.max(F.when(data, F.col("a"))).alias("treated_mean"), F.max(F.when(data, F.col("b"))).alias("other_mean"),
        F.max(F.when(data, gap)).alias("difference"),
        F.percentile(F.when(~data, gap), F.lit(tail)).alias("low"), F.percentile(F.when(~data, gap), F.lit(1 - tail)).alias("high"))


def cohort_difference_intervals(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Broadcast against other bookings: mean drivers and openers per booking before
    and after the fare, the difference, and its 95 per cent interval."""
    bookings = before_after_engagement_delta(spark, base_dir, params)
    return difference_intervals(bookings, "is_broadcast", MEASURES, "booking_id").withColumnsRenamed(
        {"treated_mean": "broadcast_mean"})
