"""Does broadcasting a booking make a difference?  Broadcast bookings are paired with
comparable ones that were not, and each pair's outcomes are compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import epoch_micros, minutes_between
from farelens.params import FareParams
from farelens.plans.bookings import fare_facts
from farelens.plans.events import AFTER, driver_engagement
from farelens.session import cut_lineage, scratch_path
from farelens.sources.tables import Tables

DAY = 86_400_000_000
WITHIN = DAY  # microseconds between the pickups of a pair, at most
FEATURES = ("pickup_fare_added", "is_picknow", "pickup_hour", "lead_hours")
CONFIDENCE = 1.96  # standard errors on both sides of a 95 per cent interval


def _nearest(groups: DataFrame) -> DataFrame:
    """Each group's nearest group of the other side: ``best`` (its time and first id)
    and whether it is the only one that near.

    Every group also stands in the days next to its own, so a task sorts three
    days of one stratum and no whole stratum.
    """
    day = F.floor(F.col("at") / DAY)
    near = groups.withColumn("own", day).withColumn("day", F.explode(F.array(day - 1, day, day + 1)))
    order = Window.partitionBy("stratum", "day").orderBy("at")

    def opposite(treated: bool) -> Column:
        there = F.when(F.col("treated") != F.lit(treated), F.struct("at", "first"))
        before = F.last(there, ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, 0))
        after = F.first(there, ignorenulls=True).over(order.rangeBetween(0, Window.unboundedFollowing))
        return F.array_compact(F.array(before, after))

    found = near.withColumn("near", F.when(F.col("treated"), opposite(True)).otherwise(opposite(False))).filter("own = day")
    gaps = F.array_distinct(F.transform("near", lambda g: F.struct(F.abs(g["at"] - F.col("at")).alias("gap"), g["first"].alias("first"), g["at"].alias("at"))))
    found = found.withColumn("near", F.array_sort(gaps))
    best, second = F.get("near", F.lit(0)), F.get("near", F.lit(1))
    only = F.coalesce(second["gap"] > best["gap"], F.lit(True))
    return found.filter(best["gap"] <= WITHIN).select("stratum", "treated", "at", best["at"].alias("best_at"), only.alias("only"))


def closest_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of treated and other rows of a stratum, closest ``at`` first, ties by the
    smaller treated id, then the smaller other id; no row is in two pairs.

    ``rows`` has ``id``, ``stratum``, ``treated`` and ``at`` (microseconds).  Two rows
    that are each other's closest would be paired before any other pair that holds
    one of them, so each round takes all of those at once and leaves the rest to
    the next.  Rows at one time are paired in the order of their ids together.
    """
    left, pairs = cut_lineage(rows.select("id", "stratum", "treated", "at")), None
    while True:
        place = ["stratum", "treated", "at"]
        ranked = left.withColumn("nth", F.row_number().over(Window.partitionBy(*place).orderBy("id")))
        nearest = _nearest(left.groupBy(*place).agg(F.min("id").alias("first")))
        a, b = nearest.filter("treated").alias("a"), nearest.filter("not treated").alias("b")
        mutual = a.join(b, (F.col("a.stratum") == F.col("b.stratum")) & (F.col("a.best_at") == F.col("b.at")) & (F.col("b.best_at") == F.col("a.at")))
        mutual = mutual.select("a.stratum", F.col("a.at").alias("a_at"), F.col("b.at").alias("b_at"),
                               (F.col("a.only") & F.col("b.only") | (F.col("a.at") == F.col("b.at"))).alias("whole"))
        one = ranked.filter("treated").select("stratum", F.col("at").alias("a_at"), "nth", F.col("id").alias("treated_id"))
        two = ranked.filter("not treated").select("stratum", F.col("at").alias("b_at"), "nth", F.col("id").alias("other_id"))
        met = cut_lineage(one.join(mutual, ["stratum", "a_at"]).filter("whole or nth = 1").join(two, ["stratum", "b_at", "nth"]).select(
            "treated_id", "other_id", F.abs(F.col("a_at") - F.col("b_at")).alias("gap")))
        pairs = met if pairs is None else pairs.union(met)
        if met.isEmpty():
            return pairs
        taken = met.select(F.explode(F.array("treated_id", "other_id")).alias("id"))
        left = cut_lineage(left.join(taken, "id", "left_anti"))


def balance(rows: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Per feature the means of both cohorts and their difference in standard deviations."""
    def mean(name: str, treated: bool) -> Column:
        return F.avg(F.when(F.col("is_broadcast") == F.lit(treated), F.col(name).cast("double")))

    found = rows.agg(*[F.struct(F.lit(f).alias("feature"), mean(f, True).alias("broadcast_mean"), mean(f, False).alias("other_mean"),
                                F.stddev(F.col(f).cast("double")).alias("deviation")).alias(f) for f in features])
    return found.select(F.inline(F.array(*features))).withColumn(
        "standardised_difference", F.try_divide(F.col("broadcast_mean") - F.col("other_mean"), "deviation")).drop("deviation")


def mean_differences(pairs: DataFrame) -> DataFrame:
    """Mean difference between broadcast and other booking, with a 95 per cent interval."""
    differences = {"drivers": F.col("broadcast_drivers") - F.col("other_drivers"),
                   "assigned": F.col("broadcast_assigned").cast("int") - F.col("other_assigned").cast("int")}
    found = pairs.agg(*[F.struct(F.lit(name).alias("measure"), F.count("*").alias("pairs"), F.avg(d).alias("mean_difference"),
                                 F.try_divide(F.stddev(d), F.sqrt(F.count("*"))).alias("error")).alias(name) for name, d in differences.items()])
    reach = F.col("error") * CONFIDENCE
    return found.select(F.inline(F.array(*differences))).select(
        "measure", "pairs", "mean_difference", (F.col("mean_difference") - reach).alias("low"), (F.col("mean_difference") + reach).alias("high"))


def matched_broadcast_comparison(spark: SparkSession, base_dir: str, output_dir: str | None = None, params: FareParams | None = None) -> DataFrame:
    """One row per pair: a broadcast booking and one that was not, of the same city,
    kind and fare, with pickups at most a day apart, and both bookings' outcomes.

    ``balance`` (how alike the cohorts are, before and after pairing) and
    ``differences`` (mean differences with intervals) are written to ``output_dir``.
    """
    params, tables = params or FareParams(), Tables(spark, base_dir)
    output_dir = (output_dir or scratch_path(spark, "matched-bookings")).rstrip("/")
    facts = fare_facts(tables, params)
    after = F.when(F.col("category") == AFTER, F.col("driver_id"))
    cohorts = driver_engagement(tables, params, facts).groupBy("booking_id").agg(
        F.max("matched").alias("is_broadcast"), F.count_distinct(after).alias("drivers"), F.max("category").alias("phase"),
    ).where(F.col("phase").isNotNull()).drop("phase")
    rows = cut_lineage(facts.join(cohorts, "booking_id").select(
        F.col("booking_id").alias("id"), "is_broadcast", "drivers", F.col("assigned_driver_id").isNotNull().alias("assigned"),
        "pickup_fare_added", "is_picknow", F.hour("pickup_datetime").alias("pickup_hour"),
        (minutes_between(F.col("created_at"), F.col("pickup_datetime")) / 60).alias("lead_hours"), epoch_micros(F.col("pickup_datetime")).alias("at"),
        F.concat_ws(" ", "city_id", "is_picknow", F.coalesce(F.col("pickup_fare_added").cast("string"), F.lit("none"))).alias("stratum")))
    pairs = closest_pairs(rows.withColumnRenamed("is_broadcast", "treated"))

    def side(name: str, key: str) -> DataFrame:
        return rows.select(F.col("id").alias(key), F.col("drivers").alias(f"{name}_drivers"), F.col("assigned").alias(f"{name}_assigned"))

    out = cut_lineage(pairs.join(side("broadcast", "treated_id"), "treated_id").join(side("other", "other_id"), "other_id").select(
        F.col("treated_id").alias("broadcast_booking_id"), F.col("other_id").alias("other_booking_id"), (F.col("gap") / 3.6e9).alias("hours_apart"),
        "broadcast_drivers", "other_drivers", "broadcast_assigned", "other_assigned"))
    paired = rows.join(out.select(F.explode(F.array("broadcast_booking_id", "other_booking_id")).alias("id")), "id", "left_semi")
    both = balance(rows).withColumn("stage", F.lit("before")).union(balance(paired).withColumn("stage", F.lit("after")))
    both.write.mode("overwrite").parquet(f"{output_dir}/balance")
    mean_differences(out).write.mode("overwrite").parquet(f"{output_dir}/differences")
    return out
