"""The four engagement reports kept current as events arrive.

A refresh reads only the events received since the last one.  It adds their
per-driver counts to the stored ones and builds the report rows of the bookings
they belong to; rows of all other bookings stay as they are.  Several receive days
can be caught up in one refresh, which gives the same states as one a day.

Each refresh writes a folder of its own and then publishes the list of all such
folders, so one that fails leaves the state as it was and can simply be repeated:

* ``counts``: per-driver event counts by receive day;
* ``<report>``: the report rows of every booking that had events that day, which
  replace the booking's earlier rows;
* ``changes``: per day and report, how many rows were added, removed and changed.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.bookings import fare_facts, ntz
from farelens.plans.events import ENGAGEMENT_KEYS, classified_engagement, engagement_counts
from farelens.plans.reports import REPORTS, ReportSpec, booking_context, build_report
from farelens.session import cut_lineage, scratch_path
from farelens.sources.sinks import read_pointer, write_pointer
from farelens.sources.tables import Tables

DAY = "received_date"
CHANGE_COLUMNS = (DAY, "report", "rows_total", "rows_added", "rows_removed", "rows_changed")


def _refreshes(spark: SparkSession, state_dir: str) -> list[tuple[str, date]]:
    """Folder and last receive day of every refresh, oldest first: one row each."""
    found = read_pointer(spark, f"{state_dir}/refreshes")
    return sorted(((r.folder, r.last_day) for r in found.collect()), key=lambda r: r[1]) if found else []


def _stored(spark: SparkSession, state_dir: str, part: str) -> DataFrame | None:
    folders = [f"{state_dir}/{folder}/{part}" for folder, _ in _refreshes(spark, state_dir)]
    return spark.read.parquet(*folders) if folders else None


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in counts.columns if c not in (*keys, DAY, "matched")]
    return counts.groupBy(*keys).agg(*sums, F.max("matched").alias("matched"))


def _standing(counts: DataFrame, visits: DataFrame) -> DataFrame:
    """Each booking's counts as they stood after every day in ``visits``.

    A count stands on all later days of its booking, so there are many more rows
    after the join than before.  They are dealt out anew, by day as well, which
    lets the number of tasks follow the rows there really are.
    """
    states = counts.withColumnRenamed(DAY, "counted").join(visits, "booking_id").filter(F.col("counted") <= F.col(DAY)).drop("counted")
    return _summed(states.repartition("booking_id", DAY), DAY, *ENGAGEMENT_KEYS)


def _latest(counts: DataFrame) -> DataFrame:
    """The last day on which each booking had events."""
    return counts.groupBy("booking_id").agg(F.max(DAY).alias(DAY))


def report_state(spark: SparkSession, state_dir: str, spec: ReportSpec, day: date | None = None) -> DataFrame:
    """A report as it stood after ``day``, or after the last refresh."""
    upto = F.lit(True) if day is None else F.col(DAY) <= F.lit(day)
    last = _latest(_stored(spark, state_dir, "counts").filter(upto))
    return _stored(spark, state_dir, spec.name).join(last, ["booking_id", DAY], "left_semi").drop(DAY)


def _changes(new: DataFrame, old: DataFrame | None, visits: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per day, report rows added, removed and changed.

    A booking's rows hold from the day of their events to the booking's next day
    with events (``next_day``), where they are met by the rows that replace them.
    """
    def versions(rows: DataFrame, fresh: bool) -> DataFrame:
        values = F.md5(F.to_json(F.struct(*[c for c in rows.columns if c != DAY]), {"ignoreNullFields": "false"}))
        return rows.select(DAY, *spec.keys, values.alias("values"), F.lit(fresh).alias("fresh"))

    rows = versions(new, True) if old is None else versions(new, True).union(versions(old.select(new.columns), False))
    rows = rows.join(visits, ["booking_id", DAY])
    starts = rows.filter("fresh").select(DAY, *spec.keys, F.col("values").alias("now"), F.lit(None).cast("string").alias("before"))
    ends = rows.filter("next_day is not null").select(F.col("next_day").alias(DAY), *spec.keys, F.lit(None).cast("string"), "values")
    met = starts.union(ends).groupBy(DAY, *spec.keys).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return met.groupBy(DAY).agg(
        F.count_if(F.col("before").isNull()).alias("rows_added"), F.count_if(F.col("now").isNull()).alias("rows_removed"),
        F.count_if(F.col("now") != F.col("before")).alias("rows_changed")).withColumn("report", F.lit(spec.name))


def refresh_reports(tables: Tables, state_dir: str, params: FareParams, until: date | None = None) -> None:
    """Bring the reports under ``state_dir`` up to date with all events received
    until the end of ``until`` (UTC), or with all there are.

    Bookings and their details are taken as they are now; a booking without new
    events keeps the details it was last written with.
    """
    spark, state_dir = tables.spark, state_dir.rstrip("/")
    earlier = _refreshes(spark, state_dir)
    events = tables.booking_impression
    if earlier:
        events = events.filter(F.col("received_at") >= ntz(earlier[-1][1] + timedelta(days=1)))
    if until:
        events = events.filter(F.col("received_at") < ntz(until + timedelta(days=1)))
    events = events.withColumn(DAY, F.to_date("received_at"))
    days = [r[DAY] for r in events.select(DAY).distinct().collect()]  # one value a day
    if not days:
        return
    folder = f"{max(days):%Y%m%d}-{scratch_path(spark, 'x').rsplit('-', 1)[-1]}"
    out = f"{state_dir}/{folder}"

    facts = cut_lineage(fare_facts(tables, params))
    engagement_counts(Tables(spark, tables.base_dir, events), params, facts, DAY).write.parquet(f"{out}/counts")
    fresh = spark.read.parquet(f"{out}/counts")
    visits = fresh.select("booking_id", DAY).distinct()
    counts, held = fresh, _stored(spark, state_dir, "counts")
    if held is not None:
        held = held.join(visits, "booking_id", "left_semi")
        counts = fresh.unionByName(held)
    engagement = cut_lineage(classified_engagement(_standing(counts, visits)))
    last = None if held is None else cut_lineage(_latest(held))
    order = Window.partitionBy("booking_id").orderBy(DAY)
    visits = cut_lineage((visits if last is None else visits.union(last)).withColumn("next_day", F.lead(DAY).over(order)))

    changes, context = [], booking_context(facts)
    for spec in REPORTS:
        build_report(engagement, context, spec, params, DAY).write.parquet(f"{out}/{spec.name}")
        old = None if last is None else _stored(spark, state_dir, spec.name).join(last, ["booking_id", DAY], "left_semi")
        changes.append(_changes(spark.read.parquet(f"{out}/{spec.name}"), old, visits, spec))
    every = spark.createDataFrame([(day, spec.name) for day in days for spec in REPORTS], f"{DAY} date, report string")
    found = every.join(reduce(DataFrame.unionByName, changes), [DAY, "report"], "left").na.fill(0)
    grown = F.sum(F.col("rows_added") - F.col("rows_removed")).over(Window.partitionBy("report").orderBy(DAY))
    if earlier:
        before = spark.read.parquet(f"{state_dir}/{earlier[-1][0]}/changes").groupBy("report").agg(F.max_by("rows_total", DAY).alias("before"))
        found = found.join(before, "report").withColumn("rows_total", grown + F.col("before"))
    else:
        found = found.withColumn("rows_total", grown)
    found.select(*CHANGE_COLUMNS).coalesce(1).write.parquet(f"{out}/changes")
    write_pointer(spark.createDataFrame([*earlier, (folder, max(days))], "folder string, last_day date"), f"{state_dir}/refreshes")


def daily_report_refresh(spark: SparkSession, base_dir: str, state_dir: str | None = None, params: FareParams | None = None) -> DataFrame:
    """Bring the four reports up to date and return, for every receive day so far,
    how many rows each report had and how many were added, removed and changed."""
    state_dir = (state_dir or scratch_path(spark, "reports")).rstrip("/")
    refresh_reports(Tables(spark, base_dir), state_dir, params or FareParams())
    found = _stored(spark, state_dir, "changes")
    return found if found is not None else spark.createDataFrame(
        [], f"{DAY} date, report string, rows_total long, rows_added long, rows_removed long, rows_changed long")
