"""The four engagement reports, one per cohort and phase.

All four come from one per-driver engagement table (see
``farelens.plans.events.driver_engagement``) by a second grouping, so a run
labels events once and shuffles them once per grouping level.

* non-broadcast, before: per booking, exact driver classes;
* non-broadcast, after: per booking and eligibility group, *contains* classes;
* broadcast, before: as non-broadcast before, with fanned-out event counts;
* broadcast, after: per booking and eligibility group, exact classes under
  their own column names and no driver total.

Each report ends with seven context columns of the booking: three times as
``yyyy-MM-dd HH:mm:ss`` text, status, cancellation reason and the two minute
figures rounded to 2 places half to even.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.classify import BOTH, NONE, ONLY_DETAILS_OPEN, ONLY_IMPRESSION
from farelens.functions.clock import format_seconds, round_half_even_2
from farelens.operators.reduce import looked_up
from farelens.params import DETAILS_OPEN, IMPRESSION, FareParams
from farelens.plans.bookings import fare_facts, fare_keys
from farelens.plans.events import AFTER, BEFORE, driver_engagement, is_broadcast
from farelens.sources.tables import Tables


@dataclass(frozen=True)
class ReportSpec:
    """What distinguishes one report: its slice, keys, class rule and names.

    ``file_stem`` is the output file name before the date stamp.
    """

    name: str
    broadcast: bool
    category: str
    file_stem: str

    @property
    def after(self) -> bool:
        return self.category == AFTER

    @property
    def keys(self) -> tuple[str, ...]:
        return ("booking_id", "pf_elg_category") if self.after else ("booking_id",)


# Output file stems of the four reports; a run appends "{start}_to{end}.csv".
NON_BROADCAST_BEFORE = ReportSpec("non_broadcast_before", False, BEFORE, "non_broadcasted_before_adding_fare_analysis_")
NON_BROADCAST_AFTER = ReportSpec("non_broadcast_after", False, AFTER, "non_broadcasted_after_adding_fare_analysis_")
BROADCAST_BEFORE = ReportSpec("broadcast_before", True, BEFORE, "broadcasted_before_adding_fare_")
BROADCAST_AFTER = ReportSpec("broadcast_after", True, AFTER, "broadcasted_after_adding_fare_analysis_")
REPORTS = (NON_BROADCAST_BEFORE, NON_BROADCAST_AFTER, BROADCAST_BEFORE, BROADCAST_AFTER)

CONTEXT_COLUMNS = (
    "created_at", "cancelled_at", "status", "pickup_fare_additions",
    "time_after_pickup_fare_added", "time_cancelled_after_pickup_added", "cancellation_reason",
)


def report_file_name(spec: ReportSpec, params: FareParams) -> str:
    return f"{spec.file_stem}{params.start}_to{params.end}.csv"


def booking_context(facts: DataFrame) -> DataFrame:
    """The seven context columns per booking, formatted for the reports."""
    return facts.select(
        "booking_id",
        format_seconds(F.col("created_at")).alias("created_at"),
        format_seconds(F.col("cancelled_at")).alias("cancelled_at"),
        "status",
        format_seconds(F.col("pickup_fare_additions")).alias("pickup_fare_additions"),
        round_half_even_2(F.col("time_after_pickup_fare_added")).alias("time_after_pickup_fare_added"),
        round_half_even_2(F.col("time_cancelled_after_pickup_added")).alias("time_cancelled_after_pickup_added"),
        "cancellation_reason",
    )


def _class_count(column: str, label: str) -> F.Column:
    return F.count_if(F.col(column) == label)


def _check_event_names(params: FareParams, reserved: set[str]) -> None:
    clash = reserved.intersection(params.event_names)
    if clash:
        raise ValueError(f"event names collide with report columns: {sorted(clash)}")


def build_report(engagement: DataFrame, context: DataFrame, spec: ReportSpec, params: FareParams, *more: str) -> DataFrame:
    """One report from the per-driver engagement table, for every combination of
    the columns in ``more``, which come first."""
    names = params.event_names
    driver = F.col("driver_id")
    total = F.count(driver).alias("total_unique_drivers")
    if spec is NON_BROADCAST_AFTER:
        renamed = {DETAILS_OPEN: "total_booking_details_open_count", IMPRESSION: "total_booking_impression_count"}
        classes = [
            _class_count("contains_class", ONLY_IMPRESSION).alias("drivers_with_only_booking_impression"),
            _class_count("contains_class", ONLY_DETAILS_OPEN).alias("drivers_with_only_booking_details_open"),
            _class_count("contains_class", BOTH).alias("drivers_with_both_events"),
            _class_count("contains_class", NONE).alias("drivers_with_no_events"),
        ]
        events = [F.sum(f"n__{n}").alias(renamed.get(n, n)) for n in names]
        measures = [total, *classes, *events]
    elif spec is BROADCAST_AFTER:
        classes = [
            _class_count("exact_class", NONE).alias("unique_driver_none"),
            _class_count("exact_class", ONLY_DETAILS_OPEN).alias("unique_driver_booking_details_open"),
            _class_count("exact_class", ONLY_IMPRESSION).alias("unique_driver_booking_impression"),
            _class_count("exact_class", BOTH).alias("unique_driver_both"),
        ]
        events = [F.sum(f"n__{n}").alias(n) for n in names]
        measures = [*classes, *events, total]
    else:
        events = [F.sum(f"n__{n}").alias(n) for n in names]
        classes = [
            _class_count("exact_class", BOTH).alias("drivers_with_both_events"),
            _class_count("exact_class", NONE).alias("drivers_with_no_events"),
            _class_count("exact_class", ONLY_DETAILS_OPEN).alias("drivers_with_only_booking_details_open"),
            _class_count("exact_class", ONLY_IMPRESSION).alias("drivers_with_only_booking_impression"),
        ]
        measures = [total, *events, *classes]
    keys = [*more, *spec.keys]
    # The flag needs all phases of a booking, by now a few rows.
    groups = engagement.groupBy(*keys, F.col("category").alias("__phase")).agg(*measures, F.max("matched").alias("__matched"))
    out = groups.withColumn("__broadcast", is_broadcast("__matched", *more)).where(
        (F.col("__broadcast") == F.lit(spec.broadcast)) & (F.col("__phase") == spec.category)
    ).drop("__phase", "__matched", "__broadcast")
    if spec.after:
        # Groups whose rows all have a NULL driver get no row.
        out = out.where(F.col("total_unique_drivers") > 0)
    if spec is BROADCAST_AFTER:
        out = out.drop("total_unique_drivers")
    metric_columns = [c for c in out.columns if c not in keys]
    fixed = set(metric_columns).difference(names) | set(CONTEXT_COLUMNS) | set(keys)
    _check_event_names(params, fixed)
    return out.join(looked_up(context), "booking_id", "left").select(*keys, *metric_columns, *CONTEXT_COLUMNS)


def engagement_inputs(tables: Tables, params: FareParams) -> tuple[DataFrame, DataFrame]:
    """The per-driver engagement table and the booking context of one run."""
    engagement = driver_engagement(tables, params, fare_keys(tables, params))
    return engagement, booking_context(fare_facts(tables, params))


def _report(spark: SparkSession, base_dir: str, spec: ReportSpec, params: FareParams | None) -> DataFrame:
    params = params or FareParams()
    engagement, context = engagement_inputs(Tables(spark, base_dir), params)
    return build_report(engagement, context, spec, params)


def report_non_broadcast_before(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per non-broadcast booking: drivers who saw or opened it before the fare was added."""
    return _report(spark, base_dir, NON_BROADCAST_BEFORE, params)


def report_non_broadcast_after(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per non-broadcast booking and eligibility group: engagement after the fare was added."""
    return _report(spark, base_dir, NON_BROADCAST_AFTER, params)


def report_broadcast_before(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per broadcast booking: drivers who saw or opened it before the fare was added."""
    return _report(spark, base_dir, BROADCAST_BEFORE, params)


def report_broadcast_after(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """Per broadcast booking and eligibility group: drivers by exact class and event counts."""
    return _report(spark, base_dir, BROADCAST_AFTER, params)


def preview_rows(reports: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each report in key order, as one table."""
    parts = []
    for name, df in reports.items():
        if "pf_elg_category" in df.columns:
            elg = F.col("pf_elg_category")
        else:
            elg = F.lit(None).cast("string")
        if "total_unique_drivers" in df.columns:
            total = F.col("total_unique_drivers")
        else:
            total = (F.col("unique_driver_none") + F.col("unique_driver_booking_details_open")
                     + F.col("unique_driver_booking_impression") + F.col("unique_driver_both"))
        top = df.select("booking_id", elg.alias("pf_elg_category"), total.alias("total_unique_drivers"))
        top = top.orderBy(F.col("booking_id").asc(), F.col("pf_elg_category").asc_nulls_first()).limit(n)
        order = Window.orderBy(F.col("booking_id").asc(), F.col("pf_elg_category").asc_nulls_first())
        ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
        parts.append(ranked.select(F.lit(name).alias("report"), "rank", "booking_id", "pf_elg_category",
                                   "total_unique_drivers"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_previews(spark: SparkSession, base_dir: str, params: FareParams | None = None) -> DataFrame:
    """First five rows of each of the four reports in key order."""
    params = params or FareParams()
    engagement, context = engagement_inputs(Tables(spark, base_dir), params)
    return preview_rows({spec.name: build_report(engagement, context, spec, params) for spec in REPORTS})
