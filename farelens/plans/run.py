"""The dated fare-engagement run and its monthly backfill.

A run validates its dates before reading anything, computes the booking facts
and the per-driver engagement table once (each cut from its lineage in the
shared checkpoint folder), and writes five CSV outputs: the raw event extract
and the four reports, each stamped with the dates and replaced on a rerun.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.bookings import fare_facts
from farelens.plans.events import driver_engagement, event_extract
from farelens.plans.reports import REPORTS, booking_context, build_report, report_file_name
from farelens.session import cut_lineage, scratch_path
from farelens.sources.sinks import write_csv
from farelens.sources.tables import Tables

# Output file name of the raw event extract.
EVENT_EXTRACT_FILE = "booking_impression_data_correct.csv"

RUN_SCHEMA = "output string, rows bigint"


def write_outputs(
    tables: Tables, output_dir: str, params: FareParams
) -> tuple[list[tuple[str, int]], dict[str, DataFrame]]:
    """Write the five outputs of one run under ``output_dir``; return (output,
    rows) pairs and the reports by name."""
    facts = cut_lineage(fare_facts(tables, params))
    out = output_dir.rstrip("/")
    written = [("event_extract", write_csv(event_extract(tables, facts), f"{out}/{EVENT_EXTRACT_FILE}"))]
    engagement = cut_lineage(driver_engagement(tables, params, facts))
    context = booking_context(facts)
    reports = {spec.name: build_report(engagement, context, spec, params) for spec in REPORTS}
    for spec in REPORTS:
        path = f"{out}/{report_file_name(spec, params)}"
        written.append((spec.name, write_csv(reports[spec.name], path, spec.keys)))
    return written, reports


def run_outputs(spark: SparkSession, base_dir: str, output_dir: str, params: FareParams) -> list[tuple[str, int]]:
    """Write the five outputs of one run; return (output, rows) pairs."""
    return write_outputs(Tables(spark, base_dir), output_dir, params)[0]


def fare_engagement_run(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, params: FareParams | None = None
) -> DataFrame:
    """Run the whole dated job and return one row per written output.

    ``output_dir`` defaults to a fresh folder under the shared checkpoint
    folder.  Rerunning with the same dates and folder replaces the outputs.
    """
    params = params or FareParams()
    output_dir = output_dir or scratch_path(spark, "fare-engagement")
    return spark.createDataFrame(run_outputs(spark, base_dir, output_dir, params), RUN_SCHEMA)


def pickup_months(spark: SparkSession, base_dir: str) -> list[date]:
    """First days of the calendar months that hold a pickup.

    Only the distinct months reach the driver: a handful of dates, however
    large the table.
    """
    months = (
        Tables(spark, base_dir).app_booking.where(F.col("pickup_datetime").isNotNull())
        .select(F.trunc(F.to_date("pickup_datetime"), "month").alias("month")).distinct()
    )
    return sorted(r.month for r in months.collect())


def monthly_report_backfill(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, params: FareParams | None = None
) -> DataFrame:
    """Run the dated job for every calendar month with pickups, one output
    folder per month (``month=YYYY-MM``); a failed month can be rerun alone
    with ``fare_engagement_run`` on that folder."""
    base = params or FareParams()
    output_dir = (output_dir or scratch_path(spark, "monthly-backfill")).rstrip("/")
    rows = []
    for month in pickup_months(spark, base_dir):
        last = date(month.year, month.month, calendar.monthrange(month.year, month.month)[1])
        params = FareParams(
            start=month.isoformat(), end=last.isoformat(), excluded_mobiles=base.excluded_mobiles,
            action=base.action, driver_share=base.driver_share,
            clock_offset_minutes=base.clock_offset_minutes, event_names=base.event_names,
        )
        folder = f"{output_dir}/month={month:%Y-%m}"
        rows += [(month, name, n) for name, n in run_outputs(spark, base_dir, folder, params)]
    return spark.createDataFrame(rows, "month date, output string, rows bigint")
