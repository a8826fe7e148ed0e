"""Physical plans: no Python in the core, no Cartesian products, filters and
column pruning reach the parquet scans, and the reports read the events once."""

from __future__ import annotations

import re

import pytest

from farelens.operators.dedup import one_row_per_document
from farelens.plans.bookings import booking_fare_facts
from farelens.plans.cohorts import before_after_engagement_delta, booking_cohort_daily_trend, cohort_comparison_summary
from farelens.plans.event_audit import clean_events, events_per_app_version, meta_data_shape_counts
from farelens.plans.events import booking_event_extract, labelled_events, stage_booking_counts
from farelens.plans.intervals import cohort_difference_intervals
from farelens.plans.reports import (
    report_broadcast_after,
    report_broadcast_before,
    report_non_broadcast_after,
    report_non_broadcast_before,
    report_previews,
)
from farelens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf01):
    for fn in (report_non_broadcast_before, report_broadcast_after):
        plan = _plan(fn(spark, sf01))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (fn.__name__, node)


def _read_fields(scan_line: str) -> set[str]:
    schema = re.search(r"ReadSchema: struct<(.*)>", scan_line).group(1)
    return {field.split(":")[0] for field in schema.split(",")}


def test_date_filter_and_pruning_reach_the_scan(spark, sf01):
    plan = _plan(booking_fare_facts(spark, sf01))
    booking_scan = [line for line in plan.splitlines() if "app_booking.parquet" in line]
    assert booking_scan and any("pickup_datetime" in line and "PushedFilters" in line for line in booking_scan)
    log_scan = [line for line in plan.splitlines() if "app_bookingmodificationlog.parquet" in line]
    assert log_scan
    for line in log_scan:
        assert _read_fields(line) <= {"booking_id", "action", "new_value", "created_at"}
    assert any("new_value" in _read_fields(line) for line in log_scan)
    assert any("EqualTo(action,optional_fare)" in line for line in log_scan)


def test_reports_read_the_events_once(spark, sf01):
    for fn in (report_non_broadcast_before, report_broadcast_after):
        plan = _plan(fn(spark, sf01))
        scans = [line for line in plan.splitlines() if "FileScan" in line and "booking_impression.parquet" in line]
        assert len(scans) == 1, (fn.__name__, len(scans))


def test_metadata_is_parsed_once_for_all_its_columns(spark, sf01):
    """The check for text after the value names the parser twice; any further mention would parse each row again."""
    events = read_table(spark, sf01, "booking_impression")
    for df in (meta_data_shape_counts(spark, sf01), events_per_app_version(spark, sf01), clean_events(events)):
        assert df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 2


def test_input_splits_are_not_sorted_to_find_repeated_documents(spark, sf01):
    """What stands below the shuffle runs on whole input splits, however large they are."""
    plan = _plan(one_row_per_document(read_table(spark, sf01, "booking_impression")))
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "FileScan" in before_shuffle
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_child_tables_are_reduced_together(spark, sf01):
    """Every further reduction and join would take memory of its own in the same task."""
    plan = booking_fare_facts(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bAggregate \[", plan)) == 3  # fare changes, child tables, cancellations
    assert len(re.findall(r"\bJoin ", plan)) == 4


@pytest.mark.parametrize("query", [
    report_broadcast_before,
    report_previews,
    stage_booking_counts,
    report_non_broadcast_before,
    report_broadcast_after,
    report_non_broadcast_after,
    before_after_engagement_delta,
    cohort_comparison_summary,
    cohort_difference_intervals,
    labelled_events,
    booking_event_extract,
    booking_cohort_daily_trend,
])
def test_events_are_not_sorted_to_find_their_bookings(spark, sf01, query):
    """A merge join would sort all events of a task, which grow with the table."""
    plan = _plan(query(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "booking_impression.parquet" in line]
    assert scans
    for scan in scans:
        code = re.search(r"booking_id#\d+", scan).group()
        assert f"ShuffledHashJoin [{code}]" in plan


@pytest.mark.parametrize("query", [stage_booking_counts, labelled_events])
def test_events_and_offers_meet_without_sorting(spark, sf01, query):
    plan = _plan(query(spark, sf01))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [
    report_previews,
    report_non_broadcast_before,
    report_broadcast_after,
    report_non_broadcast_after,
    before_after_engagement_delta,
    cohort_comparison_summary,
    cohort_difference_intervals,
    booking_cohort_daily_trend,
])
def test_drivers_are_counted_before_a_booking_gathers_in_one_task(spark, sf01, query):
    """One booking can draw a tenth of all events, from very many drivers."""
    for below in _plan(query(spark, sf01)).split("Window [max(")[1:]:
        assert below.index("Aggregate") < below.index("Join")
