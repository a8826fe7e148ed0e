"""The dated run writes its five outputs, rereads equal, reruns replace, and
empty input gives header-only outputs."""

from __future__ import annotations

import os

import pytest

from farelens.params import FareParams
from farelens.plans.events import booking_event_extract
from farelens.plans.reports import REPORTS, _report, report_file_name
from farelens.plans.run import EVENT_EXTRACT_FILE, fare_engagement_run, monthly_report_backfill
from farelens.sources.sinks import CSV_OPTIONS


def test_run_writes_and_rereads(spark, sf001, scratch):
    params = FareParams()
    first = {r.output: r.rows for r in fare_engagement_run(spark, sf001, scratch, params).collect()}
    assert first["event_extract"] == booking_event_extract(spark, sf001, params).count()
    for spec in REPORTS:
        report = _report(spark, sf001, spec, params)
        assert first[spec.name] == report.count()
        back = spark.read.options(**CSV_OPTIONS).csv(os.path.join(scratch, report_file_name(spec, params)))
        assert back.columns == report.columns
        as_text = report.select([report[c].cast("string") for c in report.columns])
        assert sorted(map(tuple, back.fillna("").collect())) == sorted(map(tuple, as_text.fillna("").collect()))
    again = {r.output: r.rows for r in fare_engagement_run(spark, sf001, scratch, params).collect()}
    assert again == first
    assert os.path.isdir(os.path.join(scratch, EVENT_EXTRACT_FILE))


def test_empty_range_gives_header_only_outputs(spark, sf001, scratch):
    params = FareParams(start="2031-01-01", end="2031-01-31")
    rows = {r.output: r.rows for r in fare_engagement_run(spark, sf001, scratch, params).collect()}
    assert set(rows.values()) == {0} and len(rows) == 5
    back = spark.read.options(**CSV_OPTIONS).csv(os.path.join(scratch, report_file_name(REPORTS[0], params)))
    assert back.count() == 0 and back.columns[0] == "booking_id"


def test_backfill_equals_a_run_of_each_month(spark, sf001, scratch):
    got = {}
    for r in monthly_report_backfill(spark, sf001, f"{scratch}/months").collect():
        got.setdefault(f"{r.month:%Y-%m}", {})[r.output] = r.rows
    assert "2025-06" in got and sum(got["2025-06"].values()) > 0
    june = fare_engagement_run(spark, sf001, f"{scratch}/june", FareParams(start="2025-06-01", end="2025-06-30")).collect()
    assert got["2025-06"] == {r.output: r.rows for r in june}
    assert sorted(f"month={m}" for m in got) == sorted(os.listdir(f"{scratch}/months"))


@pytest.mark.parametrize("start,end", [("2025-06-30", "2025-06-01"), ("2025-6-1", "2025-06-30"), ("x", "y")])
def test_dates_are_checked_before_reading(start, end):
    with pytest.raises(ValueError):
        FareParams(start=start, end=end)
