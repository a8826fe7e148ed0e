"""Reports kept current by receive day against full runs over the events so far."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.bookings import fare_facts
from farelens.plans.events import driver_engagement
from farelens.plans.refresh import _standing, daily_report_refresh, refresh_reports, report_state
from farelens.plans.reports import REPORTS, booking_context, build_report
from farelens.sources.tables import Tables


def _full_run(tables, day):
    """All report rows by key, over the events received until ``day``."""
    events = tables.booking_impression.filter(F.to_date("received_at") <= F.lit(day))
    facts = fare_facts(tables, FareParams())
    engagement = driver_engagement(Tables(tables.spark, tables.base_dir, events), FareParams(), facts).cache()
    return {s.name: {tuple(r[k] for k in s.keys): tuple(r) for r in build_report(engagement, booking_context(facts), s, FareParams()).collect()}
            for s in REPORTS}


def test_states_and_changes_equal_full_runs(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    days = sorted(r[0] for r in tables.booking_impression.select(F.to_date("received_at")).distinct().collect())
    for until in (days[9], days[10], days[10], None):  # ten days at once, one, none, and all the others
        refresh_reports(tables, scratch, FareParams(), until)
    changes = {(r.received_date, r.report): tuple(r)[2:] for r in daily_report_refresh(spark, sf001, scratch).collect()}
    assert sorted(changes) == sorted((day, s.name) for day in days for s in REPORTS)
    assert sorted(changes.items()) == sorted(
        ((r.received_date, r.report), tuple(r)[2:]) for r in daily_report_refresh(spark, sf001).collect())

    for before, day in ((9, 10), (10, 11), (15, 16), (len(days) - 2, len(days) - 1)):
        old, new = _full_run(tables, days[before]), _full_run(tables, days[day])
        for spec in REPORTS:
            a, b = old[spec.name], new[spec.name]
            assert {tuple(r[k] for k in spec.keys): tuple(r) for r in report_state(spark, scratch, spec, days[day]).collect()} == b
            assert changes[days[day], spec.name] == (
                len(b), len(b.keys() - a.keys()), len(a.keys() - b.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys()))
    assert sum(c[2] for c in changes.values()) and sum(c[3] for c in changes.values())


def test_nothing_received(spark, sf001, scratch):
    refresh_reports(Tables(spark, sf001), scratch, FareParams(), date(2001, 1, 1))
    none = Tables(spark, sf001, Tables(spark, sf001).booking_impression.limit(0))
    refresh_reports(none, scratch, FareParams())
    assert daily_report_refresh(spark, sf001, scratch).count() > 0


def test_tasks_follow_the_rows_after_days_are_filled_in(spark):
    """Sums are taken after a shuffle of the joined rows, not inside the join's own tasks."""
    counts = spark.createDataFrame([], "received_date date, booking_id string, category string, pf_elg_category string, "
                                       "driver_id bigint, rows bigint, matched boolean")
    plan = _standing(counts, counts.select("booking_id", "received_date"))._jdf.queryExecution().executedPlan().toString()
    sums, _, below = plan.partition("Exchange")
    assert "Aggregate" in sums and "Join" not in sums and "Join" in below
