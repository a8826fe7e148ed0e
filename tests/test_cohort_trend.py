"""The daily cohort trend adds up to the run's stage counts and to the driver
totals of the two 'before' reports, on whole tables and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.cohorts import booking_cohort_daily_trend
from farelens.plans.events import stage_booking_counts
from farelens.plans.reports import report_broadcast_before, report_non_broadcast_before


@pytest.fixture(params=["sf01", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _totals(trend, cohort: str) -> dict:
    row = trend.where(F.col("cohort") == cohort).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
          ("bookings", "bookings_with_before", "bookings_with_after", "drivers_before")]).first()
    return row.asDict()


def test_trend_adds_up_to_stage_counts_and_reports(spark, base):
    params = FareParams()
    trend = booking_cohort_daily_trend(spark, base, params).cache()
    stages = {r.stage: r.bookings for r in stage_booking_counts(spark, base, params).collect()}
    non_broadcast = _totals(trend, "non_broadcast")
    assert (non_broadcast["bookings"], non_broadcast["bookings_with_before"],
            non_broadcast["bookings_with_after"]) == (stages[4], stages[5], stages[6])
    for cohort, report in (("non_broadcast", report_non_broadcast_before), ("broadcast", report_broadcast_before)):
        drivers = report(spark, base, params).agg(F.coalesce(F.sum("total_unique_drivers"), F.lit(0))).first()[0]
        assert _totals(trend, cohort)["drivers_before"] == drivers


def test_trend_rows_are_days_of_the_range_and_consistent(spark, base):
    params = FareParams()
    rows = booking_cohort_daily_trend(spark, base, params).collect()
    assert len({(r.pickup_date, r.cohort) for r in rows}) == len(rows)
    for r in rows:
        assert params.start_date <= r.pickup_date <= params.end_date
        assert r.cohort in ("broadcast", "non_broadcast")
        assert max(r.bookings_with_before, r.bookings_with_after) <= r.bookings
        assert r.bookings <= r.bookings_with_before + r.bookings_with_after
        assert r.openers_before <= r.drivers_before and r.openers_after <= r.drivers_after
