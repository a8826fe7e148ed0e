"""Edges of the dispatch analyses on made-up rows, and event paths and reach
against counts over all events."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pandas as pd
import pytest

from farelens.plans.dispatch import competing_bookings, nearby_drivers_without_offer
from farelens.plans.paths import accept_event_paths, frequent_patterns
from farelens.plans.reach import active_driver_reach, active_drivers
from farelens.sources.schemas import SCHEMAS
from farelens.sources.tables import table_path

NOON = datetime(2025, 6, 1, 12)


def _save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))


def test_positions_at_the_edges(spark, scratch):
    def seen(i, driver, seconds_before, lat, lon):  # locations are on the UTC clock
        return i, 1, driver, NOON - timedelta(minutes=330, seconds=seconds_before), lat, lon

    _save(spark, scratch,
          dispatch_bookingarea=[(1, 0.0, 179.999, 5.0), (2, 89.999, 0.0, 5.0), (3, 0.0, 0.0, None), (4, 10.0, 10.0, 0.0)],
          dispatch_broadcastbooking=[(i, i, 9, NOON) for i in (1, 2, 3, 4)] + [(9, 1, None, NOON + timedelta(hours=1)), (10, 1, 2, NOON)],
          dispatch_driverlocation=[
              seen(1, 1, 900, 0.0, -179.999),  # across the date line, just recent enough
              seen(2, 2, 60, 0.01, 179.99), seen(3, 3, 901, 0.0, 179.999),
              seen(4, 4, 60, 0.0, 179.999), seen(5, 4, 30, 20.0, 20.0),  # has left
              seen(6, 5, 60, 20.0, 20.0), seen(7, 5, 60, 0.0, 179.999),  # two at once: the larger id
              seen(8, 6, -1, 0.0, 179.999), seen(9, 7, 10, 0.0, 179.999), seen(10, 7, 5, None, 1.0),
              seen(11, 8, 0, 89.999, 180.0), seen(12, 10, 5, 10.0, 10.0)])
    got = {r.booking_id: tuple(r)[1:4] for r in nearby_drivers_without_offer(spark, scratch).collect()}
    assert got == {1: (NOON, 4, 3), 2: (NOON, 1, 1), 4: (NOON, 1, 1)}


def test_openings_that_touch_do_not_compete(spark, scratch):
    at = [NOON + timedelta(hours=h) for h in range(100)]
    _save(spark, scratch,
          app_booking=[(i, f"B{i}", 1, 1, 0, NOON, end, taker, 1, "1") for i, end, taker in
                       ((1, at[10], 5), (2, at[20], None), (3, at[90], 6), (4, None, 5), (5, at[20], 6))],
          app_bookingsummary=[(2, at[15]), (2, None)], app_cancellationlog=[(3, None, "x"), (3, at[80], "x")],
          dispatch_broadcastbooking=[(i, booking, driver, at[hour]) for i, (booking, driver, hour) in enumerate(
              ((1, 5, 0), (2, 5, 10), (2, 6, 10), (3, 5, 14), (3, 5, 2 * 24), (3, 6, 15), (4, 5, 0), (5, 6, 10), (5, 6, 12), (5, 7, 20), (8, 5, 0), (1, None, 0)))])
    assert sorted(map(tuple, competing_bookings(spark, scratch).collect())) == [
        (1, 1, 0, 0, 0), (2, 2, 2, 2, 1), (3, 2, 2, 2, 1), (5, 1, 1, 2, 1)]


def _patterns(paths, least):
    held = defaultdict(int)
    for path in paths:
        for pattern in {tuple(path[i] for i in at) for size in range(1, len(path) + 1) for at in combinations(range(len(path)), size)}:
            held[pattern] += 1
    return sorted((p, n, n / len(paths)) for p, n in held.items() if n >= least * len(paths))


@pytest.mark.parametrize("least", [0.02, 0.25, 0.4])
def test_patterns_equal_a_count_by_hand(spark, least):
    paths = [list(p) for p in ("abab", "ab", "", "", "ba", "cab", "abc", "")]
    got = frequent_patterns(spark.createDataFrame([(p,) for p in paths], "path array<string>"), least).collect()
    assert sorted((tuple(r.pattern), r.paths, r.share) for r in got) == _patterns(paths, least)
    assert frequent_patterns(spark.createDataFrame([], "path array<string>")).count() == 0


def test_accept_paths_of_all_events(spark, sf001):
    events = pd.read_parquet(table_path(sf001, "booking_impression")).drop_duplicates("_id")
    events = events.dropna(subset=["driver_id", "event_time", "event_name"]).sort_values(["event_time", "_id"])
    paths = []
    for _, group in events.groupby(["booking_id", "driver_id"]):
        clicks = group.event_time[group.event_name == "booking_accept_click"]
        if len(clicks):
            names = group.event_name[group.event_time < clicks.iloc[0]]
            paths.append(names[names != names.shift()].tolist())
    got = accept_event_paths(spark, sf001).collect()
    assert sorted((tuple(r.pattern), r.paths, r.share) for r in got) == _patterns(paths, 0.02)


def test_reach_is_close_to_exact_counts(spark, sf01, scratch):
    events = pd.read_parquet(table_path(sf01, "booking_impression"), columns=["booking_id", "driver_id", "event_time"]).dropna()
    events = events.merge(pd.read_parquet(table_path(sf01, "app_booking"), columns=["booking_id", "city_id"]))
    events["day"] = (events.event_time + timedelta(minutes=330)).dt.date
    drivers = events.groupby(["city_id", "day"]).driver_id.agg(set).to_dict()
    got = active_driver_reach(spark, sf01, f"{scratch}/summaries").collect()
    assert sorted((r.city_id, r.local_date) for r in got) == sorted(drivers)

    def exact(city, last, days):
        return len(set().union(*(drivers.get((city, last - timedelta(days=d)), ()) for d in range(days))))

    errors = [abs(found / exact(r.city_id, r.local_date, days) - 1) for r in got for days, found in ((7, r.drivers_7d), (28, r.drivers_28d))]
    assert max(errors) < 0.15 and sorted(errors)[len(errors) * 95 // 100] < 0.05
    last = max(day for _, day in drivers)
    stored = active_drivers(spark.read.parquet(f"{scratch}/summaries"), last - timedelta(days=2), last).collect()
    assert all(abs(r.drivers / exact(r.city_id, last, 3) - 1) < 0.05 for r in stored)
