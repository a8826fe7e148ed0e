"""Pairs of comparable bookings against pairing them one by one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from farelens.plans.bookings import booking_fare_facts
from farelens.plans.events import labelled_events
from farelens.plans.matching import WITHIN, closest_pairs, matched_broadcast_comparison


def _one_by_one(rows):
    found, used = [], set()
    ones, twos = [r for r in rows if r[2]], [r for r in rows if not r[2]]
    for gap, a, b in sorted((abs(a[3] - b[3]), a[0], b[0]) for a in ones for b in twos if a[1] == b[1] and abs(a[3] - b[3]) <= WITHIN):
        if not used & {a, b}:
            used |= {a, b}
            found.append((a, b, gap))
    return sorted(found)


@pytest.mark.parametrize("step", [1, WITHIN // 40, WITHIN // 3])
def test_pairs_equal_pairing_one_by_one(spark, step):
    rng = random.Random(step)
    rows = [(f"B{i:03}", rng.choice("xy"), rng.random() < 0.4, rng.randrange(30) * step) for i in rng.sample(range(900), 160)]
    got = closest_pairs(spark.createDataFrame(rows, "id string, stratum string, treated boolean, at long")).collect()
    assert sorted(map(tuple, got)) == _one_by_one(rows)


def test_matched_bookings(spark, sf01, scratch):
    events = labelled_events(spark, sf01)
    cohorts = {r.booking_id: r for r in events.groupBy("booking_id").agg(
        F.max("is_broadcast").alias("broadcast"), F.count_distinct(F.when(F.col("category") == "after_adding", F.col("driver_id"))).alias("drivers")).collect()}
    facts = {r.booking_id: r for r in booking_fare_facts(spark, sf01).collect() if r.booking_id in cohorts}
    rows = [(i, (f.city_id, f.is_picknow, f.pickup_fare_added), cohorts[i].broadcast, round(f.pickup_datetime.timestamp() * 1e6)) for i, f in facts.items()]
    got = matched_broadcast_comparison(spark, sf01, scratch).collect()
    assert len(got) > 20 and sorted(map(tuple, got)) == [
        (a, b, gap / 3.6e9, cohorts[a].drivers, cohorts[b].drivers, facts[a].assigned_driver_id is not None, facts[b].assigned_driver_id is not None)
        for a, b, gap in _one_by_one(rows)]
    written = {r.measure: r for r in spark.read.parquet(f"{scratch}/differences").collect()}
    assert written["drivers"].pairs == len(got) and written["drivers"].low < written["drivers"].mean_difference < written["drivers"].high
    balance = {(r.stage, r.feature): r for r in spark.read.parquet(f"{scratch}/balance").collect()}
    assert balance["after", "pickup_fare_added"].standardised_difference == 0 and len(balance) == 8
