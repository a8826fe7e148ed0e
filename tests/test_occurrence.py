"""Copies of a document are numbered 1..n in receive order even when a
large group of same-instant copies is split into buckets."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from farelens.plans import event_audit
from farelens.plans.event_audit import with_occurrence
from farelens.sources.tables import read_table

T0 = datetime(2024, 5, 1, 10, 0)


def test_occurrences_are_dense_and_follow_receive_order(spark):
    # Made-up deliveries: 'a' seven times at one instant then twice later,
    # 'b' three times without a receive time, 'c' once.
    rows = ([("a", T0)] * 7 + [("a", T0 + timedelta(minutes=1)), ("a", T0 + timedelta(minutes=2))]
            + [("b", None)] * 3 + [("c", T0)])
    events = spark.createDataFrame(rows, "_id string, received_at timestamp_ntz").repartition(4)
    got = with_occurrence(events, rows_per_bucket=2).collect()
    assert len(got) == len(rows)
    by_doc = defaultdict(list)
    for r in got:
        by_doc[r._id].append((r.occurrence, r.received_at))
    for doc, seen in by_doc.items():
        seen.sort()
        assert [o for o, _ in seen] == list(range(1, len(seen) + 1)), doc
        times = [t for _, t in seen if t is not None]
        assert times == sorted(times), doc
    assert [t for _, t in sorted(by_doc["a"])][-2:] == [T0 + timedelta(minutes=1), T0 + timedelta(minutes=2)]


def test_events_are_classified_once_for_both_tables(spark, sf001, monkeypatch):
    """With a reason drawn at random, a second look would put some rows into both tables or none."""
    drawn = F.udf(lambda: random.choice([None, "made up"])).asNondeterministic()
    monkeypatch.setattr(event_audit, "quarantine_reasons", lambda events, bookings: events.select(
        "_id", F.lit(1).alias("occurrence"), drawn().alias("reason")))
    got = event_audit.quarantine_bad_events(spark, sf001)
    events = read_table(spark, sf001, "booking_impression")
    assert got.select("_id").exceptAll(events.select("_id")).isEmpty()
    assert got.count() == events.count()
