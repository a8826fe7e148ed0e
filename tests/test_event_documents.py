"""Raw event documents, the run fed from them, and waiting times."""

from datetime import datetime

from farelens.plans.event_documents import document_engagement_run, ingest_event_documents, parse_documents
from farelens.plans.waits import time_to_assignment_curve, waiting_curve


def test_good_fields_of_a_malformed_document_survive(spark):
    # Made-up documents, some malformed on purpose.
    lines = [
        (1, '{"_id":"a","booking_id":"B1","driver_id":7,"event_time":"2025-06-02T10:20:30.5Z","meta_data":{"pf":true}}'),
        (2, '{"_id":"b","booking_id":"B1","driver_id":"7","event_time":"2025-02-30T10:20:30Z","meta_data":[1]}'),
        (3, '{"_id":"c","booking_id":"B1","driver_id":99999999999999999999,"event_time":true,"meta_data":null}'),
        (4, '{"_id":"d","booking_id":5}'), (5, '{"_id":"e","booking_id":"B1"'), (6, ""), (7, None),
        (8, '{"_id":"f","booking_id":"B1"} x'),
    ]
    rows = parse_documents(spark.createDataFrame(lines, "line_id long, document string")).collect()
    got = {r.line_id: (r.driver_id, r.event_time, r.meta_data, r.pf) for r in rows if r._id and r.booking_id}
    assert got == {1: (7, datetime(2025, 6, 2, 10, 20, 30, 500000), '{"pf":true}', 1.0),
                   2: (None, None, "[1]", None), 3: (None, None, None, None)}


def test_every_line_is_loaded_or_set_aside(spark, sf001, scratch):
    events = ingest_event_documents(spark, sf001, scratch)
    aside = spark.read.parquet(f"{scratch}/quarantine")
    lines = spark.read.parquet(f"{sf001}/impression_document.parquet")
    assert events.count() == events.select("_id").distinct().count() > 0
    repeated = lines.join(aside, "line_id", "left_anti").join(events, "line_id", "left_anti")
    ids = parse_documents(repeated).select("_id").distinct()
    assert ids.join(events, "_id", "left_anti").count() == 0


def test_run_from_documents_fills_all_reports(spark, sf01, scratch):
    rows = document_engagement_run(spark, sf01, scratch)
    keys = rows.groupBy("report", "booking_id", "pf_elg_category").count()
    assert keys.where("count > 1").count() == 0
    assert {r.report for r in rows.select("report").distinct().collect()} == {
        "non_broadcast_before", "non_broadcast_after", "broadcast_before", "broadcast_after"}


def test_waiting_curve_counts_cancelled_bookings_as_at_risk(spark):
    waits = [(True, 1, True), (True, 2, False), (True, 3, True), (True, 3, False), (False, 0, True)]
    rows = waiting_curve(spark.createDataFrame(waits, "is_broadcast boolean, minute long, assigned boolean")).collect()
    assert sorted(map(tuple, rows)) == [(False, 0, 1, 1, 0.0), (True, 1, 4, 1, 0.75), (True, 3, 2, 1, 0.375)]


def test_share_still_waiting_never_rises(spark, sf01):
    rows = time_to_assignment_curve(spark, sf01).orderBy("is_broadcast", "minute").collect()
    assert len(rows) > 10 and all(0 <= r.still_waiting <= 1 for r in rows)
    for a, b in zip(rows, rows[1:]):
        if a.is_broadcast == b.is_broadcast:
            assert a.still_waiting >= b.still_waiting and a.at_risk > b.at_risk
