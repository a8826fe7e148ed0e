"""Streams take every document once, however late its file arrives."""

from datetime import datetime

from farelens.sources.schemas import SCHEMAS
from farelens.streaming.jobs import start_booking_event_counts, start_event_append
from farelens.streaming.sinks import read_keyed


def _event(name, received):
    return {"_id": name, "booking_id": "B1", "driver_id": 7, "event_name": "open", "event_time": received, "meta_data": None, "received_at": received}


def test_months_old_documents_and_copies(spark, scratch):
    # Made-up events: a recent month, an older one filled in afterwards, then copies of both.
    june, january = _event("june", datetime(2025, 6, 1)), _event("january", datetime(2025, 1, 1))
    later = _event("september", datetime(2025, 9, 1))
    for arriving in ([june], [january], [later], [june, january, later]):
        rows = [tuple(e[f.name] for f in SCHEMAS["booking_impression"]) for e in arriving]
        spark.createDataFrame(rows, SCHEMAS["booking_impression"]).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        start_event_append(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/c1").awaitTermination()
        start_booking_event_counts(spark, f"{scratch}/source", f"{scratch}/counts", f"{scratch}/c2").awaitTermination()
    assert sorted(r._id for r in spark.read.parquet(f"{scratch}/table").collect()) == ["january", "june", "september"]
    assert [r.events for r in read_keyed(spark, f"{scratch}/counts").collect()] == [3]
