"""A small hand-worked case through booking facts and the four reports.

All rows below are made up for the test.  Dates run 2024-01-01 to
2024-01-31 and 5550000001 is the excluded mobile.  Each booking's first fare
addition is 12:00:00 local time, 06:30:00 on the event clock.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.params import FareParams
from farelens.plans.bookings import booking_fare_facts
from farelens.plans.events import labelled_events, stage_booking_counts
from farelens.plans.reports import (
    report_broadcast_after,
    report_broadcast_before,
    report_non_broadcast_after,
    report_non_broadcast_before,
)
from farelens.sources.schemas import SCHEMAS

INPUTS = {
    "app_booking": """
id|booking_id|status|city_id|is_picknow|created_at|pickup_datetime|driver_id|user_id|customer_mobile
1|B1|6|1|0|2024-01-10 11:50:00|2024-01-31 23:59:59||1|5550000010
2|B2|5|1|1|2024-01-10 11:59:40|2024-01-10 13:00:00|21|2|5550000020
3|B3|5|2|0|2024-01-10 11:00:00|2024-01-10 13:00:00|32|3|5550000030
4|B4|5|2|0|2024-01-10 11:00:00|2024-01-10 13:00:00||4|5550000001
5|B5|5|2|0|2024-01-10 11:00:00|2024-01-10 13:00:00||5|
6|B6|5|2|0|2024-01-10 11:00:00|2024-02-01 00:00:00||6|5550000060
7|B7|5|2|0|2024-01-10 11:00:00|2024-01-10 13:00:00||7|5550000070
8|B8|1|2|0|2024-01-10 11:00:00|2024-01-10 13:00:00||8|5550000080
9|B9|1|2|0|2024-01-10 11:00:00|2024-01-10 13:00:00||9|5550000090""",
    "app_bookingmodificationlog": """
id|booking_id|action|new_value|created_at
1|1|optional_fare|9|2024-01-10 12:00:00
2|1|optional_fare|50.9|2024-01-10 12:05:00
3|2|optional_fare|30|2024-01-10 12:00:00
4|3|optional_fare|abc|2024-01-10 12:00:00
5|4|optional_fare|10|2024-01-10 12:00:00
6|5|optional_fare|10|2024-01-10 12:00:00
7|6|optional_fare|10|2024-01-10 12:00:00
8|7|reschedule|10|2024-01-10 12:00:00
9|8|optional_fare|20|2024-01-10 12:00:00
10|9|optional_fare||2024-01-10 12:00:00""",
    "app_bookingfare": """
booking_id|additional_charge
1|50.00
2|30.01""",
    "app_bookingassigndetail": """
booking_id|distance
2|1.5""",
    "settlements_driverearning": """
booking_id|trip_incentive
2|10.00""",
    "auth_user": """
id|first_name|last_name
1|Test|One
2|Test|Two""",
    "app_cancellationlog": """
booking_id|cancelled_at|cancellation_reason
1|2024-01-10 12:07:30|no_driver
1|2024-01-10 12:09:00|changed_plan""",
    "app_bookingsummary": """
booking_id|driver_assigned_at
2|2024-01-10 12:03:00""",
    "dispatch_broadcastbooking": """
id|booking_id|driver_id|created_at
1|1|99|2024-01-10 11:51:00
2|2|21|2024-01-10 11:59:45
3|2|21|2024-01-10 12:00:30
4|3|31|2024-01-10 11:01:00""",
    "dispatch_incentivebookingbroadcast": """
broadcast_booking_id|distance|incentive_amount
2|1.5|20.00""",
    "booking_impression": """
booking_id|driver_id|event_name|event_time|meta_data
B1|11|booking_impression|2024-01-10 06:25:00|{"pf":0}
B1|11|booking_details_open|2024-01-10 06:26:00|{}
B1|12|booking_impression|2024-01-10 06:25:00|{"pf":0}
B1|12|booking_share|2024-01-10 06:26:00|{"pf":0}
B1|13|booking_impression|2024-01-10 06:29:59|{"pf":0}
B1|13|booking_impression|2024-01-10 06:30:00|{"pf":0,"pf_elg":1}
B1|13|booking_share|2024-01-10 06:31:00|{"pf":50,"pf_elg":1}
B1|13|booking_impression|2024-01-10 06:25:00|{"pf":"0","pf_elg":"1"}
B1|14|booking_details_open|2024-01-10 06:25:00|{"pf":null}
B1|99|booking_impression|2024-01-10 06:25:00|
B2|21|booking_impression|2024-01-10 06:29:50|{"pf":0}
B2|22|booking_details_open|2024-01-10 06:29:50|{"pf":0}
B2|21|booking_impression|2024-01-10 06:31:00|{"pf":30,"pf_elg":1}
B2|21|booking_details_open|2024-01-10 06:32:00|{"pf":30,"pf_elg":1}
B2|22|booking_impression|2024-01-10 06:31:00|{"pf":30,"pf_elg":0}
B2|22|booking_share|2024-01-10 06:32:00|{"pf":30,"pf_elg":0}
B3|31|booking_impression|2024-01-10 06:00:00|"text"
B3|32|booking_impression|2024-01-10 06:00:00|{}
B3|32||2024-01-10 06:01:00|{}
B3|33|booking_details_open||{"pf":0,"pf_elg":true}
B4|41|booking_impression|2024-01-10 06:00:00|{}
B8||booking_impression|2024-01-10 06:00:00|{}
B8||booking_impression|2024-01-10 07:00:00|{}""",
}

PARAMS = FareParams(start="2024-01-01", end="2024-01-31", excluded_mobiles=("5550000001",))


def _value(text: str, dtype: T.DataType):
    if text == "":
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    if isinstance(dtype, T.DecimalType):
        return Decimal(text)
    if isinstance(dtype, T.TimestampNTZType):
        return datetime.fromisoformat(text)
    return text


def _rows(block: str):
    lines = [line for line in block.strip().splitlines()]
    header = lines[0].split("|")
    return header, [line.split("|") for line in lines[1:]]


@pytest.fixture(scope="module")
def golden_dir(spark):
    base = tempfile.mkdtemp(prefix="farelens-golden-")
    for name, block in INPUTS.items():
        schema = SCHEMAS[name]
        header, rows = _rows(block)
        records = []
        for i, row in enumerate(rows):
            given = dict(zip(header, row))
            if name == "booking_impression":
                given.setdefault("_id", f"{i:024x}")
                given.setdefault("received_at", "2024-01-10 08:00:00")
            records.append(tuple(_value(given.get(f.name, ""), f.dataType) for f in schema.fields))
        spark.createDataFrame(records, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _table(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_booking_facts(spark, golden_dir):
    facts = booking_fare_facts(spark, golden_dir, PARAMS)
    got = {r.booking_id: r for r in facts.collect()}
    assert sorted(got) == ["B1", "B2", "B3", "B8", "B9"]
    assert got["B1"].pickup_fare_added == 50 and got["B1"].pickup_fare_charged_from_customer == Decimal("40.00")
    assert got["B1"].total_to_driver is None and got["B1"].cancellation_reason == "no_driver"
    assert got["B1"].time_after_pickup_fare_added == 10.0 and got["B1"].time_cancelled_after_pickup_added == 7.5
    assert got["B2"].pickup_fare_charged_from_customer == Decimal("24.01")
    assert got["B2"].total_to_driver == Decimal("34.0080")
    assert round(got["B2"].time_after_pickup_fare_added, 2) == 0.33
    assert got["B3"].pickup_fare_added == 0 and got["B8"].pickup_fare_added == 20
    assert got["B9"].pickup_fare_added is None and got["B9"].time_after_pickup_fare_added == 60.0
    assert got["B2"].first_name == "Test" and got["B3"].first_name is None


def test_non_broadcast_before(spark, golden_dir):
    cols = ["booking_id", "total_unique_drivers", "booking_details_open", "booking_impression", "booking_share",
            "drivers_with_both_events", "drivers_with_no_events", "drivers_with_only_booking_details_open",
            "drivers_with_only_booking_impression"]
    got = _table(report_non_broadcast_before(spark, golden_dir, PARAMS), cols)
    assert got == [("B1", 3, 1, 3, 1, 1, 1, 0, 1), ("B8", 0, 0, 1, 0, 0, 0, 0, 0)]


def test_non_broadcast_after(spark, golden_dir):
    cols = ["booking_id", "pf_elg_category", "total_unique_drivers", "drivers_with_only_booking_impression",
            "drivers_with_only_booking_details_open", "drivers_with_both_events", "drivers_with_no_events",
            "total_booking_details_open_count", "total_booking_impression_count", "booking_share"]
    got = _table(report_non_broadcast_after(spark, golden_dir, PARAMS), cols)
    assert got == [("B1", "with_pf_elg", 1, 1, 0, 0, 0, 0, 1, 1), ("B1", "without_pf_elg", 2, 1, 1, 0, 0, 1, 1, 0)]


def test_broadcast_before(spark, golden_dir):
    cols = ["booking_id", "total_unique_drivers", "booking_details_open", "booking_impression", "booking_share",
            "drivers_with_both_events", "drivers_with_no_events", "drivers_with_only_booking_details_open",
            "drivers_with_only_booking_impression"]
    got = _table(report_broadcast_before(spark, golden_dir, PARAMS), cols)
    assert got == [("B2", 2, 1, 2, 0, 0, 0, 1, 1), ("B3", 1, 0, 1, 0, 0, 1, 0, 0)]


def test_broadcast_after(spark, golden_dir):
    cols = ["booking_id", "pf_elg_category", "unique_driver_none", "unique_driver_booking_details_open",
            "unique_driver_booking_impression", "unique_driver_both", "booking_details_open", "booking_impression",
            "booking_share"]
    got = _table(report_broadcast_after(spark, golden_dir, PARAMS), cols)
    assert got == [("B2", "with_pf_elg", 0, 0, 0, 1, 2, 2, 0), ("B2", "without_pf_elg", 1, 0, 0, 0, 0, 1, 1),
                   ("B3", "with_pf_elg", 0, 1, 0, 0, 1, 0, 0)]


def test_context_columns_are_formatted(spark, golden_dir):
    row = report_non_broadcast_before(spark, golden_dir, PARAMS).where(F.col("booking_id") == "B1").first()
    assert row.created_at == "2024-01-10 11:50:00" and row.cancelled_at == "2024-01-10 12:07:30"
    assert row.pickup_fare_additions == "2024-01-10 12:00:00" and row.status == 6
    assert row.time_after_pickup_fare_added == 10.0 and row.time_cancelled_after_pickup_added == 7.5


def test_labelled_events_partition_into_cohorts_and_phases(spark, golden_dir):
    rows = labelled_events(spark, golden_dir, PARAMS)
    flags = {r.booking_id: r.is_broadcast for r in rows.select("booking_id", "is_broadcast").distinct().collect()}
    assert flags == {"B1": False, "B2": True, "B3": True, "B8": False}
    # Driver 21's events each match two offers of B2.
    assert rows.where((F.col("booking_id") == "B2") & (F.col("driver_id") == 21)).count() == 6


def test_stage_counts(spark, golden_dir):
    got = {r.stage: r.bookings for r in stage_booking_counts(spark, golden_dir, PARAMS).collect()}
    assert got == {1: 4, 2: 4, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 2}
