"""Declared schemas of the booking service's tables.

Reading with a declared schema keeps types stable across files and skips
schema inference on large inputs.  Booking-side times are local wall-clock
time and event-side times are UTC; both are stored zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_booking": _schema(
        ("id", T.LongType()), ("booking_id", T.StringType()), ("status", T.IntegerType()),
        ("city_id", T.IntegerType()), ("is_picknow", T.IntegerType()), ("created_at", _TS),
        ("pickup_datetime", _TS), ("driver_id", T.LongType()), ("user_id", T.LongType()),
        ("customer_mobile", T.StringType()),
    ),
    "app_bookingmodificationlog": _schema(
        ("id", T.LongType()), ("booking_id", T.LongType()), ("action", T.StringType()),
        ("new_value", T.StringType()), ("created_at", _TS),
    ),
    "app_bookingfare": _schema(("booking_id", T.LongType()), ("additional_charge", _MONEY)),
    "app_bookingassigndetail": _schema(("booking_id", T.LongType()), ("distance", T.DoubleType())),
    "settlements_driverearning": _schema(("booking_id", T.LongType()), ("trip_incentive", _MONEY)),
    "auth_user": _schema(("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType())),
    "app_cancellationlog": _schema(
        ("booking_id", T.LongType()), ("cancelled_at", _TS), ("cancellation_reason", T.StringType()),
    ),
    "app_bookingsummary": _schema(("booking_id", T.LongType()), ("driver_assigned_at", _TS)),
    "dispatch_broadcastbooking": _schema(
        ("id", T.LongType()), ("booking_id", T.LongType()), ("driver_id", T.LongType()), ("created_at", _TS),
    ),
    "dispatch_incentivebookingbroadcast": _schema(
        ("broadcast_booking_id", T.LongType()), ("distance", T.DoubleType()), ("incentive_amount", _MONEY),
    ),
    "dispatch_bookingarea": _schema(
        ("booking_id", T.LongType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()), ("radius_km", T.DoubleType()),
    ),
    "dispatch_driverlocation": _schema(
        ("id", T.LongType()), ("booking_id", T.LongType()), ("driver_id", T.LongType()), ("located_at", _TS),
        ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ),
    "booking_impression": _schema(
        ("_id", T.StringType()), ("booking_id", T.StringType()), ("driver_id", T.LongType()),
        ("event_name", T.StringType()), ("event_time", _TS), ("meta_data", T.StringType()),
        ("received_at", _TS),
    ),
    "impression_document": _schema(("line_id", T.LongType()), ("document", T.StringType())),
}

# Tables that the apps write; the others belong to the booking database.
APP_TABLES = ("dispatch_bookingarea", "dispatch_driverlocation", "booking_impression", "impression_document")

RELATIONAL_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in APP_TABLES)

EVENT_COLUMNS: tuple[str, ...] = tuple(SCHEMAS["booking_impression"].fieldNames())
