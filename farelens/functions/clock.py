"""Zone-less timestamp arithmetic and formatting.

All times are TIMESTAMP_NTZ.  These helpers never pass through the session
time zone, so a wall-clock time that falls into a daylight-saving gap of the
session zone keeps its value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Signed fractional seconds from ``start`` to ``end`` (DOUBLE)."""
    interval = (end - start).cast("interval second")
    return interval.cast("decimal(38,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Signed fractional minutes from ``start`` to ``end`` (DOUBLE)."""
    return seconds_between(start, end) / 60.0


def shift_minutes(ts: Column, minutes: int) -> Column:
    """``ts`` moved by a fixed number of minutes, e.g. UTC to UTC+05:30."""
    return ts + F.make_dt_interval(mins=F.lit(minutes))


def format_seconds(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, truncated to whole seconds; NULL stays NULL."""
    return F.substring(ts.cast("string"), 1, 19)


def round_half_even_2(x: Column) -> Column:
    """Round a DOUBLE to 2 places by scaling by 100 and rounding half to even.

    The scaling happens in binary floating point, so 1.015 (stored as
    1.01499...) gives 1.01, while ``round``/``bround`` give 1.02.
    """
    return F.rint(x.cast("double") * 100.0) / 100.0


def local_date(ts: Column, offset_minutes: int = 0) -> Column:
    """Calendar date of ``ts`` after shifting it by ``offset_minutes``."""
    shifted = shift_minutes(ts, offset_minutes) if offset_minutes else ts
    return F.to_date(shifted)


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp (BIGINT)."""
    since = (ts - F.lit(_EPOCH).cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(38,6)") * 1_000_000).cast("bigint")


def as_instant(ts: Column) -> Column:
    """The instant (TIMESTAMP) at which a UTC clock shows the zone-less ``ts``.

    Streaming watermarks and windows need instants; UTC wall-clock values
    map onto them one to one, whatever the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(instant: Column) -> Column:
    """The zone-less UTC wall-clock time of an instant; inverse of ``as_instant``."""
    micros = F.unix_micros(instant)
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))
