"""Run parameters of the fare-engagement job and their validation."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")

# Internal test mobiles that never count as customers.
DEFAULT_EXCLUDED_MOBILES = ("5550000001", "5550000002", "5550000003", "5550000004")

# Event names that get a count column in the engagement reports, sorted by name.
DEFAULT_EVENT_NAMES = ("booking_details_open", "booking_impression", "booking_share")

IMPRESSION = "booking_impression"
DETAILS_OPEN = "booking_details_open"


def parse_iso_date(text: str) -> date:
    """Parse a strict ``YYYY-MM-DD`` date, raising ``ValueError`` otherwise."""
    if not isinstance(text, str) or not _ISO_DATE.match(text):
        raise ValueError(f"invalid date {text!r}: use YYYY-MM-DD")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class FareParams:
    """Parameters of one dated run.

    ``start`` and ``end`` bound the local pickup date, both inclusive.  Event
    times are UTC while booking times are local wall-clock time, so events are
    shifted by ``clock_offset_minutes`` before they are compared with the fare
    addition time.
    """

    start: str = "2025-06-01"
    end: str = "2025-06-30"
    excluded_mobiles: tuple[str, ...] = DEFAULT_EXCLUDED_MOBILES
    action: str = "optional_fare"
    driver_share: Decimal = Decimal("0.80")
    clock_offset_minutes: int = 330
    event_names: tuple[str, ...] = field(default=DEFAULT_EVENT_NAMES)

    def __post_init__(self) -> None:
        start, end = parse_iso_date(self.start), parse_iso_date(self.end)
        if start > end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        object.__setattr__(self, "excluded_mobiles", tuple(str(m) for m in self.excluded_mobiles))
        object.__setattr__(self, "event_names", tuple(sorted(self.event_names)))

    @property
    def start_date(self) -> date:
        return parse_iso_date(self.start)

    @property
    def end_date(self) -> date:
        return parse_iso_date(self.end)

    @property
    def end_exclusive(self) -> date:
        """First day after the range, for a half-open timestamp filter."""
        return self.end_date + timedelta(days=1)
