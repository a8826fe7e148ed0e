"""farelens: Spark jobs that measure how drivers engage with a ride booking
before and after an optional pickup fare is added to it.

The package reads the booking service's relational tables and the drivers'
app events, selects bookings that got a pickup fare, labels every driver event
as before or after the fare change, splits bookings into broadcast and
non-broadcast cohorts and writes per-booking engagement reports.  Around that
core it offers audits, driver and offer analytics, data-quality jobs,
approximate summaries, small models and Structured Streaming jobs over the
same tables.

Every job is a lazy DataFrame plan built from built-in Spark SQL functions, so
Catalyst prunes columns, pushes filters into the scans and plans the shuffles.
"""

__all__ = ["FareParams"]

from farelens.params import FareParams
