"""Driver classes from the set of event names a driver produced.

A class only needs to know whether the set holds an impression, a details
open and any other name (a NULL name counts as another name), so it is
computed from three counts per driver instead of a collected set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOTH = "both"
ONLY_IMPRESSION = "only_booking_impression"
ONLY_DETAILS_OPEN = "only_booking_details_open"
NONE = "none"


def classify_exact(impressions: Column, opens: Column, rows: Column) -> Column:
    """Exact rule: "only" means the set is exactly that one name.

    ``impressions`` and ``opens`` count the driver's rows with each name and
    ``rows`` counts all of its rows, so ``rows > impressions + opens`` means
    some other (or NULL) name is in the set.
    """
    has_imp, has_open = impressions > 0, opens > 0
    has_other = rows > impressions + opens
    return (
        F.when(has_imp & has_open, BOTH)
        .when(has_imp & ~has_open & ~has_other, ONLY_IMPRESSION)
        .when(has_open & ~has_imp & ~has_other, ONLY_DETAILS_OPEN)
        .otherwise(NONE)
    )


def classify_contains(impressions: Column, opens: Column) -> Column:
    """Contains rule: other names in the set are ignored."""
    has_imp, has_open = impressions > 0, opens > 0
    return (
        F.when(has_imp & has_open, BOTH)
        .when(has_imp, ONLY_IMPRESSION)
        .when(has_open, ONLY_DETAILS_OPEN)
        .otherwise(NONE)
    )
