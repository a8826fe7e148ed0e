"""Fare amounts: the lenient text-to-integer rule and the driver's share."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1

# Optional leading spaces, an optional sign, then digits.
_LEADING_INT = r"^ *([+-]?[0-9]+)"


def leading_integer(text: Column) -> Column:
    """The integer at the start of ``text``, read leniently.

    ``'50.9'`` gives 50, ``' 40'`` 40, ``'100rs'`` 100, ``'abc'`` and ``''`` 0,
    and NULL stays NULL.  Digit runs beyond the BIGINT range are clamped to
    its ends.
    """
    digits = F.regexp_extract(text, _LEADING_INT, 1)
    parsed = digits.try_cast("bigint")
    value = (
        F.when(digits == "", F.lit(0).cast("bigint"))
        .when(parsed.isNotNull(), parsed)
        .when(digits.startswith("-"), F.lit(_LONG_MIN).cast("bigint"))
        .otherwise(F.lit(_LONG_MAX).cast("bigint"))
    )
    return F.when(text.isNotNull(), value)


def clamped_difference(amount: Column, previous: Column) -> Column:
    """``amount`` minus ``previous``, clamped to the BIGINT range like the amounts."""
    exact = amount.cast("decimal(20,0)") - previous.cast("decimal(20,0)")
    return F.when(exact > _LONG_MAX, F.lit(_LONG_MAX)).when(exact < _LONG_MIN, F.lit(_LONG_MIN)).otherwise(exact.cast("bigint"))


def is_clean_integer(text: Column) -> Column:
    """True when ``text`` is one or more digits and nothing else; NULL for NULL."""
    return text.rlike(r"^[0-9]+$")


def fare_share(charge: Column, rate: Decimal = Decimal("0.80")) -> Column:
    """The driver's share of a charge, rounded half up to cents, DECIMAL(14,2)."""
    return F.round(charge * F.lit(rate), 2).cast("decimal(14,2)")


def driver_payout(charge: Column, incentive: Column, rate: Decimal = Decimal("0.80")) -> Column:
    """Share of the charge plus the trip incentive, unrounded; NULL if either is NULL."""
    return (F.lit(rate) * charge + incentive).cast("decimal(16,4)")
