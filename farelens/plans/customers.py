"""Customer data clean-up: mobile normalisation, names, and the accounts
that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.text import clean_name, normalize_mobile
from farelens.operators.components import connected_components
from farelens.params import DEFAULT_EXCLUDED_MOBILES
from farelens.sources.tables import Tables


def customer_mobile_normalization(
    spark: SparkSession, base_dir: str, test_mobiles: tuple[str, ...] = DEFAULT_EXCLUDED_MOBILES
) -> DataFrame:
    """Per booking: the stored mobile, its normalised digits, whether it is an
    internal test number and whether it was stored clean."""
    raw = F.col("customer_mobile")
    mobile = normalize_mobile(raw)
    return Tables(spark, base_dir).app_booking.select(
        "id", raw.alias("raw_mobile"), mobile.alias("mobile"),
        F.coalesce(mobile.isin(*test_mobiles), F.lit(False)).alias("is_test"),
        F.coalesce(raw == mobile, F.lit(False)).alias("raw_clean"),
    )


def customer_name_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: cleaned first and last name, the full name, and whether
    cleaning changed anything."""
    users = Tables(spark, base_dir).auth_user
    first, last = clean_name(F.col("first_name")), clean_name(F.col("last_name"))
    cleaned = users.select("id", "first_name", "last_name", first.alias("f"), last.alias("l"))
    changed = ~F.col("f").eqNullSafe(F.col("first_name")) | ~F.col("l").eqNullSafe(F.col("last_name"))
    full = F.when(F.col("f").isNotNull() | F.col("l").isNotNull(), F.concat_ws(" ", "f", "l"))
    return cleaned.select("id", F.col("f").alias("first_name"), F.col("l").alias("last_name"),
                          full.alias("full_name"), changed.alias("name_changed"))


def customer_identity_components(
    spark: SparkSession, base_dir: str, test_mobiles: tuple[str, ...] = DEFAULT_EXCLUDED_MOBILES,
) -> DataFrame:
    """Group accounts that share a normalised mobile, directly or through a
    chain; each account gets the smallest user id of its group.

    Every account of a mobile is linked to the mobile's smallest one, so a much
    shared number adds one link per account, and the links' connected components
    are the groups.
    """
    bookings = Tables(spark, base_dir).app_booking
    mobile = normalize_mobile(F.col("customer_mobile"))
    known = bookings.select("user_id", mobile.alias("mobile")).where(
        F.col("mobile").isNotNull() & ~F.col("mobile").isin(*test_mobiles)).distinct()
    firsts = known.groupBy("mobile").agg(F.min("user_id").alias("first_user"))
    groups = connected_components(known.join(firsts, "mobile"), "user_id", "first_user")
    labels = bookings.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("user_id", "component_id", "component_size")
