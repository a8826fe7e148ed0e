"""Which booking an event meant whose booking code was mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.dedup import one_row_per_document
from farelens.sources.tables import Tables


def _shortened(code: Column) -> Column:
    """The code itself and every text made by leaving out one character.  Codes one
    edit apart share at least one of these, so they meet in an equality join."""
    return F.array_distinct(F.concat(F.array(code), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(code), F.lit(1))),
        lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))))


def closest_codes(typed: DataFrame, codes: DataFrame) -> DataFrame:
    """Per text in ``typed.code``: ``edits`` to the nearest of ``codes.code`` (0 or 1,
    NULL when none is that near), how many ``candidates`` are equally near, and the
    ``repaired_code`` if it is the only one.

    Surrounding white space and letter case are no edits.  An edit changes, adds
    or leaves out one character.
    """
    clean = F.upper(F.regexp_replace(F.col("code"), r"(?U)^\s+|\s+$", ""))
    wanted = typed.select("code").distinct().withColumn("clean", clean)
    short = wanted.select("code", "clean", F.explode(_shortened(F.col("clean"))).alias("short"))
    known = codes.select(F.col("code").alias("known")).distinct()
    index = known.select("known", F.explode(_shortened(F.col("known"))).alias("short"))
    met = short.join(index, "short").select("code", "known", F.levenshtein("clean", "known", 1).alias("edits")).filter("edits >= 0").distinct()
    best = met.groupBy("code", "edits").agg(F.count("*").alias("candidates"), F.min("known").alias("known")).groupBy("code").agg(
        F.min(F.struct("edits", "candidates", "known")).alias("best"))
    return wanted.select("code").join(best, "code", "left").select(
        "code", "best.edits", F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.known")).alias("repaired_code"))


def booking_code_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event booking code that matches no booking, its events, and the booking
    it stands for if only one is within one edit.  Ambiguous codes stay unrepaired."""
    tables = Tables(spark, base_dir)
    codes = tables.app_booking.select("booking_id")
    events = tables.booking_impression.select("_id", "booking_id").join(codes, "booking_id", "left_anti")
    typed = one_row_per_document(events).groupBy(F.col("booking_id").alias("code")).agg(F.count("*").alias("events"))
    found = closest_codes(typed, codes.withColumnRenamed("booking_id", "code"))
    return typed.join(found, "code").select(F.col("code").alias("booking_id"), "events", "edits", "candidates", "repaired_code")
