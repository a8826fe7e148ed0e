"""Scalar edge cases of the column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelens.functions.classify import classify_contains, classify_exact
from farelens.functions.clock import as_instant, as_wall_clock, format_seconds, minutes_between, round_half_even_2
from farelens.functions.fares import leading_integer
from farelens.functions.metadata import is_json_object, key_kind, key_number, meta_shape, parse_meta
from farelens.functions.text import clean_name, normalize_mobile, normalize_reason


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_leading_integer(spark):
    texts = ["12.7", " 40", "50abc", "abc", "", "-5", None, "+7", "99999999999999999999", "-99999999999999999999"]
    got = _values(spark, [(t,) for t in texts], "t string", leading_integer(F.col("t")))
    assert got == [12, 40, 50, 0, 0, -5, None, 7, 2**63 - 1, -(2**63)]


def test_minutes_between_is_fractional(spark):
    got = _values(spark, [(1,)], "x int", minutes_between(
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.lit("2024-01-01 00:01:30.5").cast("timestamp_ntz")))
    assert got == [1.5083333333333333]


def test_time_helpers_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2024-03-10 02:30:00.987").cast("timestamp_ntz")
        row = spark.range(1).select(
            format_seconds(ts).alias("text"),
            minutes_between(F.lit("2024-03-10 01:30:00").cast("timestamp_ntz"), ts).alias("m"),
            format_seconds(as_wall_clock(as_instant(ts))).alias("round_trip"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.text == "2024-03-10 02:30:00" and row.round_trip == "2024-03-10 02:30:00"
    assert abs(row.m - 60.01645) < 1e-9


def test_round_half_even_on_scaled_doubles(spark):
    got = _values(spark, [(v,) for v in (0.125, 1.015, 0.545, 0.575, None)], "x double",
                  round_half_even_2(F.col("x")))
    assert got == [0.12, 1.01, 0.55, 0.57, None]


def test_pf_reading(spark):
    metas = ['{}', '{"pf": 0}', '{"pf": 0.0}', '{"pf": false}', '{"pf": null}', '{"pf": "0"}', '{"pf": [0]}',
             '{"pf": true}', '{"pf": 30}']
    got = _values(spark, [(m,) for m in metas], "m string", key_number(parse_meta(F.col("m")), "pf", 0.0))
    assert got == [0.0, 0.0, 0.0, 0.0, None, None, None, 1.0, 30.0]


def test_text_around_a_value_is_invalid(spark):
    texts = ['{"pf":0}] x', "1][2", "1,2", "{} {}", '{"pf":0}]', "[1],[", "", " ", '{"a":1},', "1] //"]
    assert _values(spark, [(t,) for t in texts], "m string", meta_shape(F.col("m"))) == ["invalid"] * len(texts)
    good = [' {"pf": 0} ', "\n[1, 2]\t", "-1.5e3", '"],["']
    assert _values(spark, [(t,) for t in good], "m string", meta_shape(F.col("m"))) == ["object", "array", "number", "string"]


def test_metadata_shapes(spark):
    metas = ["{}", "[1]", '"x"', "null", None, "{pf:0", "5", "true", '{"pf": {"a": 1}}']
    rows = spark.createDataFrame([(m,) for m in metas], "m string").select(
        is_json_object(F.col("m")).alias("obj"), meta_shape(F.col("m")).alias("shape"),
        key_kind(parse_meta(F.col("m")), "pf").alias("kind")).collect()
    assert [r.obj for r in rows] == [True, False, False, False, False, False, False, False, True]
    assert [r.shape for r in rows] == ["object", "array", "string", "null", "null_field", "invalid", "number",
                                       "boolean", "object"]
    assert [r.kind for r in rows] == ["absent", None, None, None, None, None, None, None, "object"]


def test_driver_classes(spark):
    # (impressions, opens, rows) per driver
    counts = [(1, 0, 1), (0, 2, 2), (1, 1, 2), (1, 0, 2), (0, 1, 3), (0, 0, 1), (2, 1, 5)]
    rows = spark.createDataFrame(counts, "i long, o long, n long").select(
        classify_exact(F.col("i"), F.col("o"), F.col("n")).alias("exact"),
        classify_contains(F.col("i"), F.col("o")).alias("contains")).collect()
    assert [r.exact for r in rows] == ["only_booking_impression", "only_booking_details_open", "both", "none",
                                       "none", "none", "both"]
    assert [r.contains for r in rows] == ["only_booking_impression", "only_booking_details_open", "both",
                                          "only_booking_impression", "only_booking_details_open", "none", "both"]


def test_text_cleanup(spark):
    got = _values(spark, [(" 05550000001 ",), ("abc",), (None,), ("555-000-0002",)], "m string",
                  normalize_mobile(F.col("m")))
    assert got == ["5550000001", None, None, "5550000002"]
    # Made-up names with padding, a decomposed accent and an empty value.
    names = ["  Ana   Maria ", "José", "   ", None]
    assert _values(spark, [(n,) for n in names], "n string", clean_name(F.col("n"))) == [
        "Ana Maria", "José", None, None]
    reasons = [" No Driver ", "no   driver", "", None]
    assert _values(spark, [(r,) for r in reasons], "r string", normalize_reason(F.col("r"))) == [
        "no_driver", "no_driver", None, None]
