"""Intervals of cohort differences and repair of mistyped booking codes."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from farelens.plans.code_repair import closest_codes
from farelens.plans.cohorts import before_after_engagement_delta
from farelens.plans.intervals import cohort_difference_intervals, difference_intervals


def test_intervals_cover_the_known_difference(spark):
    """Made-up cohorts whose means differ by exactly 2, in 300 independent trials."""
    draw = np.random.default_rng(3)
    rows = pd.DataFrame({"trial": np.repeat(np.arange(300), 120), "id": np.arange(36_000)})
    rows["treated"] = rows["id"] % 3 == 0
    rows["x"] = draw.exponential(3, len(rows)) + 2 * rows["treated"]
    got = difference_intervals(spark.createDataFrame(rows), "treated", ["x"], "id", ["trial"], samples=200).toPandas()
    assert len(got) == 300
    assert 0.89 < ((got["low"] <= 2) & (got["high"] >= 2)).mean() < 0.985


def test_missing_values_and_cohorts(spark):
    rows = spark.createDataFrame([(1, True, 4.0), (2, True, None), (3, None, 9.0)], "id int, treated boolean, x double")
    (row,) = difference_intervals(rows, "treated", ["x"], "id").collect()
    assert row.treated_mean == 4.0 and row.other_mean is None and row.difference is None and row.low is None
    assert difference_intervals(rows.limit(0), "treated", ["x"], "id").count() == 0


def test_cohort_differences_equal_plain_means(spark, sf001):
    means = before_after_engagement_delta(spark, sf001).groupBy("is_broadcast").agg(F.avg("drivers_after")).collect()
    want = dict(map(tuple, means))
    got = {r.measure: r for r in cohort_difference_intervals(spark, sf001).collect()}
    row = got["drivers_after"]
    assert len(got) == 5 and abs(row.broadcast_mean - want[True]) < 1e-9 and abs(row.other_mean - want[False]) < 1e-9
    assert row.low <= row.difference <= row.high and row.low < row.high


def test_every_single_edit_is_repaired(spark):
    """Made-up codes, far apart but for the last two."""
    codes = ["BK111111111111", "BK222222222222", "BK333333333334", "BK333333333335"]
    first, typed = codes[0], {}
    for i in range(len(first) + 1):
        typed[first[:i] + "7" + first[i:]] = (1, 1, first)
        if i < len(first):
            typed[first[:i] + first[i + 1:]] = (1, 1, first)
            typed[first[:i] + "7" + first[i + 1:]] = (1, 1, first)
    typed |= {" bk222222222222\t": (0, 1, codes[1]), "BK333333333336": (1, 2, None), "bk333333333334": (0, 1, codes[2]),
              "BK111111111177": (None, 0, None), "": (None, 0, None), "B": (None, 0, None)}
    got = closest_codes(spark.createDataFrame([(t,) for t in typed], "code string"),
                        spark.createDataFrame([(c,) for c in codes], "code string"))
    assert {r.code: (r.edits, r.candidates, r.repaired_code) for r in got.collect()} == typed
