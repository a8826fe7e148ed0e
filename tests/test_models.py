"""Models reach their held-out accuracy and the clusters are a fixed point."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from farelens.plans import models
from tests.conftest import data_root


def _auc(df) -> float:
    scored = df.withColumn("label", F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)


def test_assignment_model_auc(spark, sf01):
    out = models.assignment_propensity_model(spark, sf01)
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert _auc(out) >= 0.60


def test_cancellation_model_auc(spark):
    out = models.cancellation_risk_model(spark, os.path.join(data_root(), "sf0.1"))
    assert _auc(out) >= 0.55


def test_open_propensity_model_scores_held_out_pairs(spark, sf01):
    out = models.driver_open_propensity_model(spark, sf01)
    assert out.count() > 0
    assert _auc(out) > 0.5


def test_clusters_are_a_fixed_point(spark, sf01):
    got = models.driver_engagement_clusters(spark, sf01).toPandas().set_index("driver_id")
    feats = models._standardised_profile(spark, sf01).toPandas().set_index("driver_id").loc[got.index]
    x = feats[["x0", "x1", "x2"]].to_numpy()
    labels = got["cluster"].to_numpy()
    present = sorted(set(labels))
    centres = np.array([x[labels == c].mean(axis=0) for c in present])
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    nearest = np.array(present)[np.argmin(d, axis=1)]
    assert (nearest == labels).all()
    assert list(centres[:, 0]) == sorted(centres[:, 0])
    assert np.allclose(d[np.arange(len(labels)), [present.index(c) for c in labels]], got["distance"], atol=1e-9)


def test_fare_uplift_has_a_row_per_city(spark, sf01):
    out = models.fare_uplift_by_city(spark, sf01)
    cities = spark.read.parquet(os.path.join(sf01, "app_booking.parquet")).where(
        F.col("pickup_datetime").isNotNull()).select("city_id").distinct().count()
    assert out.count() == cities


def test_events_are_not_read_again_to_score(spark, sf001):
    """Fitting and scoring pass over stored pairs of booking and driver."""
    plan = models.driver_open_propensity_model(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "booking_impression.parquet" not in plan
