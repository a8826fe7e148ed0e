"""Language and quality models: held-out accuracy and odd rows."""

import os

from pyspark.sql import functions as F

from farelens.llm import language, quality
from farelens.llm.training import Ftrl, is_held_out, labelled_sample


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_held_out_languages(spark, sf01):
    got = language.language_predictions(spark, sf01).join(_read(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    right = got.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert got.filter("score < 0 or score > 1").count() == 0


def test_texts_without_letters_have_no_language(spark, sf01):
    model = language.train_language_model(_read(spark, sf01, "documents"))
    texts = [None, "", " \n", "12 + 3 = 15 !?", "½ ²", "x" * 300_000, "Ж"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.p for r in rows.select("i", language.predict_language(F.col("text"), model).alias("p")).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und"] * 5 and [got[i].score for i in range(5)] == [0.0] * 5
    assert got[5].lang_pred != "und" and got[6].lang_pred != "und"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train_language_model(docs) == {}
    assert language.keep_known_languages(docs).count() == 0
    assert language.keep_known_languages(docs.limit(0)).columns == docs.columns
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good_texts(docs, labels).count() == 0


def test_held_out_grades(spark, sf01):
    rated = quality.ratings(_read(spark, sf01, "labels")).withColumnRenamed("id", "doc_id")
    got = quality.document_grades(spark, sf01).join(rated, "doc_id").filter("held_out").toPandas()
    assert (got.expected_grade.between(0, 2)).all() and (got.p_readable >= got.p_good).all()
    good, poor = got[got.label == 2], got[got.label == 0]
    assert (good.p_good >= 0.3).mean() > 0.97
    assert (poor.p_good < 0.3).mean() > 0.9


def test_grades_of_odd_texts(spark, sf01):
    model = quality.train_quality_model(_read(spark, sf01, "documents"), _read(spark, sf01, "labels"))
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "a"), (3, "!?"), (4, "word " * 50_000)], "i int, text string")
    got = {r.i: r.g for r in rows.select("i", quality.grade_text(F.col("text"), model).alias("g")).collect()}
    assert got[0].expected_grade == got[1].expected_grade == 0
    assert all(0 <= got[i].p_good <= got[i].p_readable <= 1 for i in range(5))


def test_weak_evidence_leaves_weights_at_zero():
    import numpy as np

    learner = Ftrl((3,), alpha=1.0, l1=0.5, l2=0.0)
    at = np.arange(3)
    for _ in range(3):
        learner.update(at, learner.weights(at), np.array([0.1, -1.0, 1.0]))
    w = learner.weights()
    assert w[0] == 0 and w[1] > 0 > w[2]


def test_sample_of_a_frequent_label(spark):
    """Made-up labels, one of which has nearly all rows: the first ids by hash are taken, as when ranking all."""
    docs = spark.range(60_000).select("id", F.lit("text").alias("text"))
    labels = docs.select("id", F.when(F.col("id") % 6000 == 0, "rare").otherwise("frequent").alias("label"))
    got = labelled_sample(labels, docs, 50, "id").groupBy("label").agg(F.collect_set("id").alias("ids")).collect()
    usable = labels.filter(~is_held_out("id")).select("id", "label", F.xxhash64("id").alias("h")).toPandas().sort_values(["h", "id"])
    assert {r.label: set(r.ids) for r in got} == {label: set(rows["id"][:50]) for label, rows in usable.groupby("label")}
