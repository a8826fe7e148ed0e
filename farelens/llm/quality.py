"""Text quality on an ordered scale by a cumulative-link regression.

One set of weights over hashed features gives every text a single score; ordered
thresholds cut the score into grades, so the model returns an expected grade and
the chance of reaching any grade.  Features are hashed into one table: which
words occur, the shares of character-class trigrams (letter case, digits, spaces
and punctuation), and the share of words that repeat the word before them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.text_hash import text_bytes, word_hashes
from farelens.llm.training import Ftrl, fit_in_one_task, is_held_out, labelled_sample
from farelens.sources.tables import table_path

WORD_BITS = 18
SHAPES = 1 << 12
REPEATS = (1 << WORD_BITS) + SHAPES
FEATURES = REPEATS + 1
ROWS_PER_GRADE = 1000
GRADES = 3
LEAST_TEXTS = 4

_CLASS = np.array([2 if b >= 128 or chr(b).islower() else 3 if chr(b).isupper() else 5 if chr(b).isdigit() else 7 if chr(b).isspace() else b + 11
                   for b in range(256)], np.uint32)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text the feature numbers (each once) and their values."""
    words, first = word_hashes(texts)
    data, offsets = text_bytes(texts)
    out = []
    for i in range(len(texts)):
        own = words[first[i]:first[i + 1]]
        seen = np.unique(own >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        shape = _CLASS[data[offsets[i]:offsets[i + 1]]]
        trigrams = ((shape[:-2] * 31 + shape[1:-1]) * 31 + shape[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
        counts = np.bincount(trigrams, minlength=SHAPES)
        at = np.flatnonzero(counts)
        repeats = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0.0
        out.append((np.concatenate((seen, at + (1 << WORD_BITS), [REPEATS])),
                    np.concatenate((np.full(len(seen), 0.25), 4 * np.sqrt(counts[at] / max(len(trigrams), 1)), [4 * repeats]))))
    return out


def _reach(score: float, thresholds: np.ndarray) -> np.ndarray:
    """Chances of reaching grade 0 (certain), 1, 2, ... and one above the top (none)."""
    return np.concatenate(([1.0], 1 / (1 + np.exp(np.clip(thresholds - score, -500, 500))), [0.0]))


def fit_grades(rows: pd.DataFrame, epochs: int = 4, alpha: float = 1.0, l1: float = 3.0, l2: float = 0.1) -> dict[str, np.ndarray]:
    """Weights and ordered thresholds from rows of ``label`` (0, 1, ...) and ``text``."""
    x, y = features(pa.array(rows["text"], pa.string())), rows["label"].to_numpy(int)
    # A word seen in very few texts says more about them than about their grade.
    common = np.bincount(np.concatenate([at for at, _ in x]), minlength=FEATURES) >= LEAST_TEXTS
    x = [(at[common[at]], values[common[at]]) for at, values in x]
    learner, thresholds, steps = Ftrl((FEATURES,), alpha, l1, l2), np.arange(GRADES - 1) - (GRADES - 2) / 2, np.ones(GRADES - 1)
    shuffle = np.random.default_rng(11)
    for _ in range(epochs):
        for i in shuffle.permutation(len(x)):
            at, values = x[i]
            w = learner.weights(at)
            reach = _reach(w @ values, thresholds)
            slope = reach * (1 - reach)
            chance = max(reach[y[i]] - reach[y[i] + 1], 1e-9)
            learner.update(at, w, -(slope[y[i]] - slope[y[i] + 1]) / chance * values)
            pull = np.zeros(GRADES + 1)
            pull[y[i]], pull[y[i] + 1] = slope[y[i]] / chance, -slope[y[i] + 1] / chance
            pull = pull[1:-1]
            steps += pull**2
            thresholds = np.sort(thresholds - 0.3 * pull / np.sqrt(steps))
    return {"weights": learner.weights().astype(np.float32), "thresholds": thresholds}


GRADING = T.StructType([T.StructField(n, T.DoubleType()) for n in ("expected_grade", "p_readable", "p_good")])


def grade_text(text: Column, model: dict[str, np.ndarray]) -> Column:
    """``expected_grade`` (0 to 2) and the chances of grade 1 or more
    (``p_readable``) and of grade 2 (``p_good``).  NULL and empty texts, and all
    texts under an empty model, have grade 0."""

    @F.arrow_udf(GRADING)
    def grade(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), 2))
        if model:
            for i, (at, values) in enumerate(features(texts)):
                if len(at) > 1:
                    out[i] = _reach(model["weights"][at] @ values, model["thresholds"])[1:-1]
        return pa.StructArray.from_arrays([pa.array(out.sum(axis=1)), pa.array(out[:, 0]), pa.array(out[:, 1])], GRADING.fieldNames())

    return grade(text)


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two reviewed flags: 0 unreadable, 1 readable but
    abusive, 2 good."""
    return labels.select(F.col("doc_id").alias("id"), F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("label"))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_grade: int = ROWS_PER_GRADE) -> dict[str, np.ndarray]:
    """Fit on at most ``per_grade`` rated texts of each grade."""
    return fit_in_one_task(labelled_sample(ratings(labels), docs, per_grade), fit_grades)


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade and tail chances of every document; a third of all ids is
    never learned from and marked as held out."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = train_quality_model(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), grade_text(F.col("text"), model).alias("g")).select(
        "doc_id", "held_out", "g.*")


def keep_good_texts(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` whose chance of the top grade is at least ``least``."""
    model = train_quality_model(docs, labels)
    return docs.withColumn("__g", grade_text(F.col("text"), model)).filter(F.col("__g.p_good") >= least).drop("__g")
