"""Language identification from character n-grams.

A multinomial logistic regression over hashed, TF-IDF weighted n-grams of one
to three characters, trained online with follow-the-regularised-leader and
elastic-net penalties.  A temperature fitted on rows the weights have not seen
makes the scores usable as probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.training import Ftrl, fit_in_one_task, is_held_out, labelled_sample
from farelens.sources.tables import table_path

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
LONGEST = 3
UNKNOWN = "und"
ROWS_PER_LANGUAGE = 600

_MULTIPLIER = np.uint32(0x9E3779B1)
_PLAIN = np.array([ord(c) if c.isalpha() else 32 for c in map(chr, range(128))], np.uint32)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and how often each occurs.  Letter case is
    ignored; ASCII digits and punctuation count as spaces."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(points < 128, _PLAIN[np.minimum(points, 127)], points)
    counts, key = np.zeros(BUCKETS, np.int64), np.zeros(len(points), np.uint32)
    for n in range(min(LONGEST, len(points))):
        key = (key[:len(points) - n] + points[n:]) * _MULTIPLIER
        spread = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        counts += np.bincount(spread >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, counts = ngrams(text)
    values = (1 + np.log(counts)) * idf[at]
    return at, values / max(np.sqrt((values**2).sum()), 1e-12)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of column ``text`` each bucket occurs, and the rows.
    Every task sums its own rows; only bucket totals are shuffled."""

    def count(batches):
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total[ngrams(text)[0]] += 1
                rows += 1
        if rows:
            yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate(([rows], total))})

    schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("n", T.LongType())])
    sums = texts.select("text").filter("text is not null").mapInArrow(count, schema).groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1, np.int64)
    out[sums["bucket"].to_numpy(np.int64) + 1] = sums["n"].to_numpy(np.int64)
    return out[1:], int(out[0])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=0))
    return e / e.sum(axis=0)


def fit_language_model(idf: np.ndarray, epochs: int = 3, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.05):
    """A function that fits weights and temperature to rows of ``label, text``."""

    def fit(rows: pd.DataFrame) -> dict[str, np.ndarray]:
        names = np.array(sorted(rows["label"].unique()))
        y = np.searchsorted(names, rows["label"].to_numpy(str))
        x = [tf_idf(t, idf) for t in rows["text"]]
        order = np.random.default_rng(7).permutation(len(x))
        learn, tune = order[len(x) // 5:], order[:len(x) // 5]
        learner = Ftrl((len(names), BUCKETS), alpha, l1, l2)
        for _ in range(epochs):
            for i in learn:
                at, values = x[i]
                w = learner.weights(at)
                error = _softmax(w @ values)
                error[y[i]] -= 1
                learner.update(at, w, error[:, None] * values)
        weights = learner.weights()
        temperature = 1.0
        if len(tune):
            raw = np.stack([weights[:, at] @ values for at, values in (x[i] for i in tune)], axis=1)
            grid = np.exp(np.linspace(np.log(0.02), np.log(20), 80))
            # One pseudo-row of even odds keeps a flawless tuning part from asking for certainty.
            loss = [-np.log(np.maximum(_softmax(raw / t)[y[tune], np.arange(len(tune))], 1e-12)).sum()
                    - np.log(np.maximum(_softmax(raw / t).min(axis=0), 1e-12)).mean() for t in grid]
            temperature = grid[int(np.argmin(loss))]
        return {"names": names, "weights": weights.astype(np.float32), "temperature": np.array(temperature), "idf": idf}

    return fit


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                         per_language: int = ROWS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Fit on at most ``per_language`` texts of each language; n-gram rarity is
    counted over all rows that may be learned from.  Empty without such rows."""
    usable = docs.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(id_col))
    seen, rows = document_frequencies(usable.select(F.col(text_col).alias("text")))
    labels = docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    idf = np.log((1 + rows) / (1 + seen)) + 1
    return fit_in_one_task(labelled_sample(labels, docs, per_language, id_col, text_col), fit_language_model(idf))


PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def predict_language(text, model: dict[str, np.ndarray]):
    """Column of ``lang_pred`` and ``score``.  A NULL text, one without letters
    and any text under an empty model is ``und`` with score 0."""

    def one(value: str | None) -> tuple[str, float]:
        if not model or value is None or not has_letter(value):
            return UNKNOWN, 0.0
        at, values = tf_idf(value, model["idf"])
        odds = _softmax(model["weights"][:, at] @ values / model["temperature"])
        best = int(odds.argmax())
        return str(model["names"][best]), float(odds[best])

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found = [one(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return predict(text)


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with the third of them that the
    model never learned from marked as held out."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = train_language_model(docs)
    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), predict_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def keep_known_languages(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose language cannot be told: no letters, or
    a best score under ``least_score``."""
    model = train_language_model(docs)
    return docs.withColumn("__p", predict_language(F.col("text"), model)).filter(
        (F.col("__p.lang_pred") != UNKNOWN) & (F.col("__p.score") >= least_score)).drop("__p")
