"""Shared parts of the trained text models: a bounded labelled sample, a
sparse online learner and the transport of a fitted model."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOLD_OUT = 3


def is_held_out(df_id: str):
    """Whether a row is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(df_id).cast("string").cast("binary")) % HOLD_OUT == 1, F.lit(False))


def labelled_sample(labels: DataFrame, docs: DataFrame, per_label: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of at most ``per_label`` ids of each label, as ``label, text``.

    ``labels`` has the columns ``id`` and ``label``; held-out ids and NULLs are
    left out.  Ids are taken in hash order.  Before they are ranked, ids whose
    hash is too high for the label's size are left out, so that about twice
    ``per_label`` rows of a label reach one task, however frequent it is.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    usable = labels.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & ~is_held_out("id"))
    # One row a label; a model has weights for each, so they are few.
    sizes = usable.groupBy("label").agg(F.count("*").alias("size"))
    rank = (F.xxhash64("id") / 2.0**64 + 0.5) * F.col("size")
    near = usable.join(F.broadcast(sizes), "label").filter(rank <= 2 * per_label + 100)
    picked = near.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= per_label).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    # At most per_label rows a label: small enough for every executor.
    return texts.join(F.broadcast(picked), "id").select("id", "label", "text")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Fit on the whole (bounded) sample in one task and return the arrays."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            table = pd.concat(rows).sort_values(["id", "label", "text"], ignore_index=True)
            out = io.BytesIO()
            np.savez_compressed(out, **fit(table))
            yield pd.DataFrame({"model": [out.getvalue()]})

    found = sample.repartition(1).mapInPandas(run, T.StructType([T.StructField("model", T.BinaryType())])).collect()
    if not found:
        return {}
    with np.load(io.BytesIO(bytes(found[0].model))) as arrays:
        return {name: arrays[name] for name in arrays.files}


class Ftrl:
    """Follow-the-regularised-leader with per-weight step sizes and elastic-net
    penalties; weights whose evidence stays under ``l1`` are exactly zero."""

    def __init__(self, shape: tuple[int, ...], alpha: float, l1: float, l2: float, beta: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(shape), np.zeros(shape)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[..., at], self.n[..., at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        n = self.n[..., at]
        grown = n + gradient**2
        self.z[..., at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[..., at] = grown
