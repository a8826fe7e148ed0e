"""Vectors as whole numbers, so that products and distances are exact and equal
on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256
#: Vectors of integers this long or longer have products beyond 64 bits.
LONGEST = 2.0**28


def integer_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """``rows`` with ``vector`` in place of ``vector_col``: ``floor(256 * x)`` of
    every component.  Also the length of the vectors and their number.

    Left out are vectors that are NULL or empty, hold NULL or non-finite
    components, are 2**20 or longer (their products leave the range of 64 bits),
    or have another number of components than most.
    """
    x = F.col(vector_col).cast("array<double>")
    square = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v * float(STEPS**2))
    # NULL and NaN components make the sum NULL or NaN, which is no smaller than the limit.
    kept = rows.filter(square < LONGEST**2)
    sizes = kept.groupBy(F.size(vector_col).alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    size, count = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    whole = F.transform(x, lambda v: F.floor(v * STEPS))
    others = [c for c in rows.columns if c != vector_col]
    return kept.filter(F.size(vector_col) == (size or -1)).select(*others, whole.alias("vector")), size, count


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of integers per vector of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
