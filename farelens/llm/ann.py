"""Nearest vectors by inner product with multi-index hashing.

Vectors are turned by learned rotations and reduced to the signs of their
components.  The codes are cut into 16-bit substrings, each with an index of its
own.  Codes within ``r`` bits of each other agree within ``r // parts`` bits on
at least one substring, so looking up all substring values that near finds every
code within the radius.  The radius grows until it holds enough codes, and those
are ranked by their exact inner products.

Codes tell directions apart, not lengths, so the index is cut into blocks of vectors
of nearly the same length, within which the nearest directions have the largest
products.  Every block of queries meets every block of the index in one task, which
bounds its memory; the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.tables import table_path

NEIGHBOURS = 20
QUERY_STEP = 20
SAMPLE_ROWS = 4000
ROTATIONS = 4
PART_BITS = 16
INDEX_BLOCK = 8192
QUERY_BLOCK = 4096
#: Vectors of one block differ in length by at most this factor.
LENGTH_STEP = 1.05

FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.DoubleType())])


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, not zero, all numbers finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotations(sample: np.ndarray, count: int = ROTATIONS, steps: int = 30) -> np.ndarray:
    """Rotations side by side, each fitted from its own random start so that the
    signs of the rotated sample lie close to the rotated sample itself."""
    size, out = sample.shape[1], []
    for seed in range(count):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(sample.T @ np.where(sample @ turn > 0, 1.0, -1.0))
            turn = u @ v
        out.append(turn)
    return np.concatenate(out, axis=1)


def binary_codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings."""
    bits = np.packbits(vectors @ rotations > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint16)


class MultiIndex:
    """One index per substring: its distinct values and who has which."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)
        self.parts = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, code: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows within ``parts * near + parts - 1`` bits of ``code``, which is
        as far as substrings within ``near`` bits can vouch for, and their distances."""
        found = np.zeros(len(self.codes), bool)
        for (values, row), own in zip(self.parts, code):
            found |= (np.bitwise_count(values ^ own) <= near)[row]
        rows = np.flatnonzero(found)
        bits = np.bitwise_count(self.codes[rows] ^ code.view(np.uint64)).sum(axis=1, dtype=np.uint16)
        inside = bits < len(code) * (near + 1)
        return rows[inside], bits[inside]

    def closest(self, code: np.ndarray, least: int, near: int = 0) -> tuple[np.ndarray, int]:
        """All rows within the smallest radius that holds ``least`` rows (or all
        rows), and the substring radius that took."""
        while True:
            rows, bits = self.within(code, near)
            if len(rows) >= min(least, len(self.codes)) or near >= PART_BITS:
                break
            near += 1
        if len(rows) > least:
            rows = rows[bits <= np.partition(bits, least - 1)[least - 1]]
        return rows, near


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding",
                       sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For every row where ``queries`` holds, its ``k`` nearest other rows:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id.  Rotations are learned from at most ``sample_rows`` vectors.

    Vectors that are NULL, zero or hold NULL or non-finite numbers take no part,
    nor do those without an id or of another length than most.  Rows with the
    query's id are never its neighbours; other repeats of an id count once each.
    """
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.filter(F.size("vector") == lengths["size"])
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    rotations = learn_rotations(np.stack(sample["vector"].to_numpy()))

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and indexed.num_rows:
            (names, points), (ids, base) = _matrix(asked), _matrix(indexed)
            index, near = MultiIndex(binary_codes(base, rotations)), 0
            # The nearest 20 lie within a number of codes that grows with the root of the rows.
            least = 2 * k + int(5 * math.sqrt(len(ids)))
            for name, point, code in zip(names, points, binary_codes(points, rotations)):
                found, near = index.closest(code, least, near)
                found = found[ids[found] != name]
                score = (base[found] * point).sum(axis=1)  # sums each row alike, so equal vectors tie
                best = np.lexsort((ids[found], -score))[:k]
                out["query_id"].append(np.full(len(best), name))
                out["vec_id"].append(ids[found][best])
                out["score"].append(score[best])
        return pa.table({n: np.concatenate([np.zeros(0, t), *out[n]]) for n, t in
                         (("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64))})

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # Rounded, so that vectors of length 1 do not fall on an edge.
    rows = rows.withColumn("step", F.round(F.log(F.greatest(norm, F.lit(1e-300))) / math.log(LENGTH_STEP)).cast("int"))
    steps, blocks = [], 0
    for step, count in sorted(map(tuple, rows.groupBy("step").count().collect())):  # as many as there are lengths, not rows
        steps.append((step, blocks, -(-count // INDEX_BLOCK)))
        blocks += steps[-1][2]
    steps = rows.sparkSession.createDataFrame(steps, "step int, first int, parts int")
    asking = rows.filter("asks").select("vec_id", "vector")
    query_blocks = max(1, -(-asking.count() // QUERY_BLOCK))
    place = F.xxhash64("vec_id", F.lit(1))
    left = asking.withColumn("q", F.pmod(place, F.lit(query_blocks)).cast("int")).withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.join(steps, "step").select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), (F.col("first") + F.pmod(place, F.col("parts"))).cast("int").alias("b")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth id."""
    table = spark.read.parquet(table_path(base_dir, "embeddings"))
    return nearest_neighbours(table, F.col("vec_id") % QUERY_STEP == 0)
