"""Short codes for vectors: every part of a vector is replaced by the number of
the nearest entry in that part's codebook.

Nearest entries are found by cell.  Space is cut into boxes; for each box met, a
task remembers the entries that can be nearest to some point in it, which leaves
out every entry that is farther from the whole box than another one is at most.
Only the remembered entries are compared with the parts in that box.

Codebooks are refined in rounds.  Tasks add up their own parts for each entry, so
only those sums are shuffled and only codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.integer_vectors import integer_vectors, matrix
from farelens.session import written
from farelens.sources.tables import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
CELLS_ACROSS = 8
REMEMBERED = 1 << 16

CODE = T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])


class CellMemory:
    """Nearest entries of one codebook, by remembered cells."""

    def __init__(self, book: np.ndarray):
        self.book = book
        self.side = max(1, int(np.ptp(book)) // CELLS_ACROSS)
        self.near: dict[bytes, np.ndarray] = {}

    def not_dominated(self, cells: np.ndarray) -> list[np.ndarray]:
        """Per cell, the entries that may be nearest to a point in it."""
        first = (cells * self.side)[:, None, :]
        below, above = first - self.book, self.book - (first + self.side - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return [np.flatnonzero(kept) for kept in least <= most.min(axis=1, keepdims=True)]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point, the first if several are, and its
        squared distance."""
        if len(self.near) > REMEMBERED:
            self.near.clear()
        cells = np.ascontiguousarray(points // self.side)
        names, first, cell = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        names = [name.tobytes() for name in names]
        new = [i for i, name in enumerate(names) if name not in self.near]
        if new:
            self.near.update(zip([names[i] for i in new], self.not_dominated(cells[first[new]])))
        entries = [self.near[name] for name in names]
        counts = np.array([len(e) for e in entries])
        starts = np.cumsum(counts) - counts
        tries = counts[cell]
        begins = np.cumsum(tries) - tries
        point = np.repeat(np.arange(len(points)), tries)
        entry = np.concatenate(entries)[np.arange(len(point)) + np.repeat(starts[cell] - begins, tries)]
        distances = ((points[point] - self.book[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distances, begins)
        hits = np.flatnonzero(distances == best[point])
        hits = hits[np.unique(point[hits], return_index=True)[1]]
        return entry[hits], best


def _parts(vectors: np.ndarray, width: int, parts: int) -> np.ndarray:
    """Vectors cut into parts, filled up with zeros to ``parts * width`` numbers."""
    filled = np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1])))
    return filled.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries moved to the rounded-down mean of their parts."""
    parts, entries, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memories = [CellMemory(book) for book in books]
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, points in enumerate(_parts(matrix(batch.column(0)), width, parts)):
                    entry = memories[part].nearest(points)[0]
                    np.add.at(counts[part], entry, 1)
                    np.add.at(totals[part], entry, points)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "parts": counts[part, entry]} | dict(zip(sums, totals[part, entry].T)))

    schema = ", ".join(f"{name} long" for name in ("part", "entry", "parts", *sums))
    found = rows.select("vector").mapInArrow(add_up, schema).groupBy("part", "entry").agg(
        *[F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("parts", *sums)])
    books = books.copy()
    for row in found.collect():  # at most one row per entry
        books[row["part"], row["entry"]] = [int(row[name]) // int(row["parts"]) for name in sums]
    return books


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``id_col``, ``code`` (two hex digits a part), ``error`` (squared distance to
    the coded vector), ``label_error`` (summed over equal labels, NULLs together;
    NULL beyond the range of a long) and ``codebooks_sha256`` of every vector.

    Codebooks start from the vectors with the smallest ids and hold fewer entries
    if there are fewer vectors.  An entry that no part is nearest to stays as it
    is.  Vectors that :func:`integer_vectors` leaves out have no row; one that
    cannot be cut evenly is filled up with zeros.  Repeated and NULL ids count
    once a row, NULLs last.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    rows, size, count = integer_vectors(rows, "embedding")
    if not count:
        return rows.select(F.col("id").alias(id_col), *[F.lit(None).cast(t).alias(n) for n, t in (
            ("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))])
    width = -(-size // parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.ascontiguousarray(_parts(np.array([row["vector"] for row in first], np.int64), width, parts))
    for _ in range(rounds):
        books = _refined(rows, books)
    memories = [CellMemory(book) for book in books]

    @F.arrow_udf(CODE)
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(column), parts), np.uint8), np.zeros(len(column), np.int64)
        for part, points in enumerate(_parts(matrix(column), width, parts) if len(column) else ()):
            codes[:, part], distances = memories[part].nearest(points)
            errors += distances
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)], CODE.names)

    coded = written(rows.select("id", "label", encode("vector").alias("c")).select("id", "label", "c.*"), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
