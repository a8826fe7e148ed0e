"""Threshold-scaled fingerprints of texts.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range
(and the smallest one, so that no text is left without).  Its size follows the
text's, which keeps estimates of how much of a short document lies in a long one
as good as between equals.  Fingerprints of parts merge into that of the whole
by uniting their hashes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.text_hash import window_hashes
from farelens.sources.tables import table_path

SHINGLE_BYTES = 16
FRACTION = 16
_BITS = 48

EDITS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
    T.StructField("fingerprint", T.StringType()), T.StructField("edited_fingerprint", T.StringType()),
    T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType()),
])


def sketch(text: str) -> np.ndarray:
    """Ascending 48-bit hashes of the text's kept shingles, which are runs of 16
    bytes; a shorter text is one shingle and an empty one has none."""
    hashes = window_hashes(text.encode("utf-8", "surrogatepass"), SHINGLE_BYTES) >> np.uint64(64 - _BITS)
    kept = hashes[hashes < (1 << _BITS) // FRACTION]
    return np.unique(kept) if len(kept) else hashes[hashes.argmin():][:1] if len(hashes) else hashes


def as_text(hashes: np.ndarray) -> str:
    """Six bytes per hash, smallest first, in base64."""
    return base64.b64encode(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()).decode("ascii")


def from_text(value: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(value), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (0, 2))).copy().view("<u8").ravel().astype(np.uint64)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    both = np.union1d(left, right)
    kept = both[both < (1 << _BITS) // FRACTION]
    return kept if len(kept) else both[:1]


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of ``part``'s shingles that ``whole`` has too.  Two
    fingerprints without shingles are alike; one alone is like nothing."""
    if not len(part):
        return float(not len(whole))
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part)


def _next_in_reach(docs: DataFrame) -> DataFrame:
    """Rows ``id, text`` dealt into chunks of consecutive ids.  The first row of
    every chunk is also sent, marked ``carried``, to the end of the chunk before
    it (the table's first row to the last chunk), so each row's successor lies in
    its own chunk and no task needs the whole order."""
    spark = docs.sparkSession
    rows = docs.withColumn("key", F.coalesce("id", F.lit(-(1 << 63))))
    chunks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts = rows.select("key").repartitionByRange(chunks, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("key"))
    starts = np.array(sorted(r.key for r in firsts.collect()), np.int64)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def targets(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(starts, keys, "right") - 1
        first = starts[own] == keys
        return pa.array([[c, (c - 1) % len(starts) - len(starts)] if f else [c] for c, f in zip(own.tolist(), first)], pa.list_(pa.int64()))

    sent = rows.select("*", F.explode(targets("key")).alias("to"))
    carried = F.col("to") < 0
    return sent.select("id", "text", "key", carried.alias("carried"), F.when(carried, F.col("to") + len(starts)).otherwise(F.col("to")).alias("chunk"))


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, with how much of the
    text's fingerprint lies in the copy's and in the next document's.

    The copy has the last quarter of the text's characters (rounded down)
    replaced by as many from the start of the next document by id, or all it
    has; the last document is followed by the first.  A NULL text counts as
    empty.  NULL ids come first, and rows with equal ids in order of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its successor
        for batch in batches:
            out = []
            for chunk, carried, name, text in zip(*(column.to_pylist() for column in batch.columns)):
                if held is None and carried:
                    continue  # a further copy of an id that was carried
                marks = sketch(text)
                if held is not None:
                    last, mine, own = held
                    cut = len(mine) // 4
                    edited = mine[:len(mine) - cut] + text[:cut]
                    other = sketch(edited) if cut else own
                    out.append((last, len(mine), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), as_text(own), as_text(other),
                                containment(own, other), containment(own, marks)))
                held = None if carried else (name, text, marks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*out) if out else [[]] * len(EDITS), _ARROW)], schema=_ARROW)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    dealt = _next_in_reach(rows).repartition("chunk").sortWithinPartitions("chunk", "carried", "key", "text")
    return dealt.select("chunk", "carried", "id", "text").mapInArrow(run, EDITS)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they stand an edit of a quarter."""
    return edit_likeness(spark.read.parquet(table_path(base_dir, "documents")))
