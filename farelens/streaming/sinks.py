"""Streaming sinks: append-only parquet tables and keyed upserts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.sources.sinks import read_pointer, write_parquet, write_pointer


def start_append(df: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append the stream to a parquet table; the file sink's commit log and
    the checkpoint make each micro-batch land exactly once."""
    writer = df.writeStream.format("parquet").option("path", table_dir).option(
        "checkpointLocation", checkpoint_dir).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


BUCKET = "__bucket"


def _pointers(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Live folder of each bucket of a keyed table (at most one row per bucket)."""
    pointer = read_pointer(spark, f"{table_dir.rstrip('/')}/_buckets")
    return {r.bucket: r.folder for r in pointer.collect()} if pointer is not None else {}


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live rows of a keyed table written by ``upsert``."""
    folders = sorted(_pointers(spark, table_dir).values())
    if not folders:
        raise FileNotFoundError(f"no published buckets under {table_dir}")
    return spark.read.parquet(*folders)


def upsert(batch: DataFrame, table_dir: str, keys: Sequence[str], buckets: int = 64) -> None:
    """Replace the rows of ``keys`` present in ``batch`` (NULL keys match
    NULL) and insert the new ones.

    The table is split into ``buckets`` by a hash of the keys, and a batch
    rewrites only the buckets it touches: their live rows are merged with the
    batch and written as new bucket folders, then the pointer table names the
    new folders.  A batch's cost follows the buckets it touches, not the
    whole table.  Replaying a micro-batch after a failure writes the same
    rows again, so the upsert is idempotent.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    tagged = batch.withColumn(BUCKET, bucket)
    touched = sorted(r[0] for r in tagged.select(BUCKET).distinct().collect())
    if not touched:
        return
    pointers = _pointers(spark, table_dir)
    live = [pointers[b] for b in touched if b in pointers]
    merged = tagged
    if live:
        current = spark.read.parquet(*live).withColumn(BUCKET, bucket)
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(tagged[k])
            cond = c if cond is None else cond & c
        merged = current.join(tagged, cond, "left_anti").unionByName(tagged)
    folder = f"{table_dir.rstrip('/')}/v={uuid.uuid4().hex}"
    write_parquet(merged, folder, (BUCKET,))
    pointers.update({b: f"{folder}/{BUCKET}={b}" for b in touched})
    table = spark.createDataFrame(sorted(pointers.items()), "bucket int, folder string")
    write_pointer(table, f"{table_dir.rstrip('/')}/_buckets")


def start_upsert(df: DataFrame, table_dir: str, checkpoint_dir: str, keys: Sequence[str],
                 available_now: bool = True) -> StreamingQuery:
    """Run an update-mode stream whose changed rows are upserted by ``keys``."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _: upsert(batch, table_dir, keys))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


