"""Keyed upserts replace rows by key (NULL matching NULL), rewrite only the
buckets a batch touches, and give the same table when a batch is replayed."""

from __future__ import annotations

import os

from farelens.sources.sinks import read_pointer
from farelens.streaming.sinks import read_keyed, upsert

SCHEMA = "k string, n bigint"


def _table(spark, path):
    rows = [tuple(r) for r in read_keyed(spark, path).select("k", "n").collect()]
    return sorted(rows, key=lambda t: (t[0] is None, t[0] or "", t[1]))


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "keyed")
    upsert(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], SCHEMA), path, ["k"], buckets=4)
    second = spark.createDataFrame([("b", 2), (None, 2), ("c", 1)], SCHEMA)
    upsert(second, path, ["k"], buckets=4)
    expected = [("a", 1), ("b", 2), ("c", 1), (None, 2)]
    assert _table(spark, path) == expected
    upsert(second, path, ["k"], buckets=4)
    assert _table(spark, path) == expected


def test_batch_touching_one_bucket_keeps_other_folders(spark, scratch):
    path = os.path.join(scratch, "keyed")
    rows = [(f"k{i}", i) for i in range(40)]
    upsert(spark.createDataFrame(rows, SCHEMA), path, ["k"], buckets=8)
    before = read_pointer(spark, os.path.join(path, "_buckets")).collect()
    upsert(spark.createDataFrame([("k3", 100)], SCHEMA), path, ["k"], buckets=8)
    after = {r.bucket: r.folder for r in read_pointer(spark, os.path.join(path, "_buckets")).collect()}
    changed = [r.bucket for r in before if after[r.bucket] != r.folder]
    assert len(changed) == 1 and len(after) == len(before)
    got = dict(read_keyed(spark, path).select("k", "n").collect())
    assert len(got) == 40 and got["k3"] == 100 and got["k4"] == 4
