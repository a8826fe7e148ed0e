"""Hard negatives and vector codes against brute force over all rows."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.llm import hard_negatives as mining
from farelens.llm.vector_codes import CellMemory, compress_vectors, embedding_codes

SCHEMA = "vec_id long, embedding array<double>, label string, anchor_id long, vector string"


def _whole(vector):
    return [int(np.floor(x * 256)) for x in vector]


def _vectors(seed, count, size=16):
    """Made-up vectors around three centres, with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(3, size))
    rows = []
    for i in range(count):
        group = int(rng.integers(3))
        rows.append((i, (centres[group] * rng.uniform(0.3, 2) + rng.normal(size=size) * 0.4).tolist(), "abc"[group], 1, "x"))
    rows += [(1000 + i, rows[5][1], label, 1, "x") for i, label in enumerate("aabbc")]  # ties
    rows += [(2000, None, "a", 1, "x"), (2001, [None] * size, "a", 1, "x"), (2002, [float("nan")] + [0.0] * (size - 1), "b", 1, "x"),
             (2003, [float("inf")] * size, "b", 1, "x"), (2004, [0.0] * size, "a", 1, "x"), (2005, [1.0], "a", 1, "x"),
             (2006, [], "a", 1, "x"), (2007, rows[3][1], None, 1, "x"), (2010, [900.0] * size, "c", 1, "x"), (None, rows[7][1], "c", 1, "x")]
    return rows


def _usable(rows, size=16):
    return [(i, _whole(v), label) for i, v, label, *_ in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]


def _hard_negatives(rows, step):
    rows, out = [r for r in rows if r[0] is not None and r[2] is not None], set()
    for i, a, label in rows:
        if i % step == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, v)), j, other == label) for j, v, other in rows if j != i)
            for score, positive, _ in [s for s in scored if s[2]][:5]:
                fit = [(j, s) for s, j, same in scored if not same and -30 * score <= -100 * s <= -90 * score][:10]
                out |= {(i, positive, rank, j, -score, -s) for rank, (j, s) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("tree", [512, 3])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree):
    monkeypatch.setattr(mining, "TREE_ANCHORS", tree)
    monkeypatch.setattr(mining, "ROW_BLOCK", 100)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 30)
    rows = _vectors(3, 400)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.collect()]
    want = _hard_negatives(_usable(rows), 5)
    assert len(got) == len(want) > 500
    assert set(got) == want


def test_most_candidates_are_bounded_away():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 32)) * 500
    points = np.floor(np.repeat(centres, 40, axis=0) + rng.normal(size=(320, 32)) * 20).astype(np.int64)
    exact = points @ points.T
    scored = 0
    for anchor, near, scores in mining.scores_along_tree(points, points, lambda a, low, high: high >= 0.9 * exact[a, a]):
        assert (scores == exact[anchor, near]).all()
        assert set(np.flatnonzero(exact[anchor] >= 0.9 * exact[anchor, anchor])) <= set(near)
        scored += len(near)
    assert scored < 0.3 * len(points) ** 2


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, "a", 1, "x")], [(100, [1.0, 2.0], None, 1, "x")]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert mining.hard_negatives(table, F.col("vec_id") % 100 == 0).count() == 0
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def _codes(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.array([r[1] for r in rows])
    points = np.pad(points, ((0, 0), (0, -points.shape[1] % parts))).reshape(len(rows), parts, -1)
    books = points[:entries].copy()

    def nearest():
        distances = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                mine = points[codes[:, part] == entry, part]
                books[entry, part] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    codes, errors = nearest()
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel().tolist()).encode()).hexdigest()
    totals = pd.Series(errors.sum(axis=1)).groupby([str(r[2]) for r in rows]).sum()
    return sorted((r[0] if r[0] is not None else -1, "".join(f"{c:02x}" for c in code), int(e.sum()), int(totals[str(r[2])]), digest)
                  for r, code, e in zip(rows, codes, errors))


@pytest.mark.parametrize("count, parts", [(300, 4), (300, 5), (20, 4)])
def test_codes_equal_brute_force(spark, count, parts):
    rows = _vectors(7, count)
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=parts).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in got) == _codes(_usable(rows), parts, 64, 2)


def test_codes_of_the_embeddings(spark, sf01):
    table = pd.read_parquet(os.path.join(sf01, "embeddings.parquet"))
    want = _codes([(int(i), _whole(v), label) for i, v, label in zip(table.vec_id, table.embedding, table.label)], 16, 64, 2)
    assert sorted(tuple(r) for r in embedding_codes(spark, sf01).collect()) == want


def test_cell_memory_is_emptied_when_full(monkeypatch):
    monkeypatch.setattr("farelens.llm.vector_codes.REMEMBERED", 10)
    rng = np.random.default_rng(2)
    book = rng.integers(-100, 100, (9, 3))
    memory = CellMemory(book)
    for _ in range(5):
        points = rng.integers(-300, 300, (50, 3))
        distances = ((points[:, None] - book) ** 2).sum(axis=2)
        entry, best = memory.nearest(points)
        assert (entry == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
        assert len(memory.near) <= 60
