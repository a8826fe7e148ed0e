"""Near-duplicate groups against brute force over all pairs."""

import os
import random
import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farelens.llm import near_dedup
from farelens.llm.text_hash import mix, window_hashes, word_hashes


def _weights(text):
    words = re.findall(r"[^\W_]+", text.lower())
    size = min(5, len(words))
    counts = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else {}
    return {k: 1 + log(n) for k, n in counts.items()}


def _classes(rows, similarity=0.8):
    """Smallest id of each row's group by comparing all pairs of texts."""
    group, sets = {i: i for i, _ in rows}, {i: _weights(t) for i, t in rows}
    for i, a in rows:
        for j, b in rows:
            if i < j:
                x, y = sets[i], sets[j]
                shared = sum(min(x[k], y[k]) for k in x if k in y)
                union = sum(x.values()) + sum(y.values()) - shared
                if a == b or union and shared / union >= similarity:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
    return group


def _corpus():
    """Made-up texts: chains and crowds of copies with a few words changed."""
    rng, rows = random.Random(5), []
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choices(vocabulary, k=150)
    for _ in range(60):  # a crowd around one text, some of it too far away to be linked
        copy = list(base)
        for at in rng.sample(range(150), rng.choice((0, 1, 2, 3, 6, 10))):
            copy[at] = rng.choice(vocabulary)
        rows.append(" ".join(copy))
    for _ in range(15):
        rows.append(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))))
    rows += ["one two", "one two", "One, two!", "", "", "!!", "spam " * 4000, "spam " * 4000 + "egg"]
    return list(enumerate(rows))


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = _corpus()
    want = _classes(rows)
    docs = spark.createDataFrame([(i, t, "x", b"y") for i, t in rows], "doc_id long, text string, key string, bucket binary")
    for crowd in (32, 3):  # with few and with many buckets held to be crowded
        monkeypatch.setattr(near_dedup, "CROWD", crowd)
        got = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect()}
        sizes = Counter(want.values())
        assert got == {i: (g, sizes[g]) for i, g in want.items()}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c"), (3, None), (3, None), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs)
    assert got.count() == 8
    assert got.filter("class_size = 4 and class_id = 2").count() == 4
    assert near_dedup.drop_near_duplicates(docs).count() == 5
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_or_none_stay_apart(spark):
    rows = [(1, "red apples"), (1, "green pears"), (1, "green pears"), (None, "blue plums"), (None, "ripe figs"), (None, "ripe figs"), (2, "ripe figs")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("blue plums", None), ("green pears", 1), ("red apples", 1), ("ripe figs", 2)]
    groups = Counter((r.class_key, r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect())
    assert sorted(groups.values()) == [1, 1, 2, 3] and all(size == n for (_, _, size), n in groups.items())
    assert len({key for key, _, _ in groups}) == 4


def test_signatures_estimate_weighted_similarity():
    base = np.arange(400, dtype=np.uint64)
    agree = []
    for k in range(40):
        e = mix(base + np.uint64(1000 * k))
        both = near_dedup.dart_signatures(np.concatenate((e, e)), np.concatenate((np.full(400, 1.5), np.full(400, 1.2))), np.array([400, 400]), 120)
        agree.append((both[0] == both[1]).mean())
    assert abs(np.mean(agree) - 0.8) < 0.02


def test_word_hashes_do_not_depend_on_the_column():
    texts = ["Hello world, foo", "foo", "", None, "é-à b", "x" * 600_000 + " foo", "tail foo", "foo"]
    flat, first = word_hashes(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, first, first[1:]):
        assert (flat[a:b] == word_hashes(pa.array([text], pa.string()))[0]).all()
    data = os.urandom(600_000)
    hashes = window_hashes(data, 16)
    assert len(hashes) == len(data) - 15
    assert all(hashes[i] == window_hashes(data[i:i + 16], 16)[0] for i in range(262_100, 262_150))
