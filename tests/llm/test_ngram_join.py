"""Groups of linked documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from farelens.llm import ngram_join
from farelens.llm.ngram_join import column_blocks, linked_groups

SCHEMA = "doc_id long, text string, ngrams string, family long"


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _linked(rows, percent):
    sets = [_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((i for (i, _), other in zip(rows, group) if other == g and i is not None), default=None) for g in group}
    return [(i, len(s), ids[g]) for (i, _), s, g in zip(rows, sets, group)]


def _corpus(seed):
    """Made-up texts: crowds of copies with some words changed, cut off or added."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(2000)]
    for length in (3, 9, 11, 14, 20, 40, 150, 900):
        base = rng.choices(vocabulary, k=length)
        for _ in range(25):
            copy = list(base)
            for at in rng.sample(range(length), min(length, rng.choice((0, 0, 1, 1, 2, 3, 5, 9, 12)))):
                copy[at] = rng.choice(vocabulary)
            rows.append(" ".join(copy[:rng.choice((length, length, length - 1, length * 19 // 20))]))
    rows += ["one two", "One\ttwo", "one, two", "", " \n ", None, None, "É x y", "é x y", "É X y", "spam " * 5000, "a b c d", "x\x00y z"]
    rows += [" ".join(vocabulary) + " end", " ".join(vocabulary)]
    return list(enumerate(rows, 5))


@pytest.mark.parametrize("percent, entries", [(90, 1 << 20), (90, 2000), (80, 1 << 20)])
def test_groups_equal_brute_force(spark, monkeypatch, percent, entries):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", entries)  # with and without families cut into parts
    rows = _corpus(percent)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in linked_groups(docs, percent=percent).collect())
    assert got == sorted(_linked(rows, percent))
    assert 20 < len({g for *_, g in got}) < len(rows) - 40


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "q r s t"), (None, "a b c d"), (None, "u v w"), (None, None), (3, "Q r s t"), (3, "")]
    got = linked_groups(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(
        [(1, 2, 1), (1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 1, None), (None, 0, None), (3, 2, 1), (3, 0, 3)], key=order)


def test_empty_table(spark):
    assert linked_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_a_block():
    """Sets that differ as much as they may, of all kinds of sizes."""
    rng = np.random.default_rng(4)
    sets = []
    for size in [*range(9, 60), *range(60, 6000, 97)] * 3:
        base = rng.integers(0, 2**63, size * 2, dtype=np.uint64)
        shared = -(-9 * size // 10)
        extra = shared * 10 // 9 - size  # so that shared is 90 per cent of the union
        sets += [np.unique(base[:size]), np.unique(np.concatenate((base[:shared], base[size:size + extra])))]
    blocks = column_blocks(sets, 90)
    pairs = list(zip(sets[::2], sets[1::2], blocks[::2], blocks[1::2]))
    for a, b, x, y in pairs:
        shared = len(np.intersect1d(a, b))
        assert 100 * shared >= 90 * (len(a) + len(b) - shared)
        assert len(a) == len(b) == shared or len(np.intersect1d(x, y))
    assert not len(np.intersect1d(np.concatenate(blocks[:2]), np.concatenate(blocks[2:4])))
