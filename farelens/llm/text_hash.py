"""Vectorised hashing of the words of a column of texts.

A word is a run of ASCII letters, digits and non-ASCII characters of the
lower-cased text.  Words are hashed from prefix sums of a polynomial over the
bytes, a block of the column at a time, so there is no Python loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_CASELESS_VALUES = np.array([_BYTE_VALUES[b + 32 if 65 <= b <= 90 else b] for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES["up"]) < n:
        size = max(n, BLOCK + 1)
        _TABLES.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _TABLES["up"], _TABLES["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column and the offsets of its texts; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first
    word (one more entry than texts)."""
    return _run_hashes(pc.utf8_lower(texts), _IS_WORD, _BYTE_VALUES)


def spaced_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for words of another kind: whatever stands between ASCII white
    space, with A-Z read as a-z."""
    return _run_hashes(texts, _NOT_SPACE, _CASELESS_VALUES)


def _run_hashes(texts: pa.Array, is_word: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, cuts = 0, np.unique(offsets)
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):  # end the block where no word is cut
            gaps = np.flatnonzero(~is_word[data[at:end]])
            border = cuts[np.searchsorted(cuts, end, "right") - 1]
            end = max(at + gaps[-1] + 1 if len(gaps) else at, border)
            while end <= at:  # one word fills the block: go on to where it ends
                ahead = at + BLOCK * 2
                gaps = np.flatnonzero(~is_word[data[at:ahead]])
                border = cuts[np.searchsorted(cuts, at, "right")]
                end = min(at + gaps[0] + 1 if len(gaps) else len(data), border)
        part = data[at:end]
        up, down = _tables(len(part))
        word = np.concatenate(([False], is_word[part], [False]))
        first, last = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
        inner = cuts[np.searchsorted(cuts, at, "right"):np.searchsorted(cuts, end, "left")] - at
        joined = inner[word[inner] & word[inner + 1]]  # texts that meet without a gap
        first[joined] = last[joined] = True
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[part] * up[:len(part)], dtype=np.uint64)))
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + at)
        at = end
    where = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(where, offsets, "left")


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words of one text; of all its words
    together if it has fewer; none if it has none."""
    n = min(size, len(words))
    if not n:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mix(out)


def window_hashes(data: bytes, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` bytes; of all bytes if there are fewer."""
    if not data:
        return np.zeros(0, np.uint64)
    size = min(size, len(data))
    out = [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - size + 1, BLOCK - size):
        part = np.frombuffer(data, np.uint8)[at:at + BLOCK - 1]
        up, down = _tables(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[part] * up[:len(part)], dtype=np.uint64)))
        out.append(mix((sums[size:] - sums[:-size]) * down[:len(part) - size + 1]))
    return np.concatenate(out)
