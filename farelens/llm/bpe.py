"""Byte-level BPE encoding and decoding with ranks read from a vocabulary file.

Merging picks the lowest-ranked adjacent pair again and again.  The pairs wait
in buckets by rank; a bitmap of the filled buckets, with bitmaps of its words
above it, finds the lowest one by a find-first-set per level.  Symbols form a
linked list, and entries whose pair has changed since are skipped.  All distinct
pre-tokens of a batch share one queue, so that a bucket's merges are made
together, and very long runs of letters or symbols are no hazard.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.pieces import cut_at_spaces, cut_punctuation, in_parts, placed
from farelens.sources.tables import table_path

# How a text is split before merging; no token spans two matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Where a space after white space is not the last of its run, a split in front
# of it could cut a match in two.
_LONG_GAP = re.compile(r"\s (?:\s|\Z)")


NONE = 1 << 30
REMEMBERED = 1_000_000


class RankQueue:
    """Positions by merge rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = (ranks + 63) // 64
            self.levels.append([0] * ranks)

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        ends = [*(np.flatnonzero(np.diff(ranks)) + 1).tolist(), int(np.searchsorted(ranks, NONE))]
        start = 0
        for end in ends:
            if end <= start or ranks[start] >= NONE:
                break
            rank = at = int(ranks[start])
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[start:end])
            else:
                self.buckets[rank] = [positions[start:end]]
                for level in self.levels:
                    filled = level[at >> 6]
                    level[at >> 6] = filled | 1 << (at & 63)
                    if filled:
                        break
                    at >>= 6
            start = end

    def pop(self) -> tuple[int, np.ndarray]:
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] ^= 1 << (at & 63)
            if level[at >> 6]:
                break
            at >>= 6
        bucket = self.buckets.pop(rank)
        found = np.sort(np.concatenate(bucket))
        return rank, found[np.concatenate(([True], found[1:] != found[:-1]))]


class ByteBpe:
    """Encoder and decoder for one table of ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT)
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.queue = RankQueue(max(ranks.values()) + 1)
        pairs = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.opens = np.zeros(len(self.tokens), bool)  # tokens that can merge on at a lower rank than their own
        for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.opens[side[self.merged < side]] = True
        self.words: dict[str, bytes] = {}  # ids of pre-tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the merged pairs; ``NONE`` for pairs that do not merge."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each pre-token."""
        sizes = np.array([len(w) for w in words], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes + 1)  # each word is followed by a gap
        symbol = np.full(len(owner) + 2, -1, np.int64)
        filled = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)), sizes) + 1
        symbol[filled] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.concatenate(([-1], owner, [-1]))
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        after[-1], before[0] = len(symbol) - 1, 0
        pending = self._rank(symbol, symbol[after])
        self.queue.push(filled, pending[filled])
        while self.queue.buckets:
            rank, at = self.queue.pop()
            at = at[pending[at] == rank]  # skip pairs that have changed since
            if len(at) > 1:  # of overlapping pairs take every second, from the left
                number = np.arange(len(at))
                first = np.concatenate(([True], after[at[:-1]] != at[1:]))
                at = at[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]
            if len(at) > 1 and self.opens[rank]:
                # Where a merge opens the way to a lower rank, the rest of its word has to wait.
                made = np.full(len(at), rank)
                opened = np.minimum(self._rank(symbol[before[at]], made), self._rank(made, symbol[after[after[at]]])) < rank
                if opened.any() or self._rank(made[:1], made[:1])[0] < rank:
                    same = np.concatenate(([False], owner[at[1:]] == owner[at[:-1]]))
                    self.queue.push(at[same], made[same])
                    at = at[~same]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone], pending[gone] = rank, -1, NONE
            after[at] = after[gone]
            before[after[at]] = at
            changed = np.concatenate((at, before[at]))
            pending[changed] = self._rank(symbol[changed], symbol[after[changed]])
            self.queue.push(changed, pending[changed])
        left = symbol >= 0
        ids = symbol[left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner[left], minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def matches(self, piece: str) -> list[str]:
        """Matches of the split pattern in a space and the piece after it."""
        word, end = cut_punctuation(piece)
        if end:
            return [" " + word, end]
        return [" " + piece] if piece.isalpha() else self.split.findall(" " + piece)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text.  Texts are cut at their spaces, which is where matches
        of the split pattern start, so that each recurring piece is split once."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        whole = {i: self.split.findall(text) for i, text in enumerate(texts.to_pylist()) if _LONG_GAP.search(text)}
        pieces, numbers, first = cut_at_spaces(pc.if_else(pa.array([i in whole for i in range(len(texts))], pa.bool_()), "", texts))
        # The first piece of a text has no space in front.
        opening, numbers[first[:-1]] = np.unique(numbers[first[:-1]], return_inverse=True)
        numbers[first[:-1]] += len(pieces)
        found = [*map(self.matches, pieces), *(self.split.findall(pieces[i]) for i in opening.tolist())]
        new = list(set().union(*found, *whole.values()).difference(self.words))
        self.words.update(zip(new, self.merge([w.encode("utf-8") for w in new])))

        def ids(words: list[str]) -> bytes:
            return self.words[words[0]] if len(words) == 1 else b"".join([self.words[word] for word in words])

        rows = placed(list(map(ids, found)), numbers, first)
        for i, words in whole.items():
            rows[i] = np.frombuffer(ids(words), "<u4")
        return rows

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; NULL for NULL."""
        tokens = self.tokens.take(rows.flatten())
        if tokens.null_count:
            raise ValueError("ids outside the vocabulary")
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False))))
        counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
        data = tokens.buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), data])
        return pc.if_else(rows.is_valid(), texts, None)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


_READY: dict[int, ByteBpe] = {}


def _ready(ranks: dict[bytes, int]) -> ByteBpe:
    """The codec of this vocabulary, kept with its remembered pieces while the
    Python worker lives."""
    key = hash(frozenset(ranks.items()))
    if key not in _READY:
        _READY.clear()
        _READY[key] = ByteBpe(ranks)
    return _READY[key]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Array of the text's token ids; a NULL text has none."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        codec = _ready(ranks)
        rows = [ids for part in in_parts(texts) for ids in codec.encode(part)]
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint32), *rows]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for; NULL for NULL."""

    @F.arrow_udf(T.BinaryType())
    def text(rows: pa.Array) -> pa.Array:
        return _ready(ranks).decode(rows)

    return text(ids)


def token_digests(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document the number of its tokens, a digest of their ids and one of
    the bytes they decode to, for comparing tokenised corpora."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    decoded = docs.withColumn("decoded", decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
