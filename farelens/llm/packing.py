"""Packing of tokenised documents into fixed-length training sequences.

Documents are dealt to tasks at random and each task packs groups of them on
its own.  Within a group, documents longer than a sequence are cut; the pieces
are placed longest first, each into the first sequence with room for it.  A
tournament tree over the sequences' free room finds that one in logarithmic
time.  What is left in the emptiest sequences is then cut to fill the remaining
gaps, so that only the last sequence of a group needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from farelens.llm.pieces import PieceMemory, in_parts
from farelens.sources.tables import table_path

SEQUENCE = 2048
END_OF_DOCUMENT = 1
GROUP_TOKENS = 1 << 22
#: A character that stands between pieces encoded in one go, and how many these are.
MARK = "\N{FACE WITH TEARS OF JOY}"
JOINED = 200

PIECES = T.StructType([T.StructField(n, T.LongType()) for n in
                       ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


class RoomTree:
    """Tournament tree of the free room of sequences: every inner node holds
    the larger room of its two children."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(count - 1, 0).bit_length()
        self.rooms = [room] * (2 * self.leaves)

    def first_with(self, length: int) -> int:
        """The first sequence with room for ``length``."""
        node = 1
        while node < self.leaves:
            node *= 2
            node += self.rooms[node] < length
        return node - self.leaves

    def take(self, sequence: int, length: int) -> None:
        node = sequence + self.leaves
        self.rooms[node] -= length
        while node > 1:
            node //= 2
            larger = max(self.rooms[2 * node], self.rooms[2 * node + 1])
            if self.rooms[node] == larger:
                break
            self.rooms[node] = larger


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(item, start, length)`` pieces that hold every item whole
    or cut; no sequence exceeds ``capacity`` and at most the last has room left."""
    full = [[(i, s, capacity)] for i, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    rest = sorted(((n % capacity, i) for i, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    if not rest:
        return full
    # Longest first leaves at most one sequence half empty or emptier.
    count = 2 * sum(n for n, _ in rest) // capacity + 2
    tree, packed = RoomTree(count, capacity), [[] for _ in range(count)]
    for n, i in rest:
        at = tree.first_with(n)
        tree.take(at, n)
        packed[at].append((i, lengths[i] - n, n))
    packed = [s for s in packed if s]
    rooms = [capacity - sum(p[2] for p in s) for s in packed]
    order = sorted(range(len(packed)), key=lambda s: (rooms[s], s))
    low, high = 0, len(order) - 1
    while low < high:  # the emptiest sequence fills the gaps of the fullest
        gap, giver = order[low], packed[order[high]]
        if not rooms[gap]:
            low += 1
        elif not giver:
            high -= 1
        else:
            i, start, n = giver.pop()
            moved = min(n, rooms[gap])
            packed[gap].append((i, start + n - moved, moved))
            rooms[gap] -= moved
            rooms[order[high]] += moved
            if moved < n:
                giver.append((i, start, n - moved))
    return full + [s for s in (packed[k] for k in order) if s]


def piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encoder of many pieces at once, which costs a third of one call a piece.

    Pieces are joined with ``MARK`` as a word between them and told apart by its
    id.  Pieces that hold the mark, or all if it is not one token, are encoded
    one by one.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(pieces: list[str]) -> list[bytes]:
        ids = {}
        plain = [p for p in pieces if MARK not in p] if len(mark) == 1 else []
        groups = [plain[at:at + JOINED] for at in range(0, len(plain), JOINED)]
        for group, found in zip(groups, tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)):
            found = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(found == mark[0]).tolist()
            data = found.tobytes()
            ids.update((piece, data[4 * a:4 * b]) for piece, a, b in zip(group, [0, *(e + 1 for e in ends)], [*ends, len(found)]))
        for piece in pieces:
            if piece not in ids:
                ids[piece] = np.array(tokenizer.encode(piece, add_special_tokens=False).ids, np.uint32).tobytes()
        return [ids[piece] for piece in pieces]

    return encode


_MEMORIES: dict[str, PieceMemory] = {}


def _memory(tokenizer_json: str) -> PieceMemory:
    """The memory of this tokenizer, kept while the Python worker lives."""
    if tokenizer_json not in _MEMORIES:
        _MEMORIES.clear()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        _MEMORIES[tokenizer_json] = PieceMemory(piece_encoder(tokenizer))
    return _MEMORIES[tokenizer_json]


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document (columns of ``PIECES``).

    A document's ids are its tokens and one end-of-document id, so a NULL or
    empty text has one id.  ``start`` counts the document's ids before the
    piece, ``offset`` those before it in its sequence.  Rows that repeat an id
    are packed as documents of their own.

    The tokenizer must ignore case, drop white space and split letters from
    punctuation, which makes words independent of what stands around them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(tokenizer_json)
        end = np.array([END_OF_DOCUMENT], np.uint32)
        sequence = TaskContext.get().partitionId() << 40
        names, held, tokens = [], [], 0

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in PIECES]
            for pieces in pack([len(h) for h in held], capacity):
                offset = 0
                for i, start, n in pieces:
                    crc = zlib.crc32(held[i][start:start + n].astype("<u4").tobytes())
                    for column, value in zip(columns, (names[i], start, n, crc, len(held[i]), sequence, offset)):
                        column.append(value)
                    offset += n
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES.fieldNames())

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in in_parts(batch.column(1)):
                for found in memory.join(texts):
                    held.append(np.concatenate((found, end)))
                    names.append(next(ids))
                    tokens += len(held[-1])
                    if tokens >= group_tokens:
                        yield placed()
                        names, held, tokens = [], [], 0
        if held:
            yield placed()

    order = F.xxhash64(F.lit(2048), id_col, F.length(text_col))
    dealt = (docs.select(F.col(id_col).cast("long"), F.col(text_col), order.alias("__order"))
             .repartition("__order").sortWithinPartitions("__order", id_col, text_col))
    return dealt.drop("__order").mapInArrow(run, PIECES)


def word_tokenizer(folder: str | None = None) -> str:
    """The packing vocabulary, read where the job starts and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")), word_tokenizer())
