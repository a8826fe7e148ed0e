"""Token ids of whole columns of texts, with the pieces between spaces encoded
once and remembered.

Most pieces of a text recur.  A column is cut at its spaces and numbered piece by
piece outside of Python; only distinct pieces are looked up, and their ids are put
in place for all texts at once.  New pieces are encoded many at a time, and a word
shares its ids with the same word in front of a punctuation mark.  The memory is
emptied when full, which bounds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
TOGETHER = 1 << 23  # bytes encoded at a time
PUNCTUATION = ".,;:!?"


def in_parts(texts: pa.Array, most: int = TOGETHER) -> Iterator[pa.Array]:
    """The texts in order, NULL as empty text, in parts of about ``most`` bytes."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(edges, edges[1:]) if a < b)


def cut_at_spaces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the number of every piece in order, and for each text the
    index of its first piece (one more entry than texts)."""
    cut = pc.split_pattern(texts, " ")
    coded = cut.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), cut.offsets.to_numpy() - cut.offsets[0].as_py()


def placed(ids: list[bytes], numbers: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The 32-bit ids of each text, from those of the distinct pieces."""
    sizes = np.array([len(i) for i in ids], np.int64) // 4
    counts = sizes[numbers]
    ends = np.concatenate(([0], np.cumsum(counts)))
    source = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[numbers] - ends[:-1], counts)
    return np.split(np.frombuffer(b"".join(ids), "<u4")[source], ends[first[1:-1]])


def cut_punctuation(piece: str) -> tuple[str, str]:
    """A piece and nothing, or a word of plain letters and the punctuation after it."""
    word = piece.rstrip(PUNCTUATION)
    return (word, piece[len(word):]) if word.isalpha() and max(word) < "Ā" else (piece, "")


class PieceMemory:
    """Ids of texts.  ``encode`` must ignore the case of A-Z, drop white space and
    treat letters and the punctuation after them as independent."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self.ids: dict[str, bytes] = {}

    def join(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.ids) >= self.most:
            self.ids.clear()
        pieces, numbers, first = cut_at_spaces(pc.replace_substring(pc.ascii_lower(texts), "\n", " "))
        unknown = {piece: cut_punctuation(piece) for piece in pieces if piece not in self.ids}
        new = list({part for cut in unknown.values() for part in cut}.difference(self.ids))
        self.ids.update(zip(new, self.encode(new)))
        self.ids.update([(piece, self.ids[word] + self.ids[end]) for piece, (word, end) in unknown.items() if end])
        rows = placed([self.ids[piece] for piece in pieces], numbers, first)
        for piece in unknown:
            if len(piece) > LONGEST_REMEMBERED:
                del self.ids[piece]
        return rows
