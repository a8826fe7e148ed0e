"""Packing and BPE: exact round trips and agreement with public tokenizers."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm import bpe, packing


def _ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_tiktoken():
    ranks, rng = _ranks(), random.Random(2)
    codec, other = bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    letters = ["ab  \n\n\t '.,1½²٣éñ́語\x1c\x85 　​tsverd😀E", "aaabbcthe ing!!??--==__"]
    for turn in range(20):
        texts = ["".join(rng.choice(letters[turn % 2]) for _ in range(rng.randint(0, 30))) for _ in range(500)]
        assert [r.tolist() for r in codec.encode(pa.array(texts))] == [other.encode_ordinary(t) for t in texts]
    long = "a" * 100_000 + "the" * 20_000
    assert codec.encode(pa.array([long]))[0].tolist() == other.encode_ordinary(long)


def test_decoding_gives_the_text_back(spark, odd):
    ranks = _ranks()
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("ids", bpe.encode(F.col("text"), ranks))
    back = docs.withColumn("back", bpe.decode(F.col("ids"), ranks).cast("string"))
    assert back.filter("back <> coalesce(text, '')").count() == 0
    assert docs.filter("text is null and size(ids) <> 0").count() == 0


def test_packs_are_full_and_whole():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = [int(n) for n in rng.lognormal(5, 1.5, rng.integers(0, 400))]
        packs = packing.pack(lengths, 512)
        assert len(packs) == -(-sum(lengths) // 512)
        assert all(sum(n for _, _, n in p) <= 512 for p in packs)
        pieces = sorted(piece for p in packs for piece in p)
        ends = dict.fromkeys(range(len(lengths)), 0)
        for item, start, n in pieces:
            assert start == ends[item] and n > 0
            ends[item] += n
        assert list(ends.values()) == lengths


def test_first_fit_takes_the_first_sequence_with_room():
    tree = packing.RoomTree(5, 10)
    took = []
    for length in (7, 6, 3, 4, 5, 5, 1):
        at = tree.first_with(length)
        tree.take(at, length)
        took.append(at)
    assert took == [0, 1, 0, 1, 2, 2, 3]


def test_pieces_hold_the_documents_ids(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    tokenizer = Tokenizer.from_str(packing.word_tokenizer())
    tokenizer.encode_special_tokens = True
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    filled, seen = {}, {}
    for r in packing.pack_documents(docs, packing.word_tokenizer()).orderBy("sequence_id", "offset").collect():
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        seen[r.doc_id] = seen.get(r.doc_id, 0) + r.length
    assert seen == {k: len(v) for k, v in ids.items()} and max(filled.values()) <= 2048


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "word " * 9000)], "doc_id long, text string")
    got = packing.pack_documents(docs, packing.word_tokenizer())
    assert got.agg(F.sum("length")).first()[0] == 9004
    assert packing.pack_documents(docs.limit(0), packing.word_tokenizer()).count() == 0


def test_pieces_encoded_together_equal_single_ones():
    tokenizer = Tokenizer.from_str(packing.word_tokenizer())
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    letters = f"abcdeÉΣσ　\t'.,1½é́語😀{packing.MARK}<|endoftext|>"
    pieces = ["", packing.MARK, "İ", *{"".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(3000)}]
    want = [np.array(tokenizer.encode(p, add_special_tokens=False).ids, np.uint32).tobytes() for p in pieces]
    assert packing.piece_encoder(tokenizer)(pieces) == want


def test_remembered_pieces_equal_whole_texts():
    tokenizer = Tokenizer.from_str(packing.word_tokenizer())
    tokenizer.encode_special_tokens = True
    rng = random.Random(8)
    texts = ["", "क़, É. é, İ. ẞ! ß; It's 's. IT'S! don't. a.b., Ǆ. x́.", "Word, word. WORD! word " + "long" * 40 + "."]
    texts += ["".join(rng.choices("abIÉé́İ .,;'!s\n\t1क़", k=40)) for _ in range(2000)]
    memory = packing.PieceMemory(packing.piece_encoder(tokenizer), most=3000)
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in part]
        assert [r.tolist() for r in memory.join(pa.array(part))] == want
