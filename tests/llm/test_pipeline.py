"""The corpus pipeline from raw documents to packed sequences."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farelens.llm.packing import word_tokenizer


def test_whole_run(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf01).toPandas()
    kept = {r.doc_id: r.text for r in docs.join(spark.createDataFrame([(int(i),) for i in packed["doc_id"].unique()], "doc_id long"), "doc_id").collect()}
    assert 0.3 * docs.count() < len(kept) < docs.count()
    assert len(set(kept.values())) == len(kept)
    assert all(any(c.isalpha() for c in text) for text in kept.values())

    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    good = {r.doc_id for r in labels.filter("quality = 1 and toxic = 0").collect()}
    unreadable = {r.doc_id for r in labels.filter("quality = 0").collect()}
    assert len(unreadable & set(kept)) < 0.05 * len(unreadable)
    texts = docs.filter(F.col("doc_id").isin(sorted(good))).select("text").distinct().count()
    assert len(good & set(kept)) > 0.5 * texts

    sequences = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (packed["offset"] == sequences["length"].cumsum() - packed["length"]).all()
    assert sequences["length"].sum().max() <= 2048
    sizes = packed.groupby("doc_id")["length"].sum()
    tokenizer = Tokenizer.from_str(word_tokenizer())
    for doc_id in sorted(kept)[:100]:
        assert sizes[doc_id] == len(tokenizer.encode(kept[doc_id], add_special_tokens=False).ids) + 1
