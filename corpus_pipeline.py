"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet before the next stage reads it, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.llm.language import keep_known_languages
from farelens.llm.near_dedup import drop_near_duplicates
from farelens.llm.packing import pack_documents, word_tokenizer
from farelens.llm.quality import keep_good_texts
from farelens.session import written
from farelens.sources.tables import table_path


def language_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_known_languages(docs)


def quality_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop unreadable and abusive documents, judged by a model of the rated ones."""
    return keep_good_texts(docs, spark.read.parquet(table_path(base_dir, "labels")))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", language_stage),
    ("quality", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
