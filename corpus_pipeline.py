"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)``; all but the last return
the documents that stay, with their columns, and the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm import exact_dedup, jobs, language, packing, simhash
from tally.sources.snapshots import fresh_folder, write_snapshot
from tally.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_content("word_bpe_49k.json"), capacity=jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; each result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
