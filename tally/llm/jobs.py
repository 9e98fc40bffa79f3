"""The operators applied to the tables of a data folder: each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    bpe,
    contamination,
    exact_dedup,
    language,
    main_text,
    neighbours,
    packing,
    ppm,
    simhash,
    spelling,
    unigrams,
    url_rules,
    word_pieces,
)
from tally.sources.tables import table_path

SEQUENCE_TOKENS = 4096
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _id_bucket(buckets: int) -> Column:
    """A document's place in a fixed split of the ids, by CRC-32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def tokenizer_content(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, from ``folder`` or the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its url and those of its aliases."""
    pages = _read(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge(pages.select("page_id", "url"), rules, url_rules.page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and group of near-duplicates."""
    groups = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name one."""
    docs = _read(spark, data_dir, "documents")
    held_out = _id_bucket(3) == 1
    model = language.fit(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    content = tokenizer_content("byte_bpe_50k.json")
    docs = _read(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), content).alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("trip.text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document, for a budget of tokens before any text is encoded."""
    first, later = bpe.word_pieces(tokenizer_content("byte_bpe_50k.json"))
    docs = _read(spark, data_dir, "documents")
    return docs.select("doc_id", word_pieces.piece_counts(F.col("text"), first, later).alias("n")).select("doc_id", "n.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    docs = _read(spark, data_dir, "documents")
    content = tokenizer_content("word_bpe_49k.json")
    groups = packing.group_count(docs)
    ids = docs.select("doc_id", packing.token_bytes(F.col("text"), content, end_id=2).alias("ids"))
    pieces = packing.cut(ids, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, groups, SEQUENCE_TOKENS, "doc_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the equal text that stays, white space aside."""
    return exact_dedup.duplicate_groups(_read(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, by byte contexts and by word frequencies of nine tenths of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", (_id_bucket(10) == 0).alias("held_out"))
    scored = ppm.with_scores(docs, ~F.col("held_out"))
    return unigrams.with_unigram_scores(scored, docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are passages of test items, and a digest of those items."""
    found = contamination.contaminated_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent words of all documents, rare spellings led back to common ones."""
    return spelling.variant_groups(spelling.word_counts(_read(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all of them."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
