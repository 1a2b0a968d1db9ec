"""The operators of this package applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import (
    bpe_encoding,
    conversation_tree,
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    line_frequency,
    ngram_join,
    packing,
    personal_data,
    toxicity,
    url_filter,
    vector_codes,
)
from murmuration.sources.tables import read_table

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
"""Host, start of the path, verdict."""


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its URL's host and path, the rule that decides, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def duplicate_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_join.duplicate_groups(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has, and which those are."""
    return line_dedup.delete_repeated_blocks(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    judged = line_frequency.judge_documents(read_table(spark, tables_dir, "documents"))
    return judged.drop("version").withColumn("removed_lines", F.size("removed_lines").cast("bigint"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in documents."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the table of labels."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from a sample of them."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"))


def personal_data_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, numbers and accounts in every document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to."""
    encoded = bpe_encoding.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), decoded=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of eight numbers for every embedding, its error, and the errors of each label."""
    return vector_codes.code_summary(vector_codes.code_vectors(read_table(spark, tables_dir, "embeddings")))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix tree of the conversations, each rebuilt on the start of another one."""
    return conversation_tree.prefix_tree(read_table(spark, tables_dir, "conversations"))
