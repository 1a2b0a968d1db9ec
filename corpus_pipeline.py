"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame`` over what the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.decontamination import without_benchmark
from murmuration.llm.jobs import tokenizer_file
from murmuration.llm.line_dedup import delete_repeated_blocks
from murmuration.llm.line_frequency import keep_good_documents
from murmuration.llm.ngram_join import duplicate_groups
from murmuration.llm.packing import pack_documents
from murmuration.llm.tables import stored
from murmuration.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that many documents of a host repeat."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines that an earlier document has; a document that loses all its lines goes."""
    cut = delete_repeated_blocks(docs)
    return cut.where((F.size("repeats_of") == 0) | (F.length(F.btrim("text")) > 0)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = duplicate_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1,024 tokens, ids included."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
