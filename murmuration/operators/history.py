"""One row per post out of all that was ever captured or delivered, kept in a stored table.

A merge never changes what is there: it writes a new version beside the earlier ones, and
readers take the newest that is complete. So a merge that fails leaves the history as it was, and
one that is repeated gives the same rows again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.streaming.sinks import read_batches

VALUES = ["created_at", "text", "user_id", "user_name", "user_lang", "repost_count", "origin"]
PRECEDENCE = ["live", "batch_ms", "line"]
"""Live records go before archived ones, then the latest capture, then the last line in code-point order."""
HISTORY = (
    "post_id bigint, created_at timestamp, text string, user_id bigint, user_name string, user_lang string, "
    "repost_count int, origin string, live boolean, batch_ms bigint, line string, version bigint"
)


def archived_records(captured: DataFrame) -> DataFrame:
    """Records of parsed capture lines (with their ``line``); those without an id are set aside."""
    return captured.where("id is not null").select(
        F.col("id").alias("post_id"), *VALUES[:-1], F.lit("archive").alias("origin"), F.lit(False).alias("live"), "batch_ms", "line"
    )


def live_records(posts: DataFrame) -> DataFrame:
    """Records of delivered posts."""
    user = [F.col(f"user.{c}").alias(f"user_{name}") for c, name in (("id", "id"), ("name", "name"), ("lang", "lang"))]
    return posts.select(
        "post_id", "created_at", "text", *user, "repost_count", F.lit("live").alias("origin"), F.lit(True).alias("live"),
        F.lit(None).cast("bigint").alias("batch_ms"), F.lit(None).cast("string").alias("line"),
    )


def first_by_precedence(records: DataFrame) -> DataFrame:
    """One whole record per ``post_id``; nothing is filled in from others."""
    order = F.struct(*PRECEDENCE)
    best = records.groupBy("post_id").agg(F.max_by(F.struct(*VALUES, *PRECEDENCE), order).alias("of"))
    return best.select("post_id", "of.*")


def merge_history(records: DataFrame, table: str) -> DataFrame:
    """Merge ``records`` into the history stored under ``table`` and return the new version."""
    spark = records.sparkSession
    stored = read_batches(spark, table, HISTORY)
    newest = stored.agg(F.max("version")).first()[0]
    if newest is not None:
        records = records.unionByName(stored.where(F.col("version") == newest).drop("version"))
    version = max(time.time_ns() // 1000, (newest or 0) + 1)
    first_by_precedence(records).write.parquet(f"{table}/version={version}")
    return read_history(spark, table, version)


def read_history(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The posts of one version of the history, by default the newest."""
    stored = read_batches(spark, table, HISTORY)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version).select("post_id", *VALUES)
