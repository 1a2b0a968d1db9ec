"""Running counts over a stream: words of log lines, hashtags of posts, post languages.

Counts are a stateful streaming aggregation. Its state, which lives in the checkpoint and never
expires, is the running total itself: ``current_counts`` reads it there, so nothing else has to
be kept, however many batches there are. Each micro-batch emits the keys that it changed. On a
cluster, pair it with the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
so that large key sets spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import words
from murmuration.operators.posts import hashtag_rows
from murmuration.storage import state_reader
from murmuration.streaming.sinks import BatchFn, discard, start

LIVE = {"processingTime": "2 seconds"}


def running_counts(keys: DataFrame, key: str, checkpoint: str, trigger: dict = LIVE, name: str | None = None, updates: BatchFn | None = None):
    """Start a running count per ``key`` of a stream; ``updates`` gets the changed totals (key, cnt) of every batch."""
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    return start(counts, updates or discard, checkpoint, trigger, name, mode="update")


def word_stream(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per word of each line (see ``functions.text.words``)."""
    return lines.select(F.explode(words(text)).alias("word"))


def hashtag_stream(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence of each delivered post row (copies count again)."""
    return hashtag_rows(posts, distinct=False).select("tag")


def current_counts(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """Totals after the batches finished so far: (key, cnt)."""
    return state_reader(spark, checkpoint).select(F.col(f"key.{key}").alias(key), F.col("value.count").alias("cnt"))
