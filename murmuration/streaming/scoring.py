"""Labelling a live post stream with the nearest of a fixed set of cluster centres.

The centres are loaded once when the job starts and travel with each task (k x 1,000
doubles). Scoring is stateless: each micro-batch is featurised and assigned on its own,
and a row's label depends only on its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.operators import clustering as K
from murmuration.streaming.sinks import start, write_batch


def label_batch(batch: DataFrame, centers: Sequence[Sequence[float]], keep: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` with non-null text: their ``keep`` columns, text and nearest ``cluster``."""
    rows = batch.where(F.col("text").isNotNull()).select(*keep, "text")
    return K.assign_texts(rows, centers)


def cluster_labels_query(posts: DataFrame, centers: Sequence[Sequence[float]], out: str, checkpoint: str,
                         trigger: dict, name=None):
    """Start appending (post_id, cluster) for every streamed post with text, batch by batch."""
    fixed = [list(c) for c in centers]

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(label_batch(batch, fixed, ["post_id"]).select("post_id", "cluster"), out, batch_id)

    return start(posts, run, checkpoint, trigger, name, mode="append")


def cluster_counts_query(posts: DataFrame, centers: Sequence[Sequence[float]], out: str, checkpoint: str, trigger: dict, name=None):
    """Start appending (cluster, posts): how many texts of each micro-batch are nearest to each centre."""
    fixed = [list(c) for c in centers]

    def run(batch: DataFrame, batch_id: int) -> None:
        labels = label_batch(batch, fixed, [])
        write_batch(labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts")), out, batch_id)

    return start(posts, run, checkpoint, trigger, name, mode="append")


def cluster_filter_query(posts: DataFrame, centers: Sequence[Sequence[float]], cluster: int, out: str,
                         checkpoint: str, trigger: dict, name=None):
    """Start appending the streamed posts (post_id, text) whose nearest centre is ``cluster``."""
    fixed = [list(c) for c in centers]

    def run(batch: DataFrame, batch_id: int) -> None:
        kept = label_batch(batch, fixed, ["post_id"]).where(F.col("cluster") == cluster)
        write_batch(kept.select("post_id", "text"), out, batch_id)

    return start(posts, run, checkpoint, trigger, name, mode="append")


def preview_query(stream: DataFrame, out: str, checkpoint: str, trigger: dict, n: int = 10, show=None, name=None):
    """Start keeping the first ``n`` rows of each micro-batch (optionally passing them to ``show``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(n)
        write_batch(head, out, batch_id)
        if show is not None:
            show(batch_id, head)

    return start(stream, run, checkpoint, trigger, name, mode="append")
