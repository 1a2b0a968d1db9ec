"""Trending hashtags on a stream: the top tags of every five-minute window ending at each second.

Window state is a pane store on shared storage: each micro-batch adds its counts per
(second, tag) under ``panes/hour=H/batch_id=N``. The batch then re-ranks the windows it can
change, listing only the hour folders that hold the seconds those windows cover, and writes
their top tags under ``ranks/batch_id=N``. The current ranking of a window is the one from the latest batch that
ranked it. Because panes are exact counts, rows arriving in any order count correctly.

Every batch re-ranks the windows its rows fall in, so the ranking refreshes with each trigger.
With ``within``, a text column such as the language, each of its values (null is one) has a ranking
of its own in every window; the store then keeps that column too.
Windows of posting time, which are ranked once, are in ``event_trends``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import windows as W
from murmuration.operators.posts import hashtag_rows
from murmuration.streaming.sinks import batch_dir, read_batches, start

# Live trigger: the ranking refreshes every second.
REFRESH = {"processingTime": "1 second"}

# Panes are filed by hour of their second, so a ranking lists only the hours it reads.
HOUR = 3600


def _schema(within: str | None, first: str, rest: str) -> str:
    """The schema of stored rows: a second, the tag with the column that parts the ranking, then ``rest``."""
    return ", ".join([f"{first} bigint", *([f"`{within}` string"] if within else []), "tag string, cnt bigint", rest])


def _columns(within: str | None) -> list[str]:
    return [within, "tag"] if within else ["tag"]


def tag_seconds(posts: DataFrame, ts_col: str, distinct: bool, within: str | None = None) -> DataFrame:
    """(sec, tag) per hashtag occurrence, sec being the epoch second of ``ts_col``; with ``within``, that column too."""
    kept = [ts_col, within] if within else [ts_col]
    return hashtag_rows(posts, *kept, distinct=distinct).select(W.epoch_second(F.col(ts_col)).alias("sec"), *_columns(within))


def _read_panes(spark: SparkSession, store: str, lo_sec: int, hi_sec: int, within: str | None) -> DataFrame:
    """Panes with sec in [lo_sec, hi_sec], listing only the hour folders that can hold them."""
    hours = ",".join(str(h) for h in range(lo_sec // HOUR, hi_sec // HOUR + 1))
    pattern = f"{store}/panes/hour={{{hours}}}"
    schema = _schema(within, "sec", "hour bigint, batch_id int")
    try:
        panes = spark.read.schema(schema).option("basePath", f"{store}/panes").parquet(pattern)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return panes.where(F.col("sec").between(lo_sec, hi_sec))


def _write_panes(panes: DataFrame, store: str, batch_id: int) -> None:
    """File a batch's panes as panes/hour=H/batch_id=N; a retried batch rewrites its own folders."""
    filed = panes.withColumn("hour", F.floor(F.col("sec") / HOUR).cast("bigint")).withColumn(
        "batch_id", F.lit(batch_id)
    )
    # Dynamic overwrite replaces only the (hour, batch) folders this batch writes.
    filed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(
        f"{store}/panes"
    )


def _rank(spark: SparkSession, store: str, batch_id: int, first_end: int, last_end: int, k: int, length: int, within: str | None):
    """Rank every window whose end_sec is in [first_end, last_end] from the pane store.

    Re-ranking a window no new pane touched gives the same rows again, so the whole range
    is ranked; only panes with sec in [first_end - length, last_end - 1] are read.
    """
    panes = _read_panes(spark, store, first_end - length, last_end - 1, within).where(F.col("batch_id") <= batch_id)
    counts = W.sliding_counts(panes.select("sec", *_columns(within), "cnt"), _columns(within), length)
    counts = counts.where(F.col("end_sec").between(first_end, last_end))
    top = W.top_per_window(counts, "tag", k, _columns(within)[:-1]).select("end_sec", *_columns(within), "cnt", F.col("rnk").cast("int"))
    top.write.mode("overwrite").parquet(batch_dir(f"{store}/ranks", batch_id))


def pane_batch(store: str, k: int = 10, length: int = 300, within: str | None = None):
    """foreachBatch function maintaining the pane store and the rankings under ``store``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        panes = batch.groupBy("sec", *_columns(within)).agg(F.count(F.lit(1)).alias("cnt")).persist()
        try:
            _write_panes(panes, store, batch_id)
            bounds = panes.agg(F.min("sec").alias("lo"), F.max("sec").alias("hi")).collect()[0]
        finally:
            panes.unpersist()
        if bounds["lo"] is not None:
            _rank(batch.sparkSession, store, batch_id, int(bounds["lo"]) + 1, int(bounds["hi"]) + length, k, length, within)

    return run


def trending_query(
    tags: DataFrame, store: str, checkpoint: str, trigger: dict = REFRESH, k: int = 10, length: int = 300, name=None, within: str | None = None
):
    """Start the trending job over a stream of (sec, tag) rows."""
    return start(tags, pane_batch(store, k, length, within), checkpoint, trigger, name, mode="append")


def current_ranking(spark: SparkSession, store: str, within: str | None = None) -> DataFrame:
    """The latest ranking of every window: (window_end, tag, cnt, rnk), with ``within`` before the tag."""
    ranks = read_batches(spark, f"{store}/ranks", _schema(within, "end_sec", "rnk int, batch_id int"))
    last = ranks.groupBy("end_sec").agg(F.max("batch_id").alias("batch_id"))
    latest = ranks.join(last, ["end_sec", "batch_id"], "left_semi")
    return W.with_window_end(latest).select("window_end", *_columns(within), "cnt", "rnk")
