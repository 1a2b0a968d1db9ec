"""Trending hashtags by posting time: every five-minute window is ranked once, when it is closed.

Spark's keyed streaming state holds the counts, one entry for each slice of time and group of tags. Its
timers follow the watermark of ``received_at``, so a post from a fast clock closes nothing.
When the watermark passes the end of a slice, every entry that the slice's windows reach back to
sends its counts, and an entry that no later window needs is removed. The windows of the slice
are then ranked from those counts alone. Windows that are still open when a bounded
input ends are ranked from the state that is left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from murmuration.operators import windows as W
from murmuration.operators.posts import hashtag_rows
from murmuration.storage import state_reader
from murmuration.streaming.sinks import BatchFn, read_batches, start, write_batch

SLICE = 300
"""Seconds whose windows are ranked together, so a ranking comes at most this long after its window is closed."""
TAG_GROUPS = 4
"""State entries for each slice; more spread a larger feed over more tasks."""
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
RANKS = "end_sec bigint, tag string, cnt bigint, rnk int, batch_id int"


class SecondCounts(StatefulProcessor):
    """Counts for each second and tag of one slice of time, sent once for every slice whose windows need them."""

    def __init__(self, slices: int) -> None:
        self.slices = slices

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getValueState("counts", "secs array<bigint>, tags array<string>, counts array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        totals = Counter(self._held())
        for frame in rows:
            totals.update(zip(frame["sec"].tolist(), frame["tag"].tolist(), strict=True))
        if not self.counts.exists():
            for k in range(1, self.slices + 1):
                self.handle.registerTimer((int(key[0]) + k) * SLICE * 1000)
        secs, tags = zip(*totals, strict=True)
        self.counts.update((list(secs), list(tags), list(totals.values())))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        closing = expiredTimerInfo.getExpiryTimeInMs() // (SLICE * 1000) - 1
        yield pd.DataFrame([(closing, *at, n) for at, n in self._held().items()], columns=["closing", "sec", "tag", "cnt"])
        if closing == int(key[0]) + self.slices - 1:
            self.counts.clear()

    def _held(self) -> dict[tuple[int, str], int]:
        secs, tags, counts = self.counts.get() or ([], [], [])
        return dict(zip(zip(secs, tags, strict=True), counts, strict=True))

    def close(self) -> None:
        pass


def on_time_tags(posts: DataFrame, lateness: int = 600) -> DataFrame:
    """(sec, tag, received_at) for each hashtag of a stream of posts, ``sec`` being the second of posting.

    Posts received more than ``lateness`` seconds after posting are left out, and so are
    posts delivered again. Both rules and the state behind them follow ``received_at``.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    on_time = posts.withWatermark("received_at", f"{lateness} seconds").where(delay <= lateness * 1_000_000)
    tags = hashtag_rows(on_time.dropDuplicatesWithinWatermark(["post_id"]), "created_at", "received_at", distinct=False)
    return tags.select(W.epoch_second(F.col("created_at")).alias("sec"), "tag", "received_at")


def closed_windows_query(tags: DataFrame, store: str, checkpoint: str, trigger: dict, k: int = 10, length: int = 300) -> StreamingQuery:
    """Start ranking the windows of ``on_time_tags``; each batch files those that it closes under ``store``."""
    slices = -(-length // SLICE) + 1
    keyed = tags.select("sec", "tag", "received_at", F.floor(F.col("sec") / SLICE).alias("slice"), F.pmod(F.hash("tag"), F.lit(TAG_GROUPS)).alias("tags"))
    counts = keyed.groupBy("slice", "tags").transformWithStateInPandas(
        SecondCounts(slices), "closing bigint, sec bigint, tag string, cnt bigint", "Append", "EventTime"
    )
    conf = tags.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return start(counts, _file_ranks(store, k, length), checkpoint, trigger, mode="append")
    finally:
        conf.set(PROVIDER, before)


def _file_ranks(store: str, k: int, length: int) -> BatchFn:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(_ranked(batch, k, length), store, batch_id)
        finally:
            batch.unpersist()

    return run


def _ranked(sent: DataFrame, k: int, length: int) -> DataFrame:
    """The top ``k`` tags of every window that ends in one of the slices ``closing``."""
    first, last = sent.agg(F.min("closing"), F.max("closing")).first()
    counts = W.sliding_counts(sent.select("sec", "tag", "cnt").distinct(), "tag", length)
    if first is None:
        counts = counts.limit(0)
    else:
        counts = counts.where(F.col("end_sec").between(first * SLICE + 1, (last + 1) * SLICE))
    return W.top_per_window(counts, "tag", k).select("end_sec", "tag", "cnt", F.col("rnk").cast("int"))


def ranking(spark: SparkSession, store: str, checkpoint: str, k: int = 10, length: int = 300) -> DataFrame:
    """(window_end, tag, cnt, rnk) of all windows: the closed ones as filed, the open ones by the state so far."""
    closed = read_batches(spark, store, RANKS).drop("batch_id")
    held = state_reader(spark, checkpoint, stateVarName="counts").select("key", F.inline(F.arrays_zip("value.secs", "value.tags", "value.counts")))
    timers = state_reader(spark, checkpoint, readRegisteredTimers="true")
    due = timers.select(F.col("key").alias("of"), (F.col("expiration_timestamp_ms") / (SLICE * 1000) - 1).cast("bigint").alias("closing"))
    still_open = held.toDF("key", "sec", "tag", "cnt").join(due, F.col("key") == F.col("of")).select("closing", "sec", "tag", "cnt")
    return W.with_window_end(closed.union(_ranked(still_open, k, length))).select("window_end", "tag", "cnt", "rnk")
