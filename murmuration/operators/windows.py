"""Sliding-window counts and per-window top-k.

A window of ``length`` seconds ending at every whole second is a 300-way sliding window for
five minutes. Spark's ``window()`` would copy every input row into each of its windows
and aggregate the copies. Here rows are first counted per (second, key) "pane" with a
partial aggregate; panes become +/- events whose running sum per key gives each window's
count directly (see ``sliding_counts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.operators.ranking import top_k_per_group


def epoch_second(ts: Column) -> Column:
    """Whole epoch second containing timestamp ``ts`` (floor, also before 1970)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def second_panes(rows: DataFrame, ts_col: str, key: str) -> DataFrame:
    """Counts per (sec, key) where sec is the epoch second of ``ts_col``."""
    return rows.groupBy(epoch_second(F.col(ts_col)).alias("sec"), F.col(key)).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def window_ends(sec: Column, length: int, slide: int = 1) -> Column:
    """Ends (multiples of ``slide``) of the windows ``[end - length, end)`` holding second ``sec``."""
    first = (F.floor(sec / slide) + 1) * slide
    last = F.floor((sec + length) / slide) * slide
    return F.sequence(first.cast("bigint"), last.cast("bigint"), F.lit(slide).cast("bigint"))


def sliding_counts(
    panes: DataFrame, key: str | Sequence[str], length: int = 300, block: int = 1800, partitions: int | None = None
) -> DataFrame:
    """Count per (window_end, key) over windows ``[end - length, end)`` ending at every second.

    ``panes`` holds (sec, key, cnt); the key may be several columns. Each pane adds ``cnt`` to the windows ending in
    ``(sec, sec + length]``: a +cnt event at ``sec + 1`` and a -cnt event at
    ``sec + length + 1``. Time is cut into blocks of ``block`` seconds; a pane goes to the
    (at most two) blocks holding its window ends. Inside a block, a running sum of the
    events per key gives constant-count runs, and only runs with a positive count are
    spread over their window ends, so rows are produced exactly once per result row and no
    aggregation over the expansion is needed. Rows are partitioned by block and key: a key has
    at most two events for each second of a block, so no task can get a hot one.
    Returns (blk, end_sec, key, cnt).
    """
    if block < length:
        raise ValueError("block must be at least the window length")
    keys = [key] if isinstance(key, str) else list(key)
    first_blk = F.floor((F.col("sec") + 1) / block).cast("bigint")
    last_blk = F.floor((F.col("sec") + length) / block).cast("bigint")
    spread = panes.select(*keys, "sec", "cnt", F.explode(F.array_distinct(F.array(first_blk, last_blk))).alias("blk"))
    spread = spread.repartition(partitions, "blk", *keys) if partitions else spread.repartition("blk", *keys)
    events = spread.select(
        "blk",
        *keys,
        F.inline(
            F.array(
                F.struct((F.col("sec") + 1).alias("t"), F.col("cnt").alias("delta")),
                F.struct((F.col("sec") + length + 1).alias("t"), (-F.col("cnt")).alias("delta")),
            )
        ),
    )
    steps = events.groupBy("blk", *keys, "t").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("blk", *keys).orderBy("t")
    runs = steps.select(
        "blk",
        *keys,
        F.col("t").alias("run_start"),
        F.lead("t").over(w).alias("run_end"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
    ).where((F.col("cnt") > 0) & F.col("run_end").isNotNull())
    lo = F.greatest(F.col("run_start"), F.col("blk") * block)
    hi = F.least(F.col("run_end"), (F.col("blk") + 1) * block) - 1
    return runs.where(lo <= hi).select(
        "blk", F.explode(F.sequence(lo, hi)).alias("end_sec"), *keys, F.col("cnt").cast("bigint").alias("cnt")
    )


def with_window_end(counts: DataFrame) -> DataFrame:
    """Replace epoch-second ``end_sec`` by a ``window_end`` timestamp."""
    return counts.withColumn("window_end", F.timestamp_seconds("end_sec")).drop("end_sec")


def top_per_window(counts: DataFrame, key: str, k: int = 10, within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` highest counts of every window, ties by ``key`` ascending, numbered in ``rnk``.

    ``within`` names columns whose values are ranked apart from each other in every window.

    Spark keeps only the best ``k`` rows per window inside each partition before the
    shuffle on the window (``WindowGroupLimit``), so at most k rows per window and
    partition cross the network.
    """
    return top_k_per_group(counts, ["end_sec", *within], [F.desc("cnt"), F.asc(key)], k)
