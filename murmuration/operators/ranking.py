"""Ordering, ranking and top-k.

Small top-k results use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
heap (``TakeOrderedAndProject``). Per-group top-k uses ``row_number`` under a
``partitionBy`` window with a ``<= k`` filter, which Spark pre-limits inside each input
partition before the shuffle (``WindowGroupLimit``), so a hot group never ships more than
k rows per partition. A full ranking of a large table (every row numbered) is done by
range-partitioning on the sort key and adding per-partition offsets, so no single task
ever sees the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.storage import run_folder


def first_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """``n`` rows: the first in ``order`` (a per-task heap), or any ``n`` when no order is given."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def sort_by_count(counts: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Every row ordered by count descending, then key ascending (a range-partitioned sort)."""
    return counts.orderBy(F.desc(cnt), F.asc(key))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k in ``rank_col``."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so numbering them in one partition is bounded.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rnk"
) -> DataFrame:
    """Rows numbered 1..k within each group by ``order``; numbers above ``k`` are dropped."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rnk", partitions: int | None = None, running: dict[str, str] | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` (which must be a total order) without a single-task sort.

    ``running`` names columns to add up in that order, and the columns for their totals so far.

    Rows are range-partitioned on the order, sorted inside each partition, numbered locally,
    and shifted by the row counts of the partitions before them. The offsets table has one
    row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    # Sampled range bounds can differ from one evaluation to the next, so the numbered rows are
    # written once and both uses below read them.
    path = run_folder(spark, "rank_all")
    local.write.parquet(path)
    local = spark.read.schema(local.schema).parquet(path)
    running = running or {}
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_sum_{c}") for c in running])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_sum_{c}") for c in running],
    )
    ranked = local.join(F.broadcast(offsets), "_part")
    within = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c, total in running.items():
        ranked = ranked.withColumn(total, F.col(f"_sum_{c}") + F.sum(c).over(within)).drop(f"_sum_{c}")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_part", "_local", "_offset"
    )
