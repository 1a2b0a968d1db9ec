"""Equi-joins that stay balanced when one key carries a large share of the rows.

A key holding a third of one side would put a third of the join into a single task. The
heavy keys of the large side are found with one aggregation over the key column alone;
their rows are spread over ``salts`` sub-keys, and the other side's rows for those keys are
copied once per sub-key, so every pair is still produced exactly once. Keys below the
threshold join as usual. The heavy-key table has at most ``1 / hot_fraction`` rows, which
bounds what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(df: DataFrame, key: str, hot_fraction: float) -> DataFrame:
    """Keys of ``df`` holding more than ``hot_fraction`` of its rows (at most 1/hot_fraction keys)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.select(F.count(F.lit(1)).alias("_total"))
    return (
        counts.join(F.broadcast(total), how="inner")
        .where(F.col("_rows") > F.col("_total") * F.lit(hot_fraction))
        .select(key)
    )


def salted_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    salts: int = 32,
    hot_fraction: float = 0.01,
    how: str = "inner",
) -> DataFrame:
    """``large.join(other, key, how)`` with heavy keys of ``large`` spread over ``salts`` tasks.

    ``how`` is ``inner`` or ``left``; the result has the same rows as the plain join.
    """
    hot = F.broadcast(heavy_keys(large, key, hot_fraction).withColumn("_hot", F.lit(True)))
    large_salted = large.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in large.columns]), F.lit(salts))).otherwise(
            F.lit(0)
        ),
    ).drop("_hot")
    other_salted = other.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return large_salted.join(other_salted, [key, "_salt"], how).drop("_salt")
