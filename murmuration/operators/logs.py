"""Keyword and word operators over log lines (one row per line, text in ``value``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import positioned_words

# The keywords counted by the log summaries.
DEFAULT_NEEDLES = ("a", "b")


def lines_containing(lines: DataFrame, needle: str, text: str = "value") -> DataFrame:
    """Lines whose text contains ``needle`` (case-sensitive substring)."""
    return lines.where(F.col(text).contains(needle))


def keyword_line_counts(lines: DataFrame, needles: Sequence[str] = DEFAULT_NEEDLES, text: str = "value") -> DataFrame:
    """One row per needle: the number of lines containing it, all needles in one scan."""
    counts = lines.agg(
        *[F.count_if(F.col(text).contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("lines")) for i, n in enumerate(needles)])
    return counts.select(F.inline(pairs))


def keyword_counts_per_file(lines: DataFrame, needles: Sequence[str] = DEFAULT_NEEDLES) -> DataFrame:
    """Per file: all lines and lines containing each needle (columns lines_<needle>).

    Map-side partial aggregation keeps a file that writes a large share of all lines from
    concentrating raw rows in one task.
    """
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("value").contains(n)).alias(f"lines_{n}") for n in needles],
    )


def line_words(lines: DataFrame, key: str = "line_id", text: str = "value") -> DataFrame:
    """One row per word occurrence: key, pos (1-based) and word."""
    return lines.select(key, F.inline(positioned_words(text))).select(
        key, F.col("pos").cast("int").alias("pos"), "word"
    )
