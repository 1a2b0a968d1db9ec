"""Text files as tables of lines, and typed fields read by position from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.sources.fields import decimal_number, field, floating, integer, split_fields, stripped


def read_lines(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """One row per text line of the file, folder or glob ``path`` (column ``value``).

    With ``with_order`` the rows carry ``line_order`` (file, row index) for rules that depend
    on the position of a line.
    """
    lines = spark.read.text(path)
    if with_order:
        # Text files have no row index column; inside one split, ids grow in file order.
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
        )
        lines = lines.withColumn("line_order", order)
    return lines


_READERS = {
    "int": lambda c: integer(c, "int"),
    "bigint": lambda c: integer(c, "bigint"),
    "double": decimal_number,
    "float": lambda c: floating(c, "float"),
    "string": lambda c: c,
    "trimmed": stripped,
}


def typed_fields(
    lines: DataFrame,
    sep: str,
    fields: Sequence[tuple[str, str]],
    line_col: str = "line",
    on_error: str = "drop",
) -> DataFrame:
    """Typed columns read by position from delimited lines.

    ``fields`` lists (name, kind) in field order, kind being int, bigint, double, float,
    string (kept exactly) or trimmed. A line with fewer fields, or a field that does not
    read as its kind, is invalid. ``on_error``: ``drop`` leaves invalid lines out, ``keep``
    returns them with a ``_valid`` flag, and ``fail`` stops the job at the first one.
    """
    parts = split_fields(F.col(line_col), sep)
    cols = [_READERS[kind](field(parts, i)).alias(name) for i, (name, kind) in enumerate(fields)]
    parsed = lines.select("*", F.size(parts).alias("_n"), *cols)
    ok = F.col("_n") >= len(fields)
    for name, _ in fields:
        ok = ok & F.col(name).isNotNull()
    parsed = parsed.withColumn("_valid", F.coalesce(ok, F.lit(False))).drop("_n")
    if on_error == "keep":
        return parsed
    if on_error == "fail":
        checked = F.when(F.col("_valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable line: "), F.col(line_col)))
        )
        return parsed.where(checked).drop("_valid")
    if on_error == "drop":
        return parsed.where("_valid").drop("_valid")
    raise ValueError(f"on_error must be drop, keep or fail, not {on_error!r}")
