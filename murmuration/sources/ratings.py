"""Readers for the ratings file, the item catalogue and personal ratings.

Formats (no header, no quoting):

- ratings: ``user::item::rating::ts`` (32-bit ids, decimal rating, epoch seconds); later
  fields are ignored.
- catalogue: ``item::title::genres``; the title is kept exactly, ``|`` parts the genres, later fields are ignored.
- personal ratings: ``user::item::rating::ts`` typed in by known users; ``0`` means "not
  seen" and the timestamp is not read.

Every reader keeps the malformed lines apart instead of failing the job, so a data team
can inspect them (the "quarantine").
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.sources.fields import decimal_number, field, integer, split_fields

SEP = "::"


class Parsed(NamedTuple):
    """Rows read from a line table and the lines that could not be read."""

    rows: DataFrame
    rejects: DataFrame


def _rating_fields(lines: DataFrame, min_fields: int, with_ts: bool) -> DataFrame:
    f = split_fields(F.col("line"), SEP)
    cols = [
        F.col("line"),
        F.size(f).alias("_n"),
        integer(field(f, 0)).alias("user_id"),
        integer(field(f, 1)).alias("item_id"),
        decimal_number(field(f, 2)).alias("rating"),
    ]
    if with_ts:
        cols.append(integer(field(f, 3), "bigint").alias("ts"))
    parsed = lines.select(*cols)
    valid = (F.col("_n") >= min_fields) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    valid = valid & F.col("rating").isNotNull()
    if with_ts:
        valid = valid & F.col("ts").isNotNull()
    return parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def parse_ratings(lines: DataFrame) -> Parsed:
    """Ratings (user_id, item_id, rating, ts) from ``user::item::rating::ts`` lines.

    A line needs at least four fields, 32-bit user and item ids, a decimal rating and a
    64-bit timestamp; anything else (including an empty line) is a reject. Copies of a
    line give copies of the row.
    """
    parsed = _rating_fields(lines, 4, with_ts=True)
    rows = parsed.where("_valid").select("user_id", "item_id", "rating", "ts")
    rejects = parsed.where(~F.col("_valid")).select("line")
    return Parsed(rows, rejects)


def read_ratings(lines: DataFrame) -> DataFrame:
    return parse_ratings(lines).rows


def rating_rejects(lines: DataFrame) -> DataFrame:
    """Each distinct malformed line (exact bytes) with its number of occurrences."""
    rejects = parse_ratings(lines).rejects
    return rejects.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


def parse_personal_ratings(lines: DataFrame) -> Parsed:
    """Personal ratings (user_id, item_id, rating) of any value; the timestamp is not read."""
    parsed = _rating_fields(lines, 3, with_ts=False)
    rows = parsed.where("_valid").select("user_id", "item_id", "rating")
    rejects = parsed.where(~F.col("_valid")).select("line")
    return Parsed(rows, rejects)


def positive_ratings(personal: DataFrame, require_any: bool = True) -> DataFrame:
    """Personal ratings above zero; raise when ``require_any`` and none remain."""
    kept = personal.where(F.col("rating") > 0)
    if require_any and kept.isEmpty():
        raise ValueError("no personal rating above zero: nothing to recommend from")
    return kept


def read_personal_ratings(lines: DataFrame) -> DataFrame:
    """Positive personal ratings; fails when no line gives one."""
    return positive_ratings(parse_personal_ratings(lines).rows)


def personal_users(lines: DataFrame) -> DataFrame:
    """Every user id with a readable personal rating line, whatever the rating."""
    return parse_personal_ratings(lines).rows.select("user_id").distinct()


class TitleCatalog(NamedTuple):
    titles: DataFrame
    rejects: DataFrame
    repeated_ids: DataFrame
    genres: DataFrame


def parse_titles(lines: DataFrame) -> TitleCatalog:
    """One title per item id from ``item::title[::genres]`` lines.

    ``lines`` must carry ``line_order`` (see ``sources.tables.read_table_in_order``); when an
    id occurs on several readable lines the last one in table order wins. ``genres`` has a row
    (item_id, title, genre) for each of the genres that ``|`` parts on that line. The catalogue is
    a fixed-size table, so the per-id grouping is small.
    """
    f = split_fields(F.col("line"), SEP)
    parsed = lines.select(
        "line",
        "line_order",
        (F.size(f) >= 2).alias("_enough"),
        integer(field(f, 0)).alias("item_id"),
        field(f, 1).alias("title"),
        field(f, 2).alias("genres"),
    )
    valid = F.coalesce(F.col("_enough") & F.col("item_id").isNotNull(), F.lit(False))
    good = parsed.where(valid)
    last = good.groupBy("item_id").agg(F.max_by(F.struct("title", "genres"), "line_order").alias("last"))
    titles = last.select("item_id", F.col("last.title").alias("title"))
    named = F.array_remove(F.array_distinct(F.split("last.genres", r"\|", -1)), "")
    genres = last.select("item_id", F.col("last.title").alias("title"), F.explode(named).alias("genre"))
    repeated = good.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("title").alias("titles")
    ).where(F.col("lines") > 1)
    return TitleCatalog(titles, parsed.where(~valid).select("line"), repeated, genres)


def read_titles(lines: DataFrame) -> DataFrame:
    return parse_titles(lines).titles
