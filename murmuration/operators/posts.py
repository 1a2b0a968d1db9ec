"""Operators over the post feed: projections, hashtags, JSON documents and first posts.

The feed may deliver a post more than once as an identical row. Jobs that treat "rows
sharing a post_id as one post" remove copies as late and as narrow as possible: hashtag
occurrences are deduplicated on ``(post_id, pos)`` after extraction, so the shuffle
carries only tag rows, not whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.json import BOUNDING_BOX_MARKER, row_json
from murmuration.functions.text import hashtag_occurrences


def distinct_posts(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per post_id with the given columns (copies of a post are identical rows)."""
    return posts.select("post_id", *cols).distinct()


def post_texts(posts: DataFrame) -> DataFrame:
    """Every delivered row's post_id and text, copies and null texts kept."""
    return posts.select("post_id", "text")


def post_authors(posts: DataFrame) -> DataFrame:
    """Author language and name next to the text, unchanged, one row per delivered row."""
    return posts.select(
        "post_id",
        F.col("user.lang").alias("user_lang"),
        F.col("user.name").alias("user_name"),
        "text",
    )


def hashtag_rows(posts: DataFrame, *extra: str, distinct: bool = True) -> DataFrame:
    """One row per hashtag occurrence: post_id, ``extra`` columns, pos and tag.

    With ``distinct`` the copies of a post count once; without it every delivered row counts.
    """
    tags = posts.where(F.col("text").contains("#")).select(
        "post_id", *extra, F.inline(hashtag_occurrences("text"))
    )
    # Copies of a post are identical rows, so whole-row distinct equals one row per
    # (post_id, pos); it plans as a hash aggregate on the narrow tag rows.
    return tags.distinct() if distinct else tags


def post_hashtags(posts: DataFrame) -> DataFrame:
    """Every hashtag occurrence of every post: post_id, pos, tag."""
    return hashtag_rows(posts).select("post_id", F.col("pos").cast("int").alias("pos"), "tag")


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Occurrences per distinct tag over all posts (copies of a post count once)."""
    return hashtag_rows(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"))


def posts_as_json(posts: DataFrame) -> DataFrame:
    """post_id and one JSON document per delivered row; null fields omitted."""
    return posts.select("post_id", row_json(posts).alias("json"))


def unmarked_posts_json(posts: DataFrame, marker: str = BOUNDING_BOX_MARKER) -> DataFrame:
    """JSON documents of the rows whose document does not mention ``marker`` anywhere."""
    return posts_as_json(posts).where(~F.col("json").contains(marker))


def smallest_ids(posts: DataFrame, n: int, id_col: str = "post_id") -> list:
    """The ``n`` smallest distinct ids, found without shuffling the table.

    Each round is a top-m heap over the id column inside every task (``orderBy().limit(m)``
    plans as ``TakeOrderedAndProject``), so only m ids leave the executors. Copies of a post
    can hide distinct ids, so m doubles until n distinct ids are seen or the table is
    exhausted; with few copies one round suffices.
    """
    m = n
    while True:
        ids = [r[0] for r in posts.select(id_col).where(F.col(id_col).isNotNull()).orderBy(id_col).limit(m).collect()]
        distinct = sorted(set(ids))
        if len(distinct) >= n or len(ids) < m:
            return distinct[:n]
        m *= 2


def first_posts(posts: DataFrame, n: int, *cols: str, where=None) -> DataFrame:
    """The ``n`` posts with the smallest post_id (one row per post), with ``cols``.

    The ids are chosen with ``smallest_ids`` (a bounded list of at most n values), and the
    rows are fetched with an ``IN`` filter that reaches the Parquet scan.
    """
    base = posts if where is None else posts.where(where)
    chosen = smallest_ids(base, n)
    picked = base.where(F.col("post_id").isin(chosen)) if chosen else base.limit(0)
    return distinct_posts(picked, *cols)
