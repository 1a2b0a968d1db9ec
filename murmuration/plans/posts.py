"""Batch jobs over the post feed (table ``posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import posts as P
from murmuration.operators import windows as W
from murmuration.operators.ranking import rank_all
from murmuration.sources.tables import read_table

# Size of the trending report and its window.
TOP_TAGS = 10
WINDOW_SECONDS = 300


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def post_texts(spark: SparkSession, root: str) -> DataFrame:
    """Text of every delivered post row."""
    return P.post_texts(_posts(spark, root))


def post_authors(spark: SparkSession, root: str) -> DataFrame:
    """Author language and name with the text of every delivered post row."""
    return P.post_authors(_posts(spark, root))


def parquet_sql_select(spark: SparkSession, root: str) -> DataFrame:
    """The posts table registered under a name and read back with ``SELECT *``."""
    _posts(spark, root).createOrReplaceTempView("posts")
    return spark.sql("SELECT * FROM posts")


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag occurrence of every post: (post_id, pos, tag)."""
    return P.post_hashtags(_posts(spark, root))


def hashtag_totals_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct tag's total occurrences and its rank by count descending, then tag."""
    totals = P.hashtag_totals(_posts(spark, root))
    return rank_all(totals, [F.desc("cnt"), F.asc("tag")]).select("tag", "cnt", "rnk")


def sliding_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count of each tag in every five-minute window of posting time ending at each second."""
    panes = W.second_panes(P.hashtag_rows(_posts(spark, root), "created_at"), "created_at", "tag")
    counts = W.sliding_counts(panes, "tag", WINDOW_SECONDS)
    return W.with_window_end(counts).select("window_end", "tag", "cnt")


def trending_hashtags_batch(spark: SparkSession, root: str) -> DataFrame:
    """Top ten tags of every five-minute window of posting time ending at each second."""
    panes = W.second_panes(P.hashtag_rows(_posts(spark, root), "created_at"), "created_at", "tag")
    counts = W.sliding_counts(panes, "tag", WINDOW_SECONDS)
    top = W.top_per_window(counts, "tag", TOP_TAGS)
    return W.with_window_end(top).select("window_end", "tag", "cnt", F.col("rnk").cast("int"))


def posts_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered post row as one JSON document."""
    return P.posts_as_json(_posts(spark, root))


def unmarked_posts_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON documents of the posts that do not mention the bounding-box marker."""
    return P.unmarked_posts_json(_posts(spark, root))


def first_post_texts(spark: SparkSession, root: str) -> DataFrame:
    """The forty posts with the smallest ids and their texts."""
    return P.first_posts(_posts(spark, root), 40, "text")


# DuckDB statements describing the jobs above (the tables are views named after them).
_WORDS = """
    CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(text, ' '), ' ') END
"""

_TAGS = f"""
WITH p AS (
    SELECT DISTINCT post_id, created_at, text FROM posts WHERE text IS NOT NULL
), w AS (
    SELECT post_id, created_at, {_WORDS} AS ws FROM p
), t AS (
    SELECT post_id, created_at, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word FROM w
), tags AS (
    SELECT post_id, created_at, CAST(pos AS INTEGER) AS pos, word AS tag FROM t WHERE starts_with(word, '#')
), panes AS (
    SELECT CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS sec, tag, count(*) AS cnt FROM tags GROUP BY ALL
), counts AS (
    SELECT end_sec, tag, CAST(sum(cnt) AS BIGINT) AS cnt
    FROM (SELECT unnest(range(sec + 1, sec + 301)) AS end_sec, tag, cnt FROM panes) GROUP BY ALL
)
"""

POST_TEXTS_SQL = "SELECT post_id, text FROM posts"

POST_AUTHORS_SQL = "SELECT post_id, user.lang AS user_lang, user.name AS user_name, text FROM posts"

PARQUET_SQL_SELECT_SQL = "SELECT * FROM posts"

POST_HASHTAGS_SQL = _TAGS + "SELECT post_id, pos, tag FROM tags"

HASHTAG_TOTALS_SORTED_SQL = _TAGS + """
SELECT tag, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, tag) AS INTEGER) AS rnk
FROM (SELECT tag, count(*) AS cnt FROM tags GROUP BY tag)
"""

SLIDING_HASHTAG_COUNTS_SQL = _TAGS + "SELECT make_timestamp(end_sec * 1000000) AS window_end, tag, cnt FROM counts"

TRENDING_HASHTAGS_BATCH_SQL = _TAGS + """
SELECT make_timestamp(end_sec * 1000000) AS window_end, tag, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
    SELECT end_sec, tag, cnt, row_number() OVER (PARTITION BY end_sec ORDER BY cnt DESC, tag) AS rnk FROM counts)
WHERE rnk <= 10
"""

FIRST_POST_TEXTS_SQL = """
SELECT DISTINCT post_id, text FROM posts
WHERE post_id IN (SELECT DISTINCT post_id FROM posts ORDER BY post_id LIMIT 40)
"""

UNMARKED_POSTS_COUNT_SQL = """
SELECT count(*) FROM posts
WHERE NOT (coalesce(contains(text, 'boundingBoxCoordinates'), false)
           OR place.boundingBoxCoordinates IS NOT NULL
           OR coalesce(contains(user.name, 'boundingBoxCoordinates'), false))
"""
