"""Batch jobs over the JSON-lines capture of the feed (table ``archived_posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import history as H
from murmuration.operators.ranking import top_k
from murmuration.sources.archive import parse_archived_posts
from murmuration.sources.tables import read_table
from murmuration.storage import run_folder

# Number of author languages in the language report.
TOP_LANGUAGES = 25


def _captured(spark: SparkSession, root: str):
    return parse_archived_posts(read_table(spark, root, "archived_posts"))


def read_archived_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts from the capture lines; unreadable lines set aside."""
    return _captured(spark, root).rows


def archived_post_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Capture lines that are empty or not one complete JSON object."""
    return _captured(spark, root).rejects


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """The 25 most common author languages of the captured posts, exactly as written."""
    counts = _captured(spark, root).rows.groupBy(F.col("user_lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    ranked = top_k(counts, [F.desc("cnt"), F.asc_nulls_first("lang")], TOP_LANGUAGES)
    return ranked.select("lang", "cnt", F.col("rnk").cast("int"))


def post_history(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """One row per post of the capture and the delivered feed, merged into a stored table.

    ``run`` names the table; a call with the same name adds to what it holds.
    """
    captured = parse_archived_posts(read_table(spark, root, "archived_posts"), "line").rows
    records = H.archived_records(captured).unionByName(H.live_records(read_table(spark, root, "posts")))
    return H.merge_history(records, f"{run_folder(spark, 'post_history', run)}/history")


_CAPTURED = """
WITH ok AS (
    SELECT batch_ms, line FROM archived_posts
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
      AND starts_with(trim(line), '{') AND ends_with(trim(line), '}')
)
"""

LANGUAGE_COUNTS_SQL = _CAPTURED + """
SELECT lang, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
    SELECT lang, cnt, row_number() OVER (ORDER BY cnt DESC, lang ASC NULLS FIRST) AS rnk FROM (
        SELECT json_extract_string(line, '$.user.lang') AS lang, count(*) AS cnt FROM ok GROUP BY 1))
WHERE rnk <= 25
"""

READ_ARCHIVED_POSTS_SQL = _CAPTURED + """
SELECT batch_ms,
       CAST(json_extract(line, '$.id') AS BIGINT) AS id,
       strptime(json_extract_string(line, '$.createdAt'), '%b %-d, %Y %-I:%M:%S %p') AS created_at,
       json_extract_string(line, '$.text') AS text,
       CAST(json_extract(line, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(line, '$.user.name') AS user_name,
       json_extract_string(line, '$.user.lang') AS user_lang,
       CAST(json_extract(line, '$.repostCount') AS INTEGER) AS repost_count,
       CASE WHEN json_extract(line, '$.hashtagEntities') IS NULL THEN NULL
            ELSE json_extract_string(line, '$.hashtagEntities[*].text') END AS hashtags
FROM ok
"""

ARCHIVED_POST_REJECTS_SQL = """
SELECT batch_ms, line FROM archived_posts
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
                   AND starts_with(trim(line), '{') AND ends_with(trim(line), '}'), false)
"""

POST_HISTORY_SQL = (
    READ_ARCHIVED_POSTS_SQL.replace("\nSELECT batch_ms,\n", "\n, captured AS (SELECT line, batch_ms,\n")
    + """
), archived AS (
    SELECT * FROM captured WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_ms DESC, line DESC) = 1
), live AS (
    SELECT DISTINCT post_id, created_at, text, "user".id AS user_id, "user".name AS user_name, "user".lang AS user_lang, repost_count FROM posts
)
SELECT *, 'live' AS origin FROM live
UNION ALL
SELECT id, created_at, text, user_id, user_name, user_lang, repost_count, 'archive' FROM archived WHERE id NOT IN (SELECT post_id FROM live)
"""
)
