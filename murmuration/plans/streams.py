"""Streaming jobs over the tables read as streams.

Each job reads its table with the file stream source, runs until everything available has
been consumed (``availableNow``), and returns the result so far. Checkpoints and outputs go to
a folder under the shared checkpoint root: the one that ``run`` names, so that a job called
again with that name goes on where it stopped, or else a fresh one. For a live feed, call the
``murmuration.streaming`` functions with a processing-time trigger and a fixed checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import clustering as K
from murmuration.plans.clustering import built_centers, captured_texts, fitted_centers
from murmuration.sources.tables import BATCH_BYTES, read_table, read_table_stream
from murmuration.storage import path_exists, run_folder
from murmuration.streaming import archive as A
from murmuration.streaming import counts as C
from murmuration.streaming import event_trends as E
from murmuration.streaming import scoring as S
from murmuration.streaming import trending as T
from murmuration.streaming.sinks import await_done, read_batches

CATCH_UP = {"availableNow": True}
# Posts received more than this many seconds after posting are late for event-time trends.
LATENESS_SECONDS = 600
# Size of the capture that stops the bounded archive, and the cluster the stream filter keeps.
CAPTURE_LIMIT = 10_000
WATCHED_CLUSTER = 2


# A batch of an archive becomes one output file written by one task. The endless archive takes so
# many stored bytes at a time, whose documents several tasks make; the bounded capture, which stores
# whole batches only, takes so many table files.
ARCHIVE_BYTES = 64 << 20
ARCHIVE_FILES = 1


def _posts_stream(spark: SparkSession, root: str, files: int | None = None, size: int = BATCH_BYTES) -> DataFrame:
    return read_table_stream(spark, root, "posts", files, size)


def running_word_counts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running count of every word of the log lines read as a stream."""
    folder = run_folder(spark, "running_word_counts", run)
    words = C.word_stream(read_table_stream(spark, root, "log_lines"))
    await_done(C.running_counts(words, "word", f"{folder}/checkpoint", CATCH_UP))
    return C.current_counts(spark, f"{folder}/checkpoint", "word")


def running_hashtag_counts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running count of every hashtag of the post stream (redelivered rows count again)."""
    folder = run_folder(spark, "running_hashtag_counts", run)
    tags = C.hashtag_stream(_posts_stream(spark, root))
    await_done(C.running_counts(tags, "tag", f"{folder}/checkpoint", CATCH_UP))
    return C.current_counts(spark, f"{folder}/checkpoint", "tag")


def running_language_counts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running count of posts per detected language (null is a group)."""
    folder = run_folder(spark, "running_language_counts", run)
    langs = _posts_stream(spark, root).select("lang")
    await_done(C.running_counts(langs, "lang", f"{folder}/checkpoint", CATCH_UP))
    return C.current_counts(spark, f"{folder}/checkpoint", "lang")


def trending_hashtags(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Top ten tags of every five-minute window of arrival time, refreshed every batch."""
    folder = run_folder(spark, "trending_hashtags", run)
    tags = T.tag_seconds(_posts_stream(spark, root), "received_at", distinct=False)
    await_done(T.trending_query(tags, f"{folder}/store", f"{folder}/checkpoint", CATCH_UP))
    return T.current_ranking(spark, f"{folder}/store")


def trending_hashtags_per_language(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Top ten tags of each detected language in every five-minute window of arrival time."""
    folder = run_folder(spark, "trending_hashtags_per_language", run)
    tags = T.tag_seconds(_posts_stream(spark, root), "received_at", distinct=False, within="lang")
    await_done(T.trending_query(tags, f"{folder}/store", f"{folder}/checkpoint", CATCH_UP, within="lang"))
    return T.current_ranking(spark, f"{folder}/store", within="lang")


def trending_hashtags_event_time(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Top ten tags of every five-minute window of posting time, late and repeated posts ignored."""
    folder = run_folder(spark, "trending_hashtags_event_time", run)
    tags = E.on_time_tags(_posts_stream(spark, root), LATENESS_SECONDS)
    await_done(E.closed_windows_query(tags, f"{folder}/ranks", f"{folder}/checkpoint", CATCH_UP))
    return E.ranking(spark, f"{folder}/ranks", f"{folder}/checkpoint")


def archive_post_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Unmarked posts archived as JSON lines, one directory per batch: (batch_id, line)."""
    folder = run_folder(spark, "archive_post_stream", run)
    await_done(A.archive_query(_posts_stream(spark, root, size=ARCHIVE_BYTES), f"{folder}/archive", f"{folder}/checkpoint", CATCH_UP))
    return A.read_archive(spark, f"{folder}/archive")


def capture_posts_archive(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Posts archived batch by batch until more than 10,000 are stored: (batch_id, line)."""
    folder = run_folder(spark, "capture_posts_archive", run)
    A.capture_until(_posts_stream(spark, root, ARCHIVE_FILES), f"{folder}/archive", f"{folder}/checkpoint", CAPTURE_LIMIT, CATCH_UP)
    return A.read_archive(spark, f"{folder}/archive")


def _saved_centers(spark: SparkSession, root: str, folder: str) -> list[list[float]]:
    """Build the starting centres from the batch table, save them, and load them once."""
    K.save_centers(spark, built_centers(read_table(spark, root, "posts")), f"{folder}/centers")
    return K.load_centers(spark, f"{folder}/centers")


def stream_cluster_assignment(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Nearest saved centre of every streamed post with text: (post_id, cluster)."""
    folder = run_folder(spark, "stream_cluster_assignment", run)
    centers = _saved_centers(spark, root, folder)
    query = S.cluster_labels_query(_posts_stream(spark, root), centers, f"{folder}/labels", f"{folder}/checkpoint", CATCH_UP)
    await_done(query)
    return read_batches(spark, f"{folder}/labels", "post_id bigint, cluster int, batch_id int").select("post_id", "cluster")


def stream_posts_in_cluster(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Streamed posts whose text is nearest to saved centre 2: (post_id, text)."""
    folder = run_folder(spark, "stream_posts_in_cluster", run)
    centers = _saved_centers(spark, root, folder)
    query = S.cluster_filter_query(
        _posts_stream(spark, root), centers, WATCHED_CLUSTER, f"{folder}/kept", f"{folder}/checkpoint", CATCH_UP
    )
    await_done(query)
    return read_batches(spark, f"{folder}/kept", "post_id bigint, text string, batch_id int").select("post_id", "text")


def live_cluster_mix(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """How the live feed spreads over twelve clusters of the archived texts, beside the archive itself.

    A run that is called again keeps the centres it saved, so that all its live texts are
    labelled alike. The shares of a source without texts are null.
    """
    folder = run_folder(spark, "live_cluster_mix", run)
    archived = captured_texts(spark, root).select("text")
    saved = f"{folder}/centers"
    if not path_exists(spark, saved) or not K.load_centers(spark, saved):
        K.save_centers(spark, fitted_centers(archived), saved, replace=True)
    centers = K.load_centers(spark, saved)
    await_done(S.cluster_counts_query(_posts_stream(spark, root), centers, f"{folder}/counts", f"{folder}/checkpoint", CATCH_UP))
    counted = {
        "archived": K.assign_texts(archived, centers).groupBy("cluster").agg(F.count(F.lit(1)).alias("archived")),
        "live": read_batches(spark, f"{folder}/counts", "cluster int, posts bigint, batch_id int").groupBy("cluster").agg(F.sum("posts").alias("live")),
    }
    mix = K.centers_frame(spark, centers)
    for counts in counted.values():
        mix = mix.join(counts, "cluster", "left")
    mix = mix.fillna(0, list(counted))
    totals = mix.agg(*[F.sum(c).alias(f"all_{c}") for c in counted])
    shares = [F.try_divide(F.col(c).cast("double"), F.col(f"all_{c}")).alias(f"{c}_share") for c in counted]
    # One row of totals beside the twelve of the clusters.
    return mix.crossJoin(F.broadcast(totals)).select("cluster", "center", *counted, *shares)


def preview_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The first ten rows of each micro-batch of the post stream, with their batch id."""
    folder = run_folder(spark, "preview_stream", run)
    posts = _posts_stream(spark, root).select("post_id", "created_at", "received_at", "text")
    await_done(S.preview_query(posts, f"{folder}/preview", f"{folder}/checkpoint", CATCH_UP, 10))
    return read_batches(
        spark, f"{folder}/preview", "post_id bigint, created_at timestamp, received_at timestamp, text string, batch_id int"
    )


# DuckDB statements for the final results of the jobs above, computed over the whole tables.
_WORDS_OF = """CASE WHEN {t} <> '' AND rtrim({t}, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim({t}, ' '), ' ') END"""

RUNNING_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({_WORDS_OF.format(t='value')}) AS word FROM log_lines) GROUP BY word
"""

RUNNING_HASHTAG_COUNTS_SQL = f"""
SELECT word AS tag, count(*) AS cnt
FROM (SELECT unnest({_WORDS_OF.format(t='text')}) AS word FROM posts WHERE text IS NOT NULL)
WHERE starts_with(word, '#') GROUP BY word
"""

RUNNING_LANGUAGE_COUNTS_SQL = "SELECT lang, count(*) AS cnt FROM posts GROUP BY lang"

_TRENDING = """
WITH t AS (
    SELECT CAST(floor(epoch_us({ts}) / 1000000) AS BIGINT) AS sec, unnest({words}) AS word FROM ({rows})
), panes AS (
    SELECT sec, word AS tag, count(*) AS cnt FROM t WHERE starts_with(word, '#') GROUP BY ALL
), counts AS (
    SELECT end_sec, tag, CAST(sum(cnt) AS BIGINT) AS cnt
    FROM (SELECT unnest(range(sec + 1, sec + 301)) AS end_sec, tag, cnt FROM panes) GROUP BY ALL
)
SELECT make_timestamp(end_sec * 1000000) AS window_end, tag, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
    SELECT end_sec, tag, cnt, row_number() OVER (PARTITION BY end_sec ORDER BY cnt DESC, tag) AS rnk FROM counts)
WHERE rnk <= 10
"""

TRENDING_HASHTAGS_SQL = _TRENDING.format(
    ts="received_at", words=_WORDS_OF.format(t="text"), rows="SELECT * FROM posts WHERE text IS NOT NULL"
)

TRENDING_HASHTAGS_PER_LANGUAGE_SQL = f"""
WITH t AS (
    SELECT epoch_us(received_at) // 1000000 AS sec, lang, unnest({_WORDS_OF.format(t='text')}) AS word FROM posts WHERE text IS NOT NULL
), panes AS (
    SELECT sec, lang, word AS tag, count(*) AS cnt FROM t WHERE starts_with(word, '#') GROUP BY ALL
), counts AS (
    SELECT end_sec, lang, tag, CAST(sum(cnt) AS BIGINT) AS cnt
    FROM (SELECT unnest(range(sec + 1, sec + 301)) AS end_sec, lang, tag, cnt FROM panes) GROUP BY ALL
)
SELECT make_timestamp(end_sec * 1000000) AS window_end, lang, tag, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
    SELECT *, row_number() OVER (PARTITION BY end_sec, lang ORDER BY cnt DESC, tag) AS rnk FROM counts)
WHERE rnk <= 10
"""

TRENDING_HASHTAGS_EVENT_TIME_SQL = _TRENDING.format(
    ts="created_at",
    words=_WORDS_OF.format(t="text"),
    rows="SELECT DISTINCT post_id, created_at, text FROM posts WHERE text IS NOT NULL "
    "AND epoch_us(received_at) - epoch_us(created_at) <= 600000000",
)
