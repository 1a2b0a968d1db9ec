"""Archiving a post stream as JSON lines, one directory per micro-batch.

Each non-empty batch becomes ``root/batch_id=N`` holding one text file of JSON documents,
and its row count is recorded under ``root/_counts/batch_id=N``. A retried batch rewrites
both, so the archive stays exact across restarts. With a ``limit`` the job stops once more
than ``limit`` rows are stored: whole batches only, so the last batch may overshoot. A batch
that comes after that is not committed, so a later run with a higher limit archives it.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.posts import unmarked_posts_json
from murmuration.storage import path_exists
from murmuration.streaming.sinks import batch_dir, read_batches, start

COUNTS_SCHEMA = "rows bigint, batch_id bigint"


class ArchiveFull(Exception):
    """Raised by a batch that the limit leaves no room for; Spark then doesn't commit it."""


def stored_rows(spark: SparkSession, root: str, before_batch: int | None = None) -> int:
    """Rows archived by the batches before ``before_batch`` (all batches when None)."""
    counts = read_batches(spark, f"{root}/_counts", COUNTS_SCHEMA)
    if before_batch is not None:
        counts = counts.where(F.col("batch_id") < before_batch)
    return int(counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).collect()[0][0])


def archive_batch(root: str, limit: int | None = None, files: int = 1):
    """foreachBatch function writing each batch's unmarked JSON documents under ``root``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if limit is not None and stored_rows(spark, root, batch_id) > limit:
            raise ArchiveFull(f"more than {limit} rows are stored")
        docs = unmarked_posts_json(batch).select(F.col("json").alias("value"))
        n = 0
        if not docs.isEmpty():
            # Counted by the tasks that write, so that no document is made twice or kept in memory.
            written = Observation()
            rows = docs.repartition(files).observe(written, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("overwrite").text(batch_dir(root, batch_id))
            n = written.get["rows"]
        spark.range(1).select(F.lit(n).cast("bigint").alias("rows")).coalesce(1).write.mode("overwrite").parquet(
            batch_dir(f"{root}/_counts", batch_id)
        )

    return run


def archive_query(posts: DataFrame, root: str, checkpoint: str, trigger: dict, limit: int | None = None,
                  files: int = 1, name=None):
    """Start archiving ``posts``; refuses an existing archive unless its checkpoint exists too."""
    spark = posts.sparkSession
    if path_exists(spark, root) and not path_exists(spark, checkpoint):
        raise FileExistsError(f"archive {root} exists and is not being resumed from {checkpoint}")
    return start(posts, archive_batch(root, limit, files), checkpoint, trigger, name, mode="append")


def capture_until(posts: DataFrame, root: str, checkpoint: str, limit: int = 10_000,
                  trigger: dict | None = None, poll_seconds: float = 1.0):
    """Archive ``posts`` until more than ``limit`` rows are stored, then stop the query."""
    spark = posts.sparkSession
    query = archive_query(posts, root, checkpoint, trigger or {"processingTime": "5 seconds"}, limit)
    while query.isActive:
        if stored_rows(spark, root) > limit:
            query.stop()
            break
        try:
            query.awaitTermination(poll_seconds)
        except StreamingQueryException:
            break
    err = query.exception()
    if err is not None and ArchiveFull.__name__ not in str(err):
        raise RuntimeError(f"capture failed: {err}")
    return query


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived lines as (batch_id, line)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "batch_id bigint, line string")
    lines = spark.read.schema("value string, batch_id bigint").text(root)
    return lines.select("batch_id", F.col("value").alias("line"))
