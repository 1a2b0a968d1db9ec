"""Unbounded line and post sources.

A live text feed can come from a socket (for demonstrations) or, replayably, from a folder
that receives text or Parquet files; posts arrive as JSON lines with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fields of a delivered post, as stored in the posts table.
POST_SCHEMA = (
    "post_id bigint, created_at timestamp, received_at timestamp, text string, lang string, "
    "user struct<id: bigint, screen_name: string, name: string, lang: string, followers_count: bigint>, "
    "place struct<id: string, full_name: string, country_code: string, place_type: string, "
    "boundingBoxCoordinates: array<array<double>>>, repost_count int, source string"
)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as a stream with one column ``value`` (not replayable)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder`` as a replayable stream (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def json_posts(spark: SparkSession, folder: str, schema: str = POST_SCHEMA, max_files_per_trigger: int | None = None):
    """Posts delivered as JSON lines into ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)
