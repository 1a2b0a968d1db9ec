"""Reader for a JSON-lines capture of the post feed (one object per line).

The capture uses the feed's camelCase field names, omits null fields, and may hold lines
cut off mid-object, empty lines and repeated lines. Lines are parsed with a declared
schema (no inference pass over the data); a line that is not one complete object is set
aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.sources.ratings import Parsed

# Fields of a captured post that the jobs read, in the feed's own names.
CAPTURED_POST_SCHEMA = (
    "createdAt string, id bigint, text string, source string, isTruncated boolean, "
    "user struct<id: bigint, name: string, screenName: string, lang: string, followersCount: bigint>, "
    "place struct<name: string, countryCode: string, placeType: string>, "
    "repostCount int, hashtagEntities array<struct<text: string>>, withheldInCountries array<string>, "
    "_corrupt_record string"
)

# Capture time format, English month names and AM/PM, in UTC.
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a"


def parse_json_lines(lines: DataFrame, schema: str = CAPTURED_POST_SCHEMA) -> DataFrame:
    """``lines`` with a ``doc`` struct parsed by ``schema`` and a ``_valid`` flag.

    A line is valid if it is exactly one JSON object, white space around it aside. A field whose
    value has another type than declared is null.
    """
    doc = F.from_json("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    # Between brackets, one object is a list of one; a cut-off line or text after it is no list.
    listed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), "array<string>")
    parsed = lines.withColumn("doc", doc)
    valid = F.col("line").rlike(r"^\s*\{") & (F.size(listed) == 1)
    return parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def parse_archived_posts(archive: DataFrame, *keep: str) -> Parsed:
    """Typed posts from capture lines (batch_ms, line), and the rejected lines.

    Output columns: batch_ms, id, created_at, text, user_id, user_name, user_lang,
    repost_count, hashtags (the text of each hashtag entity, in order), and the input's
    columns ``keep``.
    """
    parsed = parse_json_lines(archive)
    created = F.try_to_timestamp(
        F.concat(F.col("doc.createdAt"), F.lit(" +0000")), F.lit(CREATED_AT_FORMAT + " Z")
    )
    rows = parsed.where("_valid").select(
        "batch_ms",
        F.col("doc.id").alias("id"),
        created.alias("created_at"),
        F.col("doc.text").alias("text"),
        F.col("doc.user.id").alias("user_id"),
        F.col("doc.user.name").alias("user_name"),
        F.col("doc.user.lang").alias("user_lang"),
        F.col("doc.repostCount").alias("repost_count"),
        F.transform("doc.hashtagEntities", lambda h: h["text"]).alias("hashtags"),
        *keep,
    )
    rejects = parsed.where(~F.col("_valid")).select("batch_ms", "line")
    return Parsed(rows, rejects)


def read_archived_posts(archive: DataFrame) -> DataFrame:
    return parse_archived_posts(archive).rows


def read_capture_files(spark, path: str, schema: str | None = None) -> DataFrame:
    """JSON-lines capture files (a file, folder or glob such as ``/captures/*/part-*``) as
    typed rows. With ``schema`` no inference pass is made; without it Spark infers the nested
    schema, which ``DataFrame.schema`` then describes."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
