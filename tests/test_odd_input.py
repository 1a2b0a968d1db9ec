"""Input that once stopped a job or changed its result."""

import os

from pyspark.sql import functions as F

from murmuration.functions.dates import lenient_date
from murmuration.operators.ranking import rank_all
from murmuration.sources.archive import parse_archived_posts
from murmuration.streaming.archive import capture_until, read_archive


def test_over_long_date_groups_are_null(spark):
    """Dates made up for the test."""
    long = "1" * 20
    cases = {
        f"{long}-01-01": None, f"2014-{long}-01": None, f"2014-01-{long}": None, "9999-12-32": None,
        "2014-02-30": "2014-03-02", "2014-13-01": "2015-01-01", "1999-96000-1": "9998-12-01", "9999-12-31 x": "9999-12-31",
    }
    rows = spark.createDataFrame([(c,) for c in cases], "line string")
    found = {r.line: r.day for r in rows.select("line", lenient_date(F.col("line")).cast("string").alias("day")).collect()}
    assert found == cases


def test_a_capture_line_is_one_whole_object(spark):
    """Capture lines made up for the test, some damaged on purpose."""
    good = ['{"id":1,"repostCount":"many"}', '{"id":2}\r', ' {"id":3,"text":"a}{"} ', "{}"]
    bad = ['{"id":1}{"id":2}', '{"id":5} junk }', '{"id":6},{"id":7}', '{"id":8', "", "[]", "7"]
    archive = spark.createDataFrame([(0, x) for x in good + bad], "batch_ms bigint, line string")
    parsed = parse_archived_posts(archive)
    assert sorted((r.id or 0, r.repost_count) for r in parsed.rows.collect()) == [(0, None), (1, None), (2, None), (3, None)]
    assert sorted(r.line for r in parsed.rejects.collect()) == sorted(bad)


def test_a_resumed_capture_has_every_post_once(spark, scratch):
    source = os.path.join(scratch, "posts")
    for i in range(4):
        spark.range(3 * i, 3 * i + 3).withColumnRenamed("id", "post_id").withColumn("text", F.lit("x")).coalesce(1).write.mode("append").parquet(source)
    posts = spark.readStream.schema("post_id bigint, text string").option("maxFilesPerTrigger", 1).parquet(source)
    archive, checkpoint, now = f"{scratch}/archive", f"{scratch}/checkpoint", {"availableNow": True}
    capture_until(posts, archive, checkpoint, 4, now, poll_seconds=0.1)
    first = read_archive(spark, archive)
    assert first.count() == 6 and dict(first.dtypes)["batch_id"] == "bigint"
    capture_until(posts, archive, checkpoint, 100, now, poll_seconds=0.1)
    ids = read_archive(spark, archive).select(F.get_json_object("line", "$.post_id").cast("int").alias("id"))
    assert sorted(r.id for r in ids.collect()) == list(range(12))


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_all(spark.range(100_000).select(F.xxhash64("id").alias("v")), [F.col("v")], partitions=8)
        n, low, high = ranked.agg(F.count_distinct("rnk"), F.min("rnk"), F.max("rnk")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (n, low, high) == (100_000, 1, 100_000)
