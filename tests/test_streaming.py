"""Stream replays compared with batch results, restarts from checkpoints, bounded capture."""

import os

from pyspark.sql import functions as F

from murmuration.functions.text import words
from murmuration.operators import posts as P
from murmuration.operators import windows as W
from murmuration.plans import streams
from murmuration.sources.streams import POST_SCHEMA, socket_lines, text_lines
from murmuration.sources.tables import read_folder_stream, read_table_stream
from murmuration.streaming import archive as A
from murmuration.streaming import counts as C
from murmuration.streaming import event_trends as E
from murmuration.streaming import trending as T
from murmuration.streaming.sinks import await_done, changelog, read_batches

NOW = {"availableNow": True}


def _posts(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "posts.parquet"))


def _write_parts(df, folder, parts, by="post_id"):
    """Write ``df`` as one Parquet file per range of ``by`` (a replayable stream folder)."""
    by = F.unix_micros(by) if by.endswith("_at") else F.col(by)
    lo, hi = df.agg(F.min(by), F.max(by)).collect()[0]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((by >= lo + i * step) & (by < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stream(spark, folder):
    return read_folder_stream(spark, f"{folder}/*", POST_SCHEMA, max_files_per_trigger=1)


def test_socket_source_is_a_stream(spark):
    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value"]


def test_running_word_counts_resume_after_restart(spark, scratch):
    src, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    for lines in (["a b"], ["a", ""]):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(f"{src}/{len(lines)}")
        await_done(C.running_counts(C.word_stream(text_lines(spark, f"{src}/*")), "word", ckpt, NOW))
    assert {r["word"]: r["cnt"] for r in C.current_counts(spark, ckpt, "word").collect()} == {"a": 2, "b": 1, "": 1}


def test_running_hashtag_counts_replay_equals_batch(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    _write_parts(posts, f"{scratch}/in", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    await_done(C.running_counts(C.hashtag_stream(_stream(spark, f"{scratch}/in")), "tag", ckpt, NOW, updates=changelog(out)))
    want = {r["tag"]: r["count"] for r in P.hashtag_rows(posts, distinct=False).groupBy("tag").count().collect()}
    assert {r["tag"]: r["cnt"] for r in C.current_counts(spark, ckpt, "tag").collect()} == want
    updates = read_batches(spark, out)
    assert len(updates.select("batch_id").distinct().collect()) == 3
    assert {r["tag"]: r["cnt"] for r in updates.groupBy("tag").agg(F.max("cnt").alias("cnt")).collect()} == want


def test_a_job_called_again_by_name_goes_on(spark, small_dir, scratch):
    """The second call finds a new file and adds only that; the first file isn't counted again."""
    lines = spark.read.parquet(os.path.join(small_dir, "log_lines.parquet"))
    parts = lines.randomSplit([0.5, 0.5], 1)
    run = os.path.basename(scratch)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/log_lines.parquet")
        found = {r["word"]: r["cnt"] for r in streams.running_word_counts(spark, scratch, run).collect()}
    want = lines.select(F.explode(words("value")).alias("word")).groupBy("word").count().collect()
    assert found == {r["word"]: r["count"] for r in want}


def _batch_trending(rows, ts):
    counts = W.sliding_counts(W.second_panes(rows, ts, "tag"), "tag", 300)
    return {(r["end_sec"], r["tag"]): (r["cnt"], r["rnk"]) for r in W.top_per_window(counts, "tag", 10).collect()}


def _stream_trending(spark, store):
    ranking = T.current_ranking(spark, store).withColumn("end_sec", F.unix_seconds("window_end"))
    return {(r["end_sec"], r["tag"]): (r["cnt"], r["rnk"]) for r in ranking.collect()}


def test_arrival_time_trending_replay_equals_batch(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    _write_parts(posts, f"{scratch}/in", 3)
    tags = T.tag_seconds(_stream(spark, f"{scratch}/in"), "received_at", distinct=False)
    await_done(T.trending_query(tags, f"{scratch}/store", f"{scratch}/ckpt", NOW))
    want = _batch_trending(P.hashtag_rows(posts, "received_at", distinct=False), "received_at")
    assert _stream_trending(spark, f"{scratch}/store") == want


def test_language_trends_replay_equals_each_language_alone(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    _write_parts(posts, f"{scratch}/in", 3)
    tags = T.tag_seconds(_stream(spark, f"{scratch}/in"), "received_at", distinct=False, within="lang")
    await_done(T.trending_query(tags, f"{scratch}/store", f"{scratch}/ckpt", NOW, within="lang"))
    found = T.current_ranking(spark, f"{scratch}/store", "lang").withColumn("end_sec", F.unix_seconds("window_end")).collect()
    langs = {r["lang"] for r in found}
    assert len(langs) > 1
    for lang in langs:
        alone = P.hashtag_rows(posts.where(F.col("lang").eqNullSafe(lang)), "received_at", distinct=False)
        assert {(r["end_sec"], r["tag"]): (r["cnt"], r["rnk"]) for r in found if r["lang"] == lang} == _batch_trending(alone, "received_at")


def test_a_backlog_comes_in_batches_of_limited_size(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    posts.repartition(6).write.parquet(f"{scratch}/posts.parquet")
    for limit, batches in ((1000, 6), (8 << 30, 1)):
        out = f"{scratch}/out-{limit}"
        tags = C.hashtag_stream(read_table_stream(spark, scratch, "posts", max_bytes_per_trigger=limit))
        await_done(C.running_counts(tags, "tag", f"{out}/ckpt", NOW, updates=changelog(f"{out}/log")))
        assert read_batches(spark, f"{out}/log").select("batch_id").distinct().count() == batches
        want = P.hashtag_rows(posts, distinct=False).groupBy("tag").count()
        assert sorted(C.current_counts(spark, f"{out}/ckpt", "tag").collect()) == sorted(want.collect())


def _event_time_ranking(spark, folder):
    tags = E.on_time_tags(_stream(spark, f"{folder}/in"))
    await_done(E.closed_windows_query(tags, f"{folder}/ranks", f"{folder}/ckpt", NOW))
    ranking = E.ranking(spark, f"{folder}/ranks", f"{folder}/ckpt").withColumn("end_sec", F.unix_seconds("window_end"))
    rows = [((r["end_sec"], r["tag"]), (r["cnt"], r["rnk"])) for r in ranking.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_event_time_trending_replay_equals_batch(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    _write_parts(posts, f"{scratch}/in", 5, by="received_at")
    on_time = posts.where(F.unix_micros("received_at") - F.unix_micros("created_at") <= 600_000_000)
    want = _batch_trending(P.hashtag_rows(on_time, "created_at"), "created_at")
    assert _event_time_ranking(spark, scratch) == want
    closed = read_batches(spark, f"{scratch}/ranks")
    assert closed.select("batch_id").distinct().count() > 2
    held = E.state_reader(spark, f"{scratch}/ckpt", stateVarName="counts").select("key.slice").distinct().count()
    assert held <= (600 + 300) // E.SLICE + 2


def test_a_fast_clock_closes_no_window(spark, scratch):
    """Posts made up for the test: the first one is dated two hours ahead, others come late or twice."""
    at = 1_700_000_000
    rows = [
        [(1, at + 7200, at, "#ahead")],
        [(2, at + 5, at + 6, "#a #b"), (3, at - 700, at + 7, "#late"), (2, at + 5, at + 8, "#a #b")],
        [(4, at + 20, at + 300, "#a"), (2, at + 5, at + 301, "#a #b")],
        [(5, at + 9000, at + 9001, "#c")],
    ]
    for i, batch in enumerate(rows):
        posts = spark.createDataFrame(batch, "post_id bigint, c bigint, r bigint, text string")
        posts = posts.select("post_id", F.timestamp_seconds("c").alias("created_at"), F.timestamp_seconds("r").alias("received_at"), "text")
        posts.coalesce(1).write.parquet(f"{scratch}/in/{i}")
    found = _event_time_ranking(spark, scratch)
    want = {}
    for second, tags in ((5, "ab"), (20, "a")):
        for end in range(at + second + 1, at + second + 301):
            for tag in tags:
                want[end, f"#{tag}"] = want.get((end, f"#{tag}"), 0) + 1
    want |= {(at + s + k, tag): 1 for s, tag in ((7200, "#ahead"), (9000, "#c")) for k in range(1, 301)}
    assert {k: v[0] for k, v in found.items()} == want


def test_archive_resumes_without_duplicates(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    _write_parts(posts, f"{scratch}/all", 3)
    src = f"{scratch}/in"
    for i in range(2):
        spark.read.parquet(f"{scratch}/all/part{i}").coalesce(1).write.parquet(f"{src}/part{i}")
    root, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    await_done(A.archive_query(_stream(spark, src), root, ckpt, NOW))
    spark.read.parquet(f"{scratch}/all/part2").coalesce(1).write.parquet(f"{src}/part2")
    await_done(A.archive_query(_stream(spark, src), root, ckpt, NOW))
    lines = A.read_archive(spark, root)
    assert sorted(r["line"] for r in lines.collect()) == sorted(r["json"] for r in P.unmarked_posts_json(posts).collect())
    for b in lines.select("batch_id").distinct().collect():
        files = [f for f in os.listdir(f"{root}/batch_id={b['batch_id']}") if f.startswith("part-")]
        assert len(files) == 1


def test_archive_takes_small_table_files_together(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    posts.repartition(5).write.parquet(f"{scratch}/posts.parquet")
    lines = streams.archive_post_stream(spark, scratch)
    assert sorted(r["line"] for r in lines.collect()) == sorted(r["json"] for r in P.unmarked_posts_json(posts).collect())
    assert lines.select("batch_id").distinct().count() == 1


def test_archive_counts_the_rows_of_every_batch(spark, small_dir, scratch):
    posts = _posts(spark, small_dir)
    _write_parts(posts, f"{scratch}/in", 2)
    posts.limit(0).coalesce(1).write.parquet(f"{scratch}/in/part2")
    root = f"{scratch}/archive"
    await_done(A.archive_query(_stream(spark, f"{scratch}/in"), root, f"{scratch}/ckpt", NOW))
    written = {r["batch_id"]: r["count"] for r in A.read_archive(spark, root).groupBy("batch_id").count().collect()}
    counted = {r["batch_id"]: r["rows"] for r in read_batches(spark, f"{root}/_counts", A.COUNTS_SCHEMA).collect()}
    assert len(written) == 2 and {b: n for b, n in counted.items() if n} == written


def test_archive_refuses_foreign_root(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/archive")
    try:
        A.archive_query(_stream(spark, scratch), f"{scratch}/archive", f"{scratch}/ckpt", NOW)
    except FileExistsError:
        return
    raise AssertionError("an existing archive was accepted without its checkpoint")


def test_capture_stops_after_the_batch_that_passes_the_limit(spark, small_dir, scratch):
    posts = P.unmarked_posts_json(_posts(spark, small_dir)).select("post_id")
    ids = [r["post_id"] for r in posts.orderBy("post_id").limit(8).collect()]
    full = _posts(spark, small_dir)
    src = f"{scratch}/in"
    start = 0
    for i, size in enumerate([2, 0, 2, 3, 1]):
        chosen = ids[start:start + size]
        start += size
        part = full.where(F.col("post_id").isin(chosen)).dropDuplicates(["post_id"]) if chosen else full.limit(0)
        part.coalesce(1).write.parquet(f"{src}/b{i}")
    A.capture_until(_stream(spark, src), f"{scratch}/archive", f"{scratch}/ckpt", limit=4, trigger=NOW)
    lines = A.read_archive(spark, f"{scratch}/archive")
    assert lines.count() == 7
    assert lines.select("batch_id").distinct().count() == 3
