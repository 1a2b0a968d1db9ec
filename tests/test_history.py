"""Merging captured and delivered posts into the stored history."""

import pytest

from murmuration.operators import history as H
from murmuration.sources.archive import parse_archived_posts

POSTS = (
    "post_id bigint, created_at timestamp, text string, user struct<id bigint, name string, lang string>, repost_count int"
)


def _archived(spark, *lines):
    return H.archived_records(parse_archived_posts(spark.createDataFrame(lines, "batch_ms bigint, line string"), "line").rows)


def _texts(history):
    return {r["post_id"]: (r["text"], r["origin"]) for r in history.collect()}


def test_precedence_and_repeated_merges(spark, scratch):
    """Posts made up for the test: one delivered and captured, one captured three times, one without an id."""
    table = f"{scratch}/history"
    first = _archived(spark, (1, '{"id": 1, "text": "old"}'), (5, '{"id": 2, "text": "a"}'), (5, '{"id": 2, "text": "b"}'), (4, '{"id": 2, "text": "c"}'), (6, '{"text": "no id"}'), (7, '{"id": 3'))
    assert _texts(H.merge_history(first, table)) == {1: ("old", "archive"), 2: ("b", "archive")}
    live = H.live_records(spark.createDataFrame([(1, None, None, None, 0), (1, None, None, None, 0)], POSTS))
    want = {1: (None, "live"), 2: ("b", "archive")}
    for records in (live, live, first):
        assert _texts(H.merge_history(records, table)) == want


def test_a_failed_merge_leaves_the_history_readable(spark, scratch):
    table = f"{scratch}/history"
    H.merge_history(_archived(spark, (1, '{"id": 1, "text": "kept"}')), table)
    failing = _archived(spark, (2, '{"id": 2, "text": "lost"}')).selectExpr("*", "raise_error('stopped for the test') as x").where("x is null").drop("x")
    with pytest.raises(Exception, match="stopped for the test"):
        H.merge_history(failing, table)
    assert _texts(H.read_history(spark, table)) == {1: ("kept", "archive")}
    assert _texts(H.merge_history(_archived(spark, (3, '{"id": 3, "text": "new"}')), table)) == {1: ("kept", "archive"), 3: ("new", "archive")}
