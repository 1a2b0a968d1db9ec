"""Sliding five-minute windows and per-window top tags."""

import datetime as dt
import random

from murmuration.operators import windows as W


def _tags(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, tag string")


def test_one_tag_counts_in_the_300_following_windows(spark):
    t0 = dt.datetime(2024, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    panes = W.second_panes(_tags(spark, [(t0, "#a")]), "ts", "tag")
    counts = W.sliding_counts(panes, "tag", 300).collect()
    base = int(t0.timestamp())
    assert sorted(r["end_sec"] - base for r in counts) == list(range(1, 301))
    assert {r["cnt"] for r in counts} == {1}


def test_fractional_seconds_use_the_same_windows(spark):
    t = dt.datetime(2024, 6, 1, 0, 0, 0, 500000, tzinfo=dt.timezone.utc)
    counts = W.sliding_counts(W.second_panes(_tags(spark, [(t, "#a")]), "ts", "tag"), "tag", 300).collect()
    base = int(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(r["end_sec"] - base for r in counts) == list(range(1, 301))


def test_sliding_counts_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=rng.randint(0, 900), microseconds=rng.randint(0, 999999)), rng.choice(["#a", "#b", "#c"])) for _ in range(200)]
    counts = W.sliding_counts(W.second_panes(_tags(spark, rows), "ts", "tag"), "tag", 300)
    got = {(r["end_sec"], r["tag"]): r["cnt"] for r in counts.collect()}
    want = {}
    for ts, tag in rows:
        t = ts.timestamp()
        for end in range(int(t) + 1, int(t) + 301):
            if end - 300 <= t < end:
                want[(end, tag)] = want.get((end, tag), 0) + 1
    assert got == want


def test_top_per_window_breaks_ties_by_tag(spark):
    counts = spark.createDataFrame([(10, f"#{c}", 2) for c in "lkjihgfedcba"] + [(10, "#z", 3)], "end_sec long, tag string, cnt long")
    top = W.top_per_window(counts, "tag", 10).orderBy("rnk").collect()
    assert [r["tag"] for r in top] == ["#z"] + [f"#{c}" for c in "abcdefghi"]
    assert [r["rnk"] for r in top] == list(range(1, 11))
