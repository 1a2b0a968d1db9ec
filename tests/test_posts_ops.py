"""Post-level operators: first posts despite copies, JSON documents and the marker rule."""

import json

from murmuration.functions.json import BOUNDING_BOX_MARKER
from murmuration.operators import posts as P
from murmuration.sources.streams import POST_SCHEMA


def test_smallest_ids_see_through_copies(spark):
    rows = [(1, "a")] * 7 + [(2, "b")] * 5 + [(i, str(i)) for i in range(3, 30)]
    df = spark.createDataFrame(rows, "post_id long, text string")
    assert P.smallest_ids(df, 4) == [1, 2, 3, 4]
    got = P.first_posts(df, 4, "text").orderBy("post_id").collect()
    assert [(r["post_id"], r["text"]) for r in got] == [(1, "a"), (2, "b"), (3, "3"), (4, "4")]
    assert P.smallest_ids(df.limit(0), 4) == []


def _post(pid, text, coords=None, place=True):
    place_row = ("p1", "Town", "US", "city", coords) if place else None
    return (pid, None, None, text, "en", (1, "u", None, "en", 3), place_row, 0, "<a>app</a>")


def test_marker_rule_and_json_round_trip(spark):
    # Made-up posts: coordinates set, coordinates null, the marker in the text, no place.
    rows = [
        _post(1, "hello", [[1.0, 2.0]]),
        _post(2, "hello", None),
        _post(3, f"about {BOUNDING_BOX_MARKER}"),
        _post(4, "emoji \U0001F600 \"quoted\"", place=False),
    ]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    kept = {r["post_id"]: r["json"] for r in P.unmarked_posts_json(df).collect()}
    assert set(kept) == {2, 4}
    doc = json.loads(kept[4])
    assert doc["text"] == "emoji \U0001F600 \"quoted\"" and "place" not in doc and "created_at" not in doc
    assert doc["user"] == {"id": 1, "screen_name": "u", "lang": "en", "followers_count": 3}
    assert "boundingBoxCoordinates" not in json.loads(kept[2])["place"]
