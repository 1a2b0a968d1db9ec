"""Laws of the jobs whose output has no single exact answer, on the small tables."""

import json
import os

import numpy as np
import pytest
from murmuration.plans import posts as PO
from murmuration.plans import ratings as RA
from murmuration.plans import recommend as RE
from murmuration.plans import streams as ST


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _dense(features):
    out = []
    for r in features.collect():
        v = np.zeros(1000)
        for e in r["entries"]:
            v[e["bucket"]] = e["cnt"]
        out.append(v)
    return np.array(out)


def test_fit_als_covers_training_ids(spark, tables):
    factors = RE.fit_als(spark, tables)
    training = RA.training_with_personal(spark, tables)
    users = {r[0] for r in training.select("user_id").distinct().collect()}
    items = {r[0] for r in training.select("item_id").distinct().collect()}
    got = factors.collect()
    assert {r["id"] for r in got if r["kind"] == "user"} == users
    assert {r["id"] for r in got if r["kind"] == "item"} == items
    assert all(len(r["features"]) == 12 for r in got)


def test_als_test_rmse_laws(spark, tables):
    row = RE.als_test_rmse(spark, tables).collect()[0]
    base = RA.baseline_rmse(spark, tables).collect()[0]
    assert row["rows"] == base["test_rows"]
    assert row["baseline_rmse"] == pytest.approx(base["baseline_rmse"])
    assert row["rmse_all"] <= row["rmse_scored"] + 1e-12


def test_recommend_all_users_laws(spark, tables):
    recs = RE.recommend_all_users(spark, tables)
    rated = RA.read_ratings(spark, tables).select("user_id", "item_id").unionByName(
        RA.read_personal_ratings(spark, tables).select("user_id", "item_id")
    )
    assert recs.join(rated, ["user_id", "item_id"], "left_semi").count() == 0
    titles = RA.read_titles(spark, tables)
    assert recs.join(titles, "item_id", "left_anti").count() == 0
    by_user = {}
    for r in recs.collect():
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rnk"])
        assert [r["rnk"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 50
        assert all(a["prediction"] >= b["prediction"] for a, b in zip(rows, rows[1:]))


def test_recommend_for_personal_user_laws(spark, tables):
    rows = RE.recommend_for_personal_user(spark, tables, show=lambda _msg: None).orderBy("rnk").collect()
    seen = {r["item_id"] for r in RA.read_personal_ratings(spark, tables).where("user_id = 0").collect()}
    assert [r["rnk"] for r in rows] == list(range(1, len(rows) + 1))
    assert not seen & {r["item_id"] for r in rows}
    assert all(a["prediction"] >= b["prediction"] for a, b in zip(rows, rows[1:]))


def test_capture_and_archive_laws(spark, tables):
    unmarked = PO.unmarked_posts_json(spark, tables)
    archived = ST.archive_post_stream(spark, tables)
    assert sorted(json.loads(r["line"])["post_id"] for r in archived.collect()) == sorted(
        r["post_id"] for r in unmarked.collect()
    )
    captured = ST.capture_posts_archive(spark, tables)
    assert captured.count() >= min(10_001, unmarked.count())
    assert all("boundingBoxCoordinates" not in r["line"] for r in captured.collect())


def test_approx_summary_within_five_percent(spark, tables):
    exact = RA.rating_summary(spark, tables).collect()[0]
    approx = RA.approx_rating_summary(spark, tables).collect()[0]
    assert approx["ratings"] == exact["ratings"]
    for c in ("users", "items"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
