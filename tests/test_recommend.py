"""ALS fits on planted data and exact unrated recommendations."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.operators import ratings as R
from murmuration.operators import recommend as M


def _planted(spark, users=40, items=30, seed=1):
    rng = np.random.default_rng(seed)
    u = rng.normal(size=(users, 2))
    v = rng.normal(size=(items, 2))
    full = u @ v.T + 3.0
    rows = [(i, j, float(full[i, j])) for i in range(users) for j in range(items) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def test_als_beats_the_mean_on_low_rank_data(spark):
    ratings = _planted(spark)
    model = M.fit_als(ratings, rank=4, max_iter=15, reg=0.01, seed=3)
    err = M.model_errors(model, ratings).collect()[0]
    mean = R.mean_rating(ratings, ratings.limit(0)).collect()[0]["mean"]
    base = ratings.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).collect()[0][0]
    assert err["scored"] == err["rows"]
    assert err["rmse_all"] < 0.5 * base


def test_recommendations_are_exact_and_skip_rated_items(spark):
    ratings = _planted(spark, users=25, items=40, seed=4)
    model = M.fit_als(ratings, rank=3, max_iter=8, reg=0.05, seed=5)
    catalogue = spark.createDataFrame([(j,) for j in range(0, 40, 2)] + [(99,)], "item_id int")
    rated = ratings.select("user_id", "item_id")
    users = ratings.select("user_id").distinct()
    got = M.recommend_unrated(model, users, catalogue, rated, k=5).collect()
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    itf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    seen = {(r["user_id"], r["item_id"]) for r in rated.collect()}
    cat = {r["item_id"] for r in catalogue.collect()}
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(uf)
    for user, recs in by_user.items():
        recs.sort(key=lambda r: r["rnk"])
        cands = [(float(uf[user] @ itf[i]), i) for i in itf if i in cat and (user, i) not in seen]
        cands.sort(key=lambda x: (-x[0], x[1]))
        assert [r["item_id"] for r in recs] == [i for _, i in cands[:5]]
        assert all((user, r["item_id"]) not in seen for r in recs)


def _factors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "id int, features array<float>")


def test_equal_predictions_at_the_cut_go_by_item_id(spark):
    """All 300 items are alike, so the lists end among equal predictions, in whatever block."""
    model = SimpleNamespace(itemFactors=_factors(spark, [[0.5, 1.0]] * 300), userFactors=_factors(spark, [[1.0, 2.0], [-1.0, 0.0]]))
    items = spark.range(300).select(F.col("id").cast("int").alias("item_id"))
    rated = spark.createDataFrame([(0, 1), (0, 1), (1, 500)], "user_id int, item_id int")
    got = M.recommend_unrated(model, rated, items.orderBy(F.desc("item_id")), rated, k=5)
    lists = {r["user_id"]: [tuple(x) for x in r["list"]] for r in got.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rnk", "item_id"))).alias("list")).collect()}
    assert lists == {0: list(enumerate([0, 2, 3, 4, 5], 1)), 1: list(enumerate(range(5), 1))}


@pytest.mark.parametrize("at_once", [1 << 18, 400])
def test_short_items_are_skipped_without_a_difference(spark, monkeypatch, at_once):
    monkeypatch.setattr(M, "ITEMS_AT_ONCE", at_once)
    rng = np.random.default_rng(7)
    items = rng.normal(size=(2000, 4)) * rng.exponential(size=(2000, 1))
    users = rng.normal(size=(30, 4))
    model = SimpleNamespace(itemFactors=_factors(spark, items), userFactors=_factors(spark, users))
    rated = spark.createDataFrame([(u, int(i)) for u in range(29) for i in rng.integers(0, 2000, 40 * u)] + [(0, 5)], "user_id int, item_id int")
    asked = spark.range(30).select(F.col("id").alias("user_id"))
    got = M.recommend_unrated(model, asked, model.itemFactors.select(F.col("id").alias("item_id")), rated, k=10).collect()
    seen = {tuple(r) for r in rated.collect()}
    exact = items.astype(np.float32).astype(float) @ users.astype(np.float32).astype(float).T
    for u in range(30):
        best = sorted((i for i in range(2000) if (u, i) not in seen), key=lambda i: (-exact[i, u], i))[:10]
        assert [r["item_id"] for r in sorted((r for r in got if r["user_id"] == u), key=lambda r: r["rnk"])] == best
    assert sum(r["scored"] for r in got) < len(got) * min(at_once, 2000) / 2


def test_grid_marks_one_best_point(spark):
    ratings = _planted(spark, users=15, items=12, seed=6)
    rows, best = M.tune_als(ratings, ratings, points=M.grid(ranks=(2,), regs=(0.01, 10.0), iters=(3,)))
    assert len(rows) == 2 and sum(r[4] for r in rows) == 1
    winner = min(rows, key=lambda r: r[3])
    assert winner[4] and best is not None
