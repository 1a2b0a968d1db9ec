"""Rating splits, error measures, candidate sets and ranking rules on literal rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from murmuration.operators import ratings as R
from murmuration.operators.ranking import rank_all, top_k


def test_split_by_last_digit_with_sign(spark):
    df = spark.createDataFrame([(1, 1, 4.0, t) for t in (15, 16, 17, 18, -19, 0)], "user_id int, item_id int, rating double, ts long")
    got = [r["split"] for r in R.label_splits(df).orderBy(F.abs("ts")).collect()]
    assert got == ["train", "train", "validation", "validation", "test", "train"]


def test_split_sizes_include_empty_splits(spark):
    splits = R.label_splits(spark.createDataFrame([(1, 1, 4.0, 10)], "user_id int, item_id int, rating double, ts long"))
    personal = spark.createDataFrame([(0, 1, 5.0)], "user_id int, item_id int, rating double")
    assert {r["split"]: r["cnt"] for r in R.split_sizes(splits, personal).collect()} == {"train": 2, "validation": 0, "test": 0}


def test_rmse_counts_unscored_rows_as_zero_error(spark):
    scored = spark.createDataFrame(
        [(1.0, 4.0), (1.0, 5.0), (3.0, None), (2.0, float("nan"))], "rating double, prediction double"
    )
    row = R.error_summary(scored).collect()[0]
    assert (row["rows"], row["scored"]) == (4, 2)
    assert row["rmse_all"] == pytest.approx(2.5)
    assert row["rmse_scored"] == pytest.approx(math.sqrt(12.5))


def test_rmse_of_nothing_is_null(spark):
    row = R.error_summary(spark.createDataFrame([], "rating double, prediction double")).collect()[0]
    assert row["rows"] == 0 and row["rmse_all"] is None and row["rmse_scored"] is None


def test_unrated_keeps_items_rated_zero(spark):
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "user_id int, item_id int")
    personal = spark.createDataFrame([(0, 1, 5.0), (0, 2, 0.0)], "user_id int, item_id int, rating double")
    kept = R.unrated(pairs, personal.where("rating > 0"))
    assert sorted(r["item_id"] for r in kept.collect()) == [2, 3]


def test_fixed_factor_predictions(spark):
    training = spark.createDataFrame([(9, 17, 3.0)], "user_id int, item_id int, rating double")
    users, items = R.factor_tables(training)
    pairs = spark.createDataFrame([(9, 17), (9, 18)], "user_id int, item_id int")
    got = {r["item_id"]: r["prediction"] for r in R.with_predictions(pairs, users, items, how="left").collect()}
    # user 9 -> (2/8, 2/8); item 17 -> (2/8, 3/8)
    assert got == {17: pytest.approx(2 / 8 * 2 / 8 + 2 / 8 * 3 / 8), 18: None}


def test_ties_break_by_key(spark):
    df = spark.createDataFrame([(f"#t{i:02d}", 5) for i in range(11)], "tag string, cnt long")
    got = [r["tag"] for r in top_k(df, [F.desc("cnt"), F.asc("tag")], 10).orderBy("rnk").collect()]
    assert got == [f"#t{i:02d}" for i in range(10)]


def test_rank_all_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(f"k{i}", rng.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "tag string, cnt long")
    got = {r["tag"]: r["rnk"] for r in rank_all(df, [F.desc("cnt"), F.asc("tag")], partitions=5).collect()}
    want = {t: i + 1 for i, (t, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_strict_and_lenient_dates(spark):
    import datetime as dt

    from murmuration.functions.dates import lenient_date, strict_date

    df = spark.createDataFrame([("2014-02-30",), ("2014-3-4",), ("2014-03-04",)], "d string")
    got = df.select(lenient_date(F.col("d")).alias("l"), strict_date(F.col("d")).alias("s")).collect()
    assert [(r["l"], r["s"]) for r in got] == [
        (dt.date(2014, 3, 2), None),
        (dt.date(2014, 3, 4), None),
        (dt.date(2014, 3, 4), dt.date(2014, 3, 4)),
    ]


def test_first_rows_and_sort_by_count(spark):
    from murmuration.operators.ranking import first_rows, sort_by_count

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "tag string, cnt long")
    assert [r["tag"] for r in sort_by_count(df, "tag").collect()] == ["c", "a", "b"]
    assert [r["tag"] for r in first_rows(df, 2, [F.asc("tag")]).collect()] == ["a", "b"]
    assert first_rows(df, 2).count() == 2


def test_similar_items_over_several_parts_equal_brute_force(spark):
    rng = random.Random(4)
    rated = {(u, i): rng.randrange(1, 11) / 2 for u in range(30) for i in rng.sample(range(60), rng.randrange(1, 40))}
    rows = [(u, i, r, 5) for (u, i), r in rated.items()] + [(0, i, 1.0, 4) for u, i in rated if u == 0] + [(1, 99, 0.0, 9), (77, 500, 3.0, 1)]
    vectors = {i: {u: r for (u, j), r in rated.items() if j == i} for i in range(60)}
    length = {i: math.sqrt(sum(r * r for r in v.values())) for i, v in vectors.items()}
    expected = []
    for i, v in vectors.items():
        both = {j: v.keys() & w.keys() for j, w in vectors.items() if j != i and v.keys() & w.keys()}
        alike = sorted((-round(sum(v[u] * vectors[j][u] for u in us) / (length[i] * length[j]), 9), j, len(us)) for j, us in both.items())
        expected += [(i, n + 1, j, -s, us) for n, (s, j, us) in enumerate(alike[:5])]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double, ts long")
    for width in (7, 2048):
        found = R.similar_items(ratings, k=5, width=width).collect()
        assert sorted(tuple(r) for r in found) == [pytest.approx(e, abs=2e-9) for e in sorted(expected)]


def test_pairs_of_ratings_are_added_up_before_they_are_rows(spark):
    ratings = spark.range(400 * 200).selectExpr("int(id % 200) AS user_id", "int(id div 200) AS item_id", "double(id % 5 + 1) AS rating", "id AS ts")
    plan = R.similar_items(ratings)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan
