"""Recommendation jobs: fit, tune and evaluate ALS, and recommend unseen catalogue items.

Training data is the train split of the ratings file plus the positive personal ratings
(see ``plans.ratings``). Fits are seeded so that reruns give the same factors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import ratings as R
from murmuration.operators import recommend as M
from murmuration.plans.ratings import TOP_ITEMS, REPORT_USER, _personal, _ratings, _splits, _titles
from murmuration.storage import run_folder

log = logging.getLogger(__name__)

# Model settings of the production fit.
RANK = 12
ITERATIONS = 10
REGULARIZATION = 0.1
SEED = 42


def _training(spark: SparkSession, root: str):
    splits = _splits(spark, root)
    return splits, R.training_set(splits, _personal(spark, root))


def _cached_splits(spark: SparkSession, root: str):
    """Labelled ratings read once and cached, for jobs that pass over them several times."""
    return _splits(spark, root).persist()


def fit_model(spark: SparkSession, root: str):
    _, training = _training(spark, root)
    return M.fit_als(training, RANK, ITERATIONS, REGULARIZATION, SEED)


def fit_als(spark: SparkSession, root: str) -> DataFrame:
    """User and item factors of the seeded rank-12 fit; both tables are also saved."""
    model = fit_model(spark, root)
    M.save_factors(model, f"{run_folder(spark, 'fit_als')}/factors")
    return M.factor_rows(model)


def tune_als(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of the 12-point grid and the best point, whose factors are saved for later scoring."""
    splits, training = _training(spark, root)
    rows, best = M.tune_als(training, R.split_rows(splits, R.VALIDATION), seed=SEED)
    if best:
        M.save_factors(best, f"{run_folder(spark, 'tune_als')}/factors")
    return spark.createDataFrame(rows, "rank int, reg double, iters int, validation_rmse double, best boolean")


def tuned_recommendations(spark: SparkSession, root: str, show=log.info) -> DataFrame:
    """Fifty unseen titles for every personal user, by the best model of the grid.

    The best point, fitted on the training set only, is saved and tested; its settings and test
    RMSE stand on every row. Each point's validation RMSE and the gain over the mean are shown.
    """
    splits = _cached_splits(spark, root)
    try:
        personal = _personal(spark, root)
        training = R.training_set(splits, personal)
        rows, model = M.tune_als(training, R.split_rows(splits, R.VALIDATION), seed=SEED)
        for rank, reg, iters, rmse, _ in rows:
            show(f"rank {rank}, regularisation {reg}, {iters} iterations: validation RMSE {rmse}")
        M.save_factors(model, f"{run_folder(spark, 'tuned_recommendations')}/factors")
        test = _evaluation_of(splits, training, model).first()
        show(f"Test RMSE {test['rmse_all']}, that of the mean {test['baseline_rmse']}: {test['improvement']}% better")
    finally:
        splits.unpersist()
    titles = _titles(spark, root)
    best = M.recommend_unrated(model, personal, titles, personal, TOP_ITEMS).drop("scored").join(titles, "item_id")
    rank, reg, iters = next(r[:3] for r in rows if r[4])
    return best.select(
        "user_id", "rnk", "item_id", "title", "prediction", F.lit(rank).alias("rank"), F.lit(reg).alias("reg"), F.lit(iters).alias("iters"),
        F.lit(test["rmse_all"]).alias("test_rmse"),
    )


def _evaluation(spark: SparkSession, root: str, model) -> DataFrame:
    splits, training = _training(spark, root)
    return _evaluation_of(splits, training, model)


def _evaluation_of(splits: DataFrame, training: DataFrame, model) -> DataFrame:
    test = R.split_rows(splits, R.TEST)
    errors = M.model_errors(model, test)
    base = R.baseline_rmse(test, R.mean_rating(training, R.split_rows(splits, R.VALIDATION)))
    both = errors.join(base.select("baseline_rmse"), how="cross")
    return both.select(
        "rows", "scored", "rmse_all", "rmse_scored", "baseline_rmse",
        R.improvement(F.col("rmse_all"), F.col("baseline_rmse")).alias("improvement"),
    )


def als_test_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the fitted model, the mean-rating baseline and the gain over it."""
    result = _evaluation(spark, root, fit_model(spark, root))
    # One row: hand it back as a local table so nothing is recomputed from the fit's inputs.
    return spark.createDataFrame(result.collect(), result.schema)


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Every training user's fifty best catalogue items they have not rated."""
    splits, training = _training(spark, root)
    model = M.fit_als(training, RANK, ITERATIONS, REGULARIZATION, SEED)
    rated = _ratings(spark, root).select("user_id", "item_id").unionByName(
        _personal(spark, root).select("user_id", "item_id")
    )
    users = training.select("user_id").distinct()
    return M.recommend_unrated(model, users, _titles(spark, root), rated, TOP_ITEMS).drop("scored")


def recommend_for_personal_user(spark: SparkSession, root: str, show=log.info) -> DataFrame:
    """Fit on ratings plus personal ratings, report counts and test RMSE, and list user 0's
    fifty best unseen catalogue titles: (rnk, item_id, title, prediction)."""
    splits = _cached_splits(spark, root)
    try:
        return _personal_report(spark, root, splits, show)
    finally:
        splits.unpersist()


def _personal_report(spark: SparkSession, root: str, splits: DataFrame, show) -> DataFrame:
    ratings = splits.drop("split")
    summary = ratings.agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    ).collect()[0]
    show(f"Got {summary['ratings']} ratings from {summary['users']} users on {summary['items']} items.")
    personal = _personal(spark, root)
    training = R.training_set(splits, personal)
    sizes = {r["split"]: r["cnt"] for r in R.split_sizes(splits, personal).collect()}
    show(f"Training: {sizes.get('train', 0)}, validation: {sizes.get('validation', 0)}, test: {sizes.get('test', 0)}.")
    model = M.fit_als(training, RANK, ITERATIONS, REGULARIZATION, SEED)
    ev = _evaluation_of(splits, training, model).collect()[0]
    show(
        f"Test RMSE {ev['rmse_all']} (over {ev['rows']} rows, {ev['scored']} scored); mean baseline "
        f"{ev['baseline_rmse']}; improvement {ev['improvement']}%."
    )
    titles = _titles(spark, root)
    rated = personal.where(F.col("user_id") == REPORT_USER)
    candidates = R.unrated(titles.select(F.lit(REPORT_USER).alias("user_id"), "item_id"), rated)
    scored = R.with_predictions(candidates, model.userFactors, model.itemFactors).where(~F.isnan("prediction"))
    best = R.best_for_user(scored, TOP_ITEMS).join(titles, "item_id")
    result = best.select(F.col("rnk").cast("int"), "item_id", "title", "prediction")
    rows = result.orderBy("rnk").collect()
    for r in rows:
        show(f"{r['rnk']:2d}: {r['title']}")
    # At most fifty rows: returned as a local table, independent of the cached inputs.
    return spark.createDataFrame(rows, result.schema)
