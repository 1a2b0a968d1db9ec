"""Matrix-factorisation recommenders on Spark ML's ALS.

A fitted model is used through its factor tables (``userFactors``, ``itemFactors``), so
scoring, evaluation and ranking are ordinary joins and aggregations (see
``operators.ratings``). Recommending "the best k items a user has not rated" is exact and
skips most pairs: items are looked at by falling length of their factors, in blocks, and a
prediction can't exceed the product of two lengths. Once that product is below a user's
k-th best prediction, no later block can matter to that user.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from murmuration.operators import ratings as R
from murmuration.storage import ensure_checkpoint_dir

ROWS_PER_BLOCK = 2_000_000
"""Ratings in one block of the factorisation, the unit that a task holds in memory."""
ITEMS_AT_ONCE, BLOCK = 1 << 18, 128
"""Items whose factors are sent to every task together, and items compared at a time."""


def fit_als(training: DataFrame, rank: int = 12, max_iter: int = 10, reg: float = 0.1, seed: int = 42):
    """Explicit-feedback ALS on (user_id, item_id, rating); the training set is cached during the fit."""
    from pyspark.ml.recommendation import ALS

    # ALS cuts the lineage of its factor RDDs every 10 iterations into the checkpoint folder.
    ensure_checkpoint_dir(training.sparkSession)
    # A caller that has cached the training set keeps it: fits may share it.
    own = not (training.storageLevel.useMemory or training.storageLevel.useDisk)
    cached = training.select("user_id", "item_id", "rating").persist() if own else training
    try:
        blocks = max(10, math.ceil(cached.count() / ROWS_PER_BLOCK))
        als = ALS(
            numUserBlocks=blocks,
            numItemBlocks=blocks,
            rank=rank,
            maxIter=max_iter,
            regParam=reg,
            seed=seed,
            userCol="user_id",
            itemCol="item_id",
            ratingCol="rating",
            coldStartStrategy="nan",
            implicitPrefs=False,
        )
        return als.fit(cached)
    finally:
        if own:
            cached.unpersist()


def factor_rows(model) -> DataFrame:
    """Both factor tables as (kind, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def save_factors(model, path: str) -> None:
    """Write the user and item factor tables under ``path``/users and ``path``/items (new folders)."""
    model.userFactors.write.parquet(f"{path}/users")
    model.itemFactors.write.parquet(f"{path}/items")


def model_errors(model, rows: DataFrame) -> DataFrame:
    """(rows, scored, rmse_all, rmse_scored) of the model's predictions on ``rows``."""
    scored = R.with_predictions(rows, model.userFactors, model.itemFactors, how="left")
    return R.error_summary(scored)


class GridPoint(NamedTuple):
    rank: int
    reg: float
    iters: int


def grid(ranks: Sequence[int] = (8, 12), regs: Sequence[float] = (0.1, 1.0, 10.0), iters: Sequence[int] = (10, 20)):
    """Grid points in search order: rank, then regularisation, then iterations."""
    return [GridPoint(r, g, i) for r in ranks for g in regs for i in iters]


def tune_als(training: DataFrame, validation: DataFrame, points=None, seed: int = 42, parallelism: int = 4):
    """Fit every grid point on ``training`` and score it on ``validation`` by rmse_all.

    Returns (metrics rows in grid order, best model): the lowest validation RMSE wins, the
    earliest point in grid order on ties. No refit on training plus validation. Like Spark
    ML's ``CrossValidator(parallelism=...)``, up to ``parallelism`` fits are submitted at
    once from driver threads; they share the cached training and validation sets, and
    seeded fits give the same factors whatever the order.
    """
    from concurrent.futures import ThreadPoolExecutor

    points = points or grid()
    cached = training.select("user_id", "item_id", "rating").persist()
    held_out = validation.select("user_id", "item_id", "rating").persist()

    def evaluate(p):
        model = fit_als(cached, p.rank, p.iters, p.reg, seed)
        return model, model_errors(model, held_out).collect()[0]["rmse_all"]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = list(pool.map(evaluate, points))
    finally:
        cached.unpersist()
        held_out.unpersist()
    best_index = -1
    for i, (_, rmse) in enumerate(fitted):
        if rmse is None or math.isnan(rmse):
            continue
        if best_index < 0 or rmse < fitted[best_index][1]:
            best_index = i
    rows = [(p.rank, p.reg, p.iters, rmse, i == best_index) for i, (p, (_, rmse)) in enumerate(zip(points, fitted))]
    return rows, (fitted[best_index][0] if best_index >= 0 else None)


def recommend_unrated(model, users: DataFrame, catalogue: DataFrame, rated: DataFrame, k: int = 50) -> DataFrame:
    """For every user in ``users``, the ``k`` best catalogue items the model can score and the
    user has not rated: (user_id, rnk, item_id, prediction, scored).

    Equal predictions go by ``item_id``. ``scored`` is how many items had to be compared for
    the user. Items go to the tasks ``ITEMS_AT_ONCE`` at a time; of a larger catalogue, each
    portion gives its own best ``k``, and the best of all are kept.
    """
    known = model.userFactors.join(users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    items = model.itemFactors.join(catalogue.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi")
    done = rated.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("rated"))
    asked = known.join(done, "id", "left").select("id", "features", F.coalesce("rated", F.array().cast("array<int>")).alias("rated"))
    portions = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = []
    for portion in range(portions):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).collect()
        found.append(asked.mapInArrow(_best_of(rows, k), "user_id int, item_id int, prediction double, scored bigint"))
    best = reduce(DataFrame.unionByName, found)
    scored = best.groupBy("user_id").agg(F.max("scored").alias("scored")) if portions > 1 else None
    ranked = R.best_per_user(best, k)
    if scored is not None:
        ranked = ranked.drop("scored").join(scored, "user_id")
    return ranked.select("user_id", F.col("rnk").cast("int"), "item_id", "prediction", "scored")


def _best_of(rows: list[Row], k: int):
    """The best ``k`` of ``rows`` (id, features) for each user of a batch, those already rated left out."""
    factors = np.array([r["features"] for r in rows], dtype=np.float64)
    lengths = np.linalg.norm(factors, axis=1) if rows else np.zeros(0)
    order = np.argsort(-lengths)
    ids, lengths, factors = np.array([r["id"] for r in rows], dtype=np.int64)[order], lengths[order], factors[order]
    by_id = np.argsort(ids)

    def places(rated: np.ndarray) -> np.ndarray:
        at = np.searchsorted(ids, rated, sorter=by_id)
        at = by_id[at[at < len(ids)]] if len(ids) else by_id[:0]
        return at[np.isin(ids[at], rated)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = np.array(batch.column(1).to_pylist(), dtype=np.float64)
            rated = [places(np.array(r, dtype=np.int64)) for r in batch.column(2).to_pylist()]
            owner, rated = np.repeat(np.arange(len(batch)), [len(r) for r in rated]), np.concatenate([*rated, by_id[:0]])
            reach = np.linalg.norm(users, axis=1) * (1 + 1e-9) if len(batch) else np.zeros(0)
            best, items = np.full((len(batch), k), -np.inf), np.full((len(batch), k), np.iinfo(np.int64).max)
            compared = np.zeros(len(batch), dtype=np.int64)
            for start in range(0, len(ids), BLOCK):
                active = np.flatnonzero(reach * lengths[start] >= best[:, -1])
                if not len(active):
                    break
                block = slice(start, start + BLOCK)
                scores = np.full((len(batch), len(ids[block])), -np.inf)
                scores[active] = users[active] @ factors[block].T
                here = (rated >= start) & (rated < start + BLOCK)
                scores[owner[here], rated[here] - start] = -np.inf
                both = np.concatenate([best[active], scores[active]], axis=1)
                named = np.concatenate([items[active], np.broadcast_to(ids[block], (len(active), len(ids[block])))], axis=1)
                first = np.lexsort((named, -both), axis=1)[:, :k]
                best[active], items[active] = np.take_along_axis(both, first, 1), np.take_along_axis(named, first, 1)
                compared[active] += len(ids[block])
            user, rank = np.nonzero(best > -np.inf)
            columns = [batch.column(0).take(pa.array(user)), pa.array(items[user, rank].astype(np.int32)), pa.array(best[user, rank]), pa.array(compared[user])]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "item_id", "prediction", "scored"])

    return run
