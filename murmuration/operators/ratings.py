"""Rating splits, baselines, factor-table scoring and error measures.

Factor tables have columns (id int, features array<float|double>): one for users and one
for items. Scoring joins a table of (user_id, item_id) pairs with both factor tables and
takes the dot product, so the same code serves a fitted ALS model and given factors. A pair
whose user or item has no factors gets no prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.item_pairs import best_pairs
from murmuration.operators.ranking import rank_all, top_k, top_k_per_group

TRAIN, VALIDATION, TEST = "train", "validation", "test"
SPLITS = (TRAIN, VALIDATION, TEST)


def label_splits(ratings: DataFrame, modulus: int = 10, cuts: tuple[int, int] = (6, 8)) -> DataFrame:
    """Add ``split`` from ``ts % modulus`` (remainder with the sign of ts).

    Remainders below ``cuts[0]`` (negatives included) are train, below ``cuts[1]``
    validation, the rest test. The split is neither random nor by time.
    """
    r = F.col("ts") % F.lit(modulus)
    return ratings.withColumn(
        "split", F.when(r < cuts[0], TRAIN).when(r < cuts[1], VALIDATION).otherwise(TEST)
    )


def split_rows(splits: DataFrame, name: str) -> DataFrame:
    return splits.where(F.col("split") == name).select("user_id", "item_id", "rating")


def training_set(splits: DataFrame, personal: DataFrame) -> DataFrame:
    """Train rows plus personal rows (bag union; copies and re-ratings stay)."""
    return split_rows(splits, TRAIN).unionByName(personal.select("user_id", "item_id", "rating"))


def split_sizes(splits: DataFrame, personal: DataFrame) -> DataFrame:
    """Rows per split, personal rows counted in train; every split appears, 0 when empty."""
    spark = splits.sparkSession
    labels = splits.select("split").unionByName(personal.select(F.lit(TRAIN).alias("split")))
    counts = labels.groupBy("split").agg(F.count(F.lit(1)).alias("cnt"))
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )


def mean_rating(training: DataFrame, validation: DataFrame) -> DataFrame:
    """One row (n, mean) over training and validation rows together, copies counted."""
    both = training.select("rating").unionByName(validation.select("rating"))
    return both.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def baseline_rmse(test: DataFrame, mean: DataFrame) -> DataFrame:
    """One row (test_rows, baseline_rmse): error of always predicting ``mean.mean``."""
    m = mean.select("mean").scalar()
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((m - F.col("rating")) ** 2)).alias("baseline_rmse"),
    )


def fixed_factors(ids: DataFrame) -> DataFrame:
    """Deterministic 2-dimensional factors ``((id mod 8) + 1) / 8, ((id div 8) mod 8 + 1) / 8``.

    Used to check scoring exactly: every product is a multiple of 1/64.
    """
    i = F.col("id")
    return ids.select(
        "id",
        F.array(((i % 8) + 1) / F.lit(8.0), (((F.expr("id div 8")) % 8) + 1) / F.lit(8.0)).alias("features"),
    )


def factor_tables(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fixed factors for every user and item id occurring in ``training``."""
    users = training.select(F.col("user_id").alias("id")).distinct()
    items = training.select(F.col("item_id").alias("id")).distinct()
    return fixed_factors(users), fixed_factors(items)


def dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def with_predictions(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, how: str = "inner") -> DataFrame:
    """``pairs`` plus ``prediction``, the dot product of the user's and the item's factors.

    With ``how="left"`` pairs lacking factors are kept with a null prediction.
    """
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    joined = pairs.join(uf, "user_id", how).join(itf, "item_id", how)
    pred = F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(), dot(F.col("_uf"), F.col("_if")))
    cols = [c for c in pairs.columns]
    return joined.select(*cols, pred.alias("prediction"))


def error_summary(scored: DataFrame) -> DataFrame:
    """One row (rows, scored, rmse_all, rmse_scored) over rows with a possibly null prediction.

    rmse_all divides the squared error of the scored rows by all rows (unscored rows count
    as zero error); rmse_scored divides by the scored rows. NaN predictions count as unscored.
    """
    ok = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    err2 = F.when(ok, (F.col("prediction") - F.col("rating")) ** 2)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("scored"),
        F.sum(err2).alias("_sse"),
    )
    sse = F.coalesce(F.col("_sse"), F.lit(0.0))
    return agg.select(
        "rows",
        "scored",
        F.sqrt(F.try_divide(sse, F.col("rows"))).alias("rmse_all"),
        F.sqrt(F.try_divide(sse, F.col("scored"))).alias("rmse_scored"),
    )


def improvement(model_rmse, baseline_rmse):
    """Percent by which the model beats the baseline; null when the baseline is 0 or null."""
    return F.try_divide((baseline_rmse - model_rmse) * 100.0, F.when(baseline_rmse != 0, baseline_rmse))


def best_per_user(scored: DataFrame, k: int = 50) -> DataFrame:
    """Each user's ``k`` best pairs by prediction, then item_id, numbered in ``rnk``."""
    return top_k_per_group(scored, ["user_id"], [F.desc("prediction"), F.asc("item_id")], k)


def each_user_with_each_item(users: DataFrame, items: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """Every (user_id, item_id) combination: the candidate set to score.

    The user side is the short list of known users; it is broadcast only after checking
    that it holds at most ``broadcast_limit`` rows.
    """
    u = users.select("user_id").distinct()
    if u.limit(broadcast_limit + 1).count() <= broadcast_limit:
        u = F.broadcast(u)
    return items.select("item_id").join(u, how="cross").select("user_id", "item_id")


def unrated(pairs: DataFrame, rated: DataFrame) -> DataFrame:
    """Pairs not present in ``rated`` (user_id, item_id)."""
    return pairs.join(rated.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def report_lines(ranked: DataFrame) -> DataFrame:
    """``rnk`` right-aligned in two characters, ': ', then the title."""
    return ranked.select("rnk", F.format_string("%2d: %s", F.col("rnk"), F.col("title")).alias("line"))


def best_for_user(scored: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` rows of one user's scored candidates, numbered 1..k."""
    return top_k(scored, [F.desc("prediction"), F.asc("item_id")], k)


def similar_items(ratings: DataFrame, k: int = 10, width: int = 2048, parts: int = 12) -> DataFrame:
    """For every item the ``k`` items whose ratings by the same users are most alike.

    ``similarity`` is the cosine of two items' rating vectors over all users, 0 where a user
    rated only one; ``users`` is how many rated both. A user's latest rating of an item counts,
    the highest of equally late ones, and only those above 0. Items are dealt out to at least
    ``parts`` parts of at most ``width`` items. Two parts make a square of the item-by-item
    table, which one task adds up user by user, so that pairs of ratings are never rows; a
    user with very many ratings is shared out between squares.
    """
    latest = F.max(F.struct("ts", "rating"))["rating"]
    valued = ratings.where("rating > 0 and item_id is not null").groupBy("user_id", "item_id").agg(latest.cast("double").alias("rating"))
    lengths = valued.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    numbered = rank_all(lengths, [F.xxhash64("item_id"), F.col("item_id")], "number")
    size = min(width, numbered.count() // parts + 1)
    number = F.col("number") - 1
    placed = numbered.select("item_id", "length", F.floor(number / size).cast("int").alias("part"), (number % size).alias("place"))

    def squares(entries: DataFrame, key: str, place: str, value: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct("place", F.col(place).cast("bigint").alias("at"), F.col(value).alias("value"))))
        lists = entries.groupBy(key, "part").agg(listed.alias("of"))
        a, b = (lists.select(key, F.col("part").alias(f"part_{x}"), F.col("of.at").alias(f"places_{x}"), F.col("of.value").alias(f"values_{x}")) for x in "ab")
        return a.join(b, key).where("part_a <= part_b").drop(key)

    heads = squares(placed.withColumn("all", F.lit(0)), "all", "item_id", "length").withColumn("first", F.lit(True))
    users = squares(valued.join(placed, "item_id"), "user_id", "place", "rating").withColumn("first", F.lit(False))
    in_turn = heads.unionByName(users).repartition("part_a", "part_b").sortWithinPartitions("part_a", "part_b", F.desc("first"))
    found = in_turn.mapInArrow(best_pairs(k), "item_id bigint, similar_id bigint, product double, lengths double, users bigint")
    kind = ratings.schema["item_id"].dataType
    each = found.select(
        F.col("item_id").cast(kind), F.col("similar_id").cast(kind), F.round(F.col("product") / F.col("lengths"), 9).alias("similarity"), "users"
    )
    ranked = top_k_per_group(each, ["item_id"], [F.desc("similarity"), F.asc("similar_id")], k)
    return ranked.select("item_id", F.col("rnk").cast("int"), "similar_id", "similarity", "users")


def genre_charts(ratings: DataFrame, genres: DataFrame, k: int = 10, weight: int = 10) -> DataFrame:
    """The ``k`` best-rated items of every genre, from ``genres`` (item_id, title, genre).

    A user's latest rating of an item counts, the highest of equally late ones, and only those
    above 0. An item's score is its mean rating with ``weight`` more ratings of the overall
    mean, so that a few high ratings don't lead a chart.
    """
    latest = F.max(F.struct("ts", "rating"))["rating"]
    valued = ratings.where("rating > 0").groupBy("user_id", "item_id").agg(latest.alias("rating"))
    items = valued.groupBy("item_id").agg(F.count("*").alias("ratings"), F.sum("rating").alias("total"))
    # The overall mean comes from the items' sums, one row that joins without a shuffle.
    overall = items.agg((F.sum("total") / F.sum("ratings")).alias("mean"))
    score = F.round((F.col("total") + weight * F.col("mean")) / (F.col("ratings") + weight), 9)
    scored = items.crossJoin(F.broadcast(overall)).select("item_id", "ratings", (F.col("total") / F.col("ratings")).alias("mean_rating"), score.alias("score"))
    ranked = top_k_per_group(genres.join(scored, "item_id"), ["genre"], [F.desc("score"), F.asc("item_id")], k)
    return ranked.select("genre", F.col("rnk").cast("int"), "item_id", "title", "ratings", "mean_rating", "score")
