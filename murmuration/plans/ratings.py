"""Batch jobs over the ratings file, the catalogue and personal ratings.

Tables: ``rating_lines``, ``title_lines``, ``personal_rating_lines`` (one text line per row).
Each ``*_SQL`` constant is a DuckDB statement over those tables stating what the job of
the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import ratings as R
from murmuration.sources import ratings as S
from murmuration.sources.tables import read_table, read_table_in_order

# Length of every recommendation list, and the user whose report is printed.
TOP_ITEMS = 50
REPORT_USER = 0


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return S.read_ratings(read_table(spark, root, "rating_lines"))


def _splits(spark: SparkSession, root: str) -> DataFrame:
    return R.label_splits(_ratings(spark, root))


def _personal_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "personal_rating_lines")


def _personal(spark: SparkSession, root: str) -> DataFrame:
    return S.read_personal_ratings(_personal_lines(spark, root))


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return S.read_titles(read_table_in_order(spark, root, "title_lines"))


def _train_and_factors(spark: SparkSession, root: str):
    splits = _splits(spark, root)
    training = R.training_set(splits, _personal(spark, root))
    users, items = R.factor_tables(training)
    return splits, training, users, items


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings from ``user::item::rating::ts`` lines; malformed lines left out."""
    return _ratings(spark, root)


def rating_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the rating reader: each malformed line and its occurrences."""
    return S.rating_rejects(read_table(spark, root, "rating_lines"))


def read_titles(spark: SparkSession, root: str) -> DataFrame:
    """One title per catalogue item id, the last readable line winning."""
    return _titles(spark, root)


def title_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the title reader: each unreadable catalogue line and its occurrences."""
    rejects = S.parse_titles(read_table_in_order(spark, root, "title_lines")).rejects
    return rejects.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


def read_personal_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Positive personal ratings of every known user; fails when none remain."""
    return _personal(spark, root)


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact rating count and distinct users and items."""
    return _ratings(spark, root).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    )


def approx_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact rating count with HyperLogLog++ estimates of distinct users and items (2% rsd)."""
    return _ratings(spark, root).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_id", 0.02).alias("users"),
        F.approx_count_distinct("item_id", 0.02).alias("items"),
    )


def rating_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rating labelled train, validation or test by the last digit of ts."""
    return _splits(spark, root)


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split, personal ratings counted in train."""
    return R.split_sizes(_splits(spark, root), _personal(spark, root))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten items most alike to every rated item, by the ratings of the same users."""
    return R.similar_items(_ratings(spark, root))


def genre_charts(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated titles of every genre, for visitors who have rated nothing yet."""
    return R.genre_charts(_ratings(spark, root), S.parse_titles(read_table_in_order(spark, root, "title_lines")).genres)


def training_with_personal(spark: SparkSession, root: str) -> DataFrame:
    """The training set: train split plus positive personal ratings."""
    return R.training_set(_splits(spark, root), _personal(spark, root))


def _mean(spark: SparkSession, root: str) -> DataFrame:
    splits = _splits(spark, root)
    return R.mean_rating(R.training_set(splits, _personal(spark, root)), R.split_rows(splits, R.VALIDATION))


def mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Row count and mean rating of training (with personal) and validation together."""
    return _mean(spark, root)


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of always predicting the mean rating."""
    return R.baseline_rmse(R.split_rows(_splits(spark, root), R.TEST), _mean(spark, root))


def rmse_fixed_factors(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the fixed factor tables, over all rows and over scored rows."""
    splits, _, users, items = _train_and_factors(spark, root)
    test = R.split_rows(splits, R.TEST)
    return R.error_summary(R.with_predictions(test, users, items, how="left"))


def baseline_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Percent by which the fixed factors beat the mean-rating baseline on test."""
    model = rmse_fixed_factors(spark, root).select(F.col("rmse_all").alias("model"))
    base = baseline_rmse(spark, root).select(F.col("baseline_rmse").alias("baseline"))
    both = model.join(base, how="cross")
    return both.select("model", "baseline", R.improvement(F.col("model"), F.col("baseline")).alias("improvement"))


def predictions_with_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Each scored test row with its rating and the fixed factors' prediction."""
    splits, _, users, items = _train_and_factors(spark, root)
    return R.with_predictions(R.split_rows(splits, R.TEST), users, items)


def predict_ratings_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Prediction of the fixed factors for every distinct scorable test pair."""
    splits, _, users, items = _train_and_factors(spark, root)
    pairs = R.split_rows(splits, R.TEST).select("user_id", "item_id").distinct()
    return R.with_predictions(pairs, users, items)


def top_predictions_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's fifty best-scored test pairs."""
    ranked = R.best_per_user(predict_ratings_fixed(spark, root), TOP_ITEMS)
    return ranked.select("user_id", "item_id", "prediction", F.col("rnk").cast("int"))


def ratings_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of catalogue items with their titles."""
    return _ratings(spark, root).join(_titles(spark, root), "item_id").select(
        "user_id", "item_id", "rating", "ts", "title"
    )


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every personal user paired with every catalogue item."""
    return R.each_user_with_each_item(S.personal_users(_personal_lines(spark, root)), _titles(spark, root))


def unrated_items(spark: SparkSession, root: str) -> DataFrame:
    """For each personal user, the catalogue items they did not rate above zero."""
    return R.unrated(candidate_pairs(spark, root), _personal(spark, root))


def recommendation_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """User 0's fifty best unrated catalogue items under the fixed factors, as numbered lines."""
    _, _, users, items = _train_and_factors(spark, root)
    titles = _titles(spark, root)
    rated = _personal(spark, root).where(F.col("user_id") == REPORT_USER)
    candidates = titles.select(F.lit(REPORT_USER).alias("user_id"), "item_id")
    scored = R.with_predictions(R.unrated(candidates, rated), users, items)
    best = R.best_for_user(scored, TOP_ITEMS).join(titles, "item_id")
    return R.report_lines(best).select(F.col("rnk").cast("int"), "line")


# DuckDB statements describing the jobs above. Field rules: white space around a field is
# removed; integers and decimals must fill the field.
_READ = """
WITH rf AS (
    SELECT line, string_split(line, '::') AS p FROM rating_lines
), rv AS (
    SELECT line, len(p) AS n,
        CASE WHEN regexp_matches(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS user_id,
        CASE WHEN regexp_matches(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS item_id,
        CASE WHEN regexp_matches(regexp_replace(p[3], '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
             THEN TRY_CAST(regexp_replace(p[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS rating,
        CASE WHEN regexp_matches(regexp_replace(p[4], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(p[4], '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS ts
    FROM rf
), ratings AS (
    SELECT user_id, item_id, rating, ts FROM rv
    WHERE n >= 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
), pf AS (
    SELECT string_split(line, '::') AS p FROM personal_rating_lines
), pv AS (
    SELECT len(p) AS n,
        CASE WHEN regexp_matches(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS user_id,
        CASE WHEN regexp_matches(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS item_id,
        CASE WHEN regexp_matches(regexp_replace(p[3], '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
             THEN TRY_CAST(regexp_replace(p[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS rating
    FROM pf
), personal_all AS (
    SELECT user_id, item_id, rating FROM pv
    WHERE n >= 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
), personal AS (
    SELECT * FROM personal_all WHERE rating > 0
), splits AS (
    SELECT *, CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split
    FROM ratings
), training AS (
    SELECT user_id, item_id, rating FROM splits WHERE split = 'train'
    UNION ALL SELECT user_id, item_id, rating FROM personal
), test AS (
    SELECT user_id, item_id, rating FROM splits WHERE split = 'test'
), mean AS (
    SELECT count(*) AS n, avg(rating) AS mean FROM (
        SELECT rating FROM training UNION ALL SELECT rating FROM splits WHERE split = 'validation')
), uf AS (
    SELECT DISTINCT user_id AS id FROM training
), itf AS (
    SELECT DISTINCT item_id AS id FROM training
), tl AS (
    SELECT line, string_split(line, '::') AS p, row_number() OVER () AS ord FROM title_lines
), titles_all AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
                THEN TRY_CAST(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS item_id,
           p[2] AS title, ord, len(p) AS n
    FROM tl
), titles AS (
    SELECT item_id, arg_max(title, ord) AS title FROM titles_all
    WHERE n >= 2 AND item_id IS NOT NULL GROUP BY item_id
)
"""

_FACTOR_PRED = (
    "(((u % 8) + 1) / 8.0) * (((i % 8) + 1) / 8.0) + "
    "((((u // 8) % 8) + 1) / 8.0) * ((((i // 8) % 8) + 1) / 8.0)"
)

READ_RATINGS_SQL = _READ + "SELECT user_id, item_id, rating, ts FROM ratings"

RATING_SUMMARY_SQL = _READ + (
    "SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items FROM ratings"
)

RATING_LINE_REJECTS_SQL = _READ + """
SELECT line, count(*) AS occurrences FROM rv
WHERE NOT coalesce(n >= 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
                   AND ts IS NOT NULL, false)
GROUP BY line
"""

RATING_SPLITS_SQL = _READ + "SELECT user_id, item_id, rating, ts, split FROM splits"

SPLIT_COUNTS_SQL = _READ + """
SELECT s.split, CAST(coalesce(c.cnt, 0) AS BIGINT) AS cnt
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN (SELECT split, count(*) AS cnt FROM (
    SELECT split FROM splits UNION ALL SELECT 'train' FROM personal) GROUP BY split) c USING (split)
"""

TRAINING_WITH_PERSONAL_SQL = _READ + "SELECT user_id, item_id, rating FROM training"

MEAN_RATING_SQL = _READ + "SELECT n, mean FROM mean"

BASELINE_RMSE_SQL = _READ + """
SELECT count(*) AS test_rows, sqrt(avg(((SELECT mean FROM mean) - rating) ^ 2)) AS baseline_rmse FROM test
"""

READ_PERSONAL_RATINGS_SQL = _READ + "SELECT user_id, item_id, rating FROM personal"

READ_TITLES_SQL = _READ + "SELECT item_id, title FROM titles"

RATINGS_WITH_TITLES_SQL = _READ + """
SELECT r.user_id, r.item_id, r.rating, r.ts, t.title FROM ratings r JOIN titles t USING (item_id)
"""

CANDIDATE_PAIRS_SQL = _READ + """
SELECT u.user_id, t.item_id FROM (SELECT DISTINCT user_id FROM personal_all) u CROSS JOIN titles t
"""

UNRATED_ITEMS_SQL = _READ + """
SELECT u.user_id, t.item_id FROM (SELECT DISTINCT user_id FROM personal_all) u CROSS JOIN titles t
WHERE NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = u.user_id AND p.item_id = t.item_id)
"""

_SCORED_TEST = """
, scored AS (
    SELECT t.user_id, t.item_id, t.rating,
           CASE WHEN uf.id IS NOT NULL AND itf.id IS NOT NULL THEN {pred} END AS prediction
    FROM (SELECT user_id, item_id, rating, user_id AS u, item_id AS i FROM test) t
    LEFT JOIN uf ON uf.id = t.user_id LEFT JOIN itf ON itf.id = t.item_id
), errs AS (
    SELECT count(*) AS rows, count(prediction) AS scored, coalesce(sum((prediction - rating) ^ 2), 0) AS sse
    FROM scored
)
""".format(pred=_FACTOR_PRED)

RMSE_FIXED_FACTORS_SQL = _READ + _SCORED_TEST + """
SELECT rows, scored,
       CASE WHEN rows > 0 THEN sqrt(sse / rows) END AS rmse_all,
       CASE WHEN scored > 0 THEN sqrt(sse / scored) END AS rmse_scored
FROM errs
"""

BASELINE_IMPROVEMENT_SQL = _READ + _SCORED_TEST + """
, b AS (SELECT sqrt(avg(((SELECT mean FROM mean) - rating) ^ 2)) AS baseline FROM test)
, m AS (SELECT CASE WHEN rows > 0 THEN sqrt(sse / rows) END AS model FROM errs)
SELECT m.model, b.baseline,
       CASE WHEN b.baseline <> 0 THEN (b.baseline - m.model) * 100.0 / b.baseline END AS improvement
FROM m, b
"""

PREDICTIONS_WITH_ACTUALS_SQL = _READ + _SCORED_TEST + """
SELECT user_id, item_id, rating, prediction FROM scored WHERE prediction IS NOT NULL
"""

_PREDICTED_PAIRS = """
, pairs AS (
    SELECT DISTINCT user_id AS u, item_id AS i FROM test
    WHERE user_id IN (SELECT id FROM uf) AND item_id IN (SELECT id FROM itf)
), predicted AS (
    SELECT u AS user_id, i AS item_id, {pred} AS prediction FROM pairs
)
""".format(pred=_FACTOR_PRED)

PREDICT_RATINGS_FIXED_SQL = _READ + _PREDICTED_PAIRS + "SELECT user_id, item_id, prediction FROM predicted"

TOP_PREDICTIONS_PER_USER_SQL = _READ + _PREDICTED_PAIRS + """
SELECT user_id, item_id, prediction, CAST(rnk AS INTEGER) AS rnk FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS rnk FROM predicted)
WHERE rnk <= 50
"""

RECOMMENDATION_REPORT_LINES_SQL = _READ + """
, cand AS (
    SELECT t.item_id AS i, 0 AS u, t.title FROM titles t
    WHERE NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = 0 AND p.item_id = t.item_id)
      AND t.item_id IN (SELECT id FROM itf) AND 0 IN (SELECT id FROM uf)
), ranked AS (
    SELECT title, row_number() OVER (ORDER BY {pred} DESC, i) AS rnk FROM cand
)
SELECT CAST(rnk AS INTEGER) AS rnk, printf('%2d: %s', rnk, title) AS line FROM ranked WHERE rnk <= 50
""".format(pred=_FACTOR_PRED)


def title_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids found on more than one readable line, with their line and title counts."""
    return S.parse_titles(read_table_in_order(spark, root, "title_lines")).repeated_ids


TITLE_LINE_REPEATS_SQL = _READ + """
SELECT item_id, count(*) AS lines, count(DISTINCT title) AS titles FROM titles_all
WHERE n >= 2 AND item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
"""

SIMILAR_ITEMS_SQL = _READ + """
, valued AS (
    SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings WHERE rating > 0 GROUP BY ALL
), lengths AS (SELECT item_id, sqrt(sum(rating * rating)) AS length FROM valued GROUP BY ALL),
alike AS (
    SELECT a.item_id, b.item_id AS similar_id, sum(a.rating * b.rating) AS product, count(*) AS users
    FROM valued a JOIN valued b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
), scored AS (
    SELECT item_id, similar_id, round(product / (x.length * y.length), 9) AS similarity, users
    FROM alike JOIN lengths x USING (item_id) JOIN lengths y ON y.item_id = similar_id
)
SELECT item_id, CAST(rnk AS INTEGER) AS rnk, similar_id, similarity, users FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS rnk FROM scored)
WHERE rnk <= 10
"""

GENRE_CHARTS_SQL = _READ + """
, valued AS (
    SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings WHERE rating > 0 GROUP BY ALL
), items AS (
    SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating,
           round((sum(rating) + 10 * (SELECT avg(rating) FROM valued)) / (count(*) + 10), 9) AS score
    FROM valued GROUP BY item_id
), last AS (
    SELECT item_id, max(ord) AS ord FROM titles_all WHERE n >= 2 AND item_id IS NOT NULL GROUP BY item_id
), named AS (
    SELECT DISTINCT item_id, p[2] AS title, unnest(string_split(p[3], '|')) AS genre FROM last JOIN tl USING (ord)
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, item_id) AS INTEGER) AS rnk,
       item_id, title, ratings, mean_rating, score
FROM named JOIN items USING (item_id) WHERE genre <> '' QUALIFY rnk <= 10
"""
