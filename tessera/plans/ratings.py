"""Jobs over a user ratings export (``rating_lines``: ``user::item::rating::epoch`` lines).

A line is a rating when it splits at ``::`` into exactly four fields: plain
32-bit user and item ids, a decimal rating and a plain 64-bit time, with no
spaces.  Other lines go to the quarantine (``ratings_rejects``).  Repeated
lines and re-ratings count as separate ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import item_similarity
from tessera.operators import ratings as rating_ops
from tessera.operators.records import parse_ratings
from tessera.session import run_folder
from tessera.sources.tables import read_table

# Seed of the train/test split and of the factorization.
SEED = 42

# Regularization strengths that are compared.
STRENGTHS = (0.01, 0.1, 0.3, 1.0)


def _parsed(spark: SparkSession, data_dir: str):
    return parse_ratings(read_table(spark, data_dir, "rating_lines").select("value"))


def ratings_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines as (user_id int, item_id int, rating float, ts bigint)."""
    return _parsed(spark, data_dir).rows


def ratings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that are not four valid ``::`` fields, with their text."""
    return _parsed(spark, data_dir).rejects


RATINGS_SQL = """
SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS item_id,
       CAST(f[3] AS FLOAT) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
FROM (SELECT string_split(value, '::') AS f FROM rating_lines)
WHERE len(f) = 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

RATINGS_PARSE_SQL = RATINGS_SQL


def random_split_ratings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every valid rating with its part, 'train' (about 80%) or 'test', fixed by the seed."""
    return rating_ops.label_split(ratings_parse(spark, data_dir), seed=seed)


def ratings_keyed_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every valid rating with its part; all ratings of a user for an item share one."""
    return rating_ops.label_split(ratings_parse(spark, data_dir), seed=seed, by=["user_id", "item_id"])


def ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating of every user for every item, with the number of ratings of the pair.

    Times from 100000000000 on are in milliseconds, smaller ones in seconds.  Of
    several ratings at the same time the highest counts.
    """
    ts = F.col("ts").cast("decimal(20,0)")
    millis = F.when(F.col("ts") >= 100_000_000_000, ts).otherwise(ts * 1000)
    latest = F.max(F.struct(millis.alias("millis"), "rating", "ts")).alias("latest")
    pairs = ratings_parse(spark, data_dir).groupBy("user_id", "item_id").agg(latest, F.count(F.lit(1)).alias("n"))
    return pairs.select("user_id", "item_id", "latest.rating", "latest.ts", "n")


RATINGS_CURRENT_SQL = f"""
SELECT user_id, item_id, rating, ts, n
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, item_id)::BIGINT AS n,
             row_number() OVER (PARTITION BY user_id, item_id ORDER BY
               ts::HUGEINT * CASE WHEN ts >= 100000000000 THEN 1 ELSE 1000 END DESC, rating DESC, ts DESC) AS pos
      FROM ({RATINGS_SQL}))
WHERE pos = 1
"""


def load_ratings(lines: DataFrame, folder: str, on_error: str) -> None:
    """Load rating lines into ``folder``/ratings.

    ``on_error`` says what becomes of lines that are no rating: 'fail' raises an
    error that names one and writes nothing, 'drop' leaves them out, and 'set_aside'
    writes them to ``folder``/rejects.
    """
    if on_error not in ("fail", "drop", "set_aside"):
        raise ValueError(f"unknown error mode {on_error!r}")
    parsed = parse_ratings(lines)
    if on_error == "fail" and (invalid := parsed.rejects.first()):
        raise ValueError(f"not a rating line: {invalid.line!r}")
    parsed.rows.write.parquet(f"{folder}/ratings")
    if on_error == "set_aside":
        parsed.rejects.write.parquet(f"{folder}/rejects")


def ratings_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a load of the rating lines delivers under each error mode."""
    lines, report = read_table(spark, data_dir, "rating_lines").select("value"), []
    for mode in ("fail", "drop", "set_aside"):
        folder = run_folder(spark, f"ratings-{mode}")
        try:
            load_ratings(lines, folder, mode)
        except ValueError:
            report.append((mode, True, 0, 0))
            continue
        aside = spark.read.parquet(f"{folder}/rejects").count() if mode == "set_aside" else 0
        report.append((mode, False, spark.read.parquet(f"{folder}/ratings").count(), aside))
    return spark.createDataFrame(report, "mode string, failed boolean, loaded bigint, set_aside bigint")


RATINGS_LOAD_MODES_SQL = f"""
WITH n AS (SELECT (SELECT count(*) FROM rating_lines)::BIGINT AS lines, count(*)::BIGINT AS valid FROM ({RATINGS_SQL}))
SELECT 'fail' AS mode, valid < lines AS failed, CASE WHEN valid < lines THEN 0 ELSE valid END AS loaded, 0 AS set_aside FROM n
UNION ALL SELECT 'drop', false, valid, 0 FROM n
UNION ALL SELECT 'set_aside', false, valid, lines - valid FROM n
"""


def _split(spark: SparkSession, data_dir: str, seed: int):
    labelled = random_split_ratings(spark, data_dir, seed)
    train = labelled.where(F.col("part") == "train").drop("part")
    test = labelled.where(F.col("part") == "test").drop("part")
    return train, test


def als_predict_pairs(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Predicted rating of each held-out (user, item) pair whose user and item were trained on."""
    train, test = _split(spark, data_dir, seed)
    model = rating_ops.fit_als(train, seed=seed)
    scored = rating_ops.predict_pairs(model, test.select("user_id", "item_id", "rating"))
    return scored.select("user_id", "item_id", "rating", F.col("prediction").cast("float"))


def als_ratings_rmse(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Test ratings scored and RMSE of a factorization fitted on the 80% train part."""
    scored = als_predict_pairs(spark, data_dir, seed)
    return rating_ops.rmse(scored).select(F.col("n").alias("n_test"), "rmse")


def item_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every rating by its item's mean rating."""
    return rating_ops.item_mean_rmse(ratings_parse(spark, data_dir))


ITEM_MEAN_RMSE_SQL = f"""
WITH r AS ({RATINGS_SQL}),
m AS (SELECT item_id, avg(rating::DOUBLE) AS mean FROM r GROUP BY item_id)
SELECT count(*)::BIGINT AS n, sqrt(avg((m.mean - r.rating::DOUBLE) ^ 2)) AS rmse FROM r JOIN m USING (item_id)
"""


def rating_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ratings, mean rating and distinct users."""
    rated = ratings_parse(spark, data_dir)
    return rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
                                        F.countDistinct("user_id").alias("users"))


RATING_ITEM_STATS_SQL = f"""
SELECT item_id, count(*)::BIGINT AS n, avg(rating::DOUBLE) AS mean_rating, count(DISTINCT user_id)::BIGINT AS users
FROM ({RATINGS_SQL}) GROUP BY item_id
"""


def rating_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings and the first and last rating time as written."""
    rated = ratings_parse(spark, data_dir)
    return rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))


RATING_USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM ({RATINGS_SQL}) GROUP BY user_id
"""


RATINGS_REJECTS_SQL = """
SELECT value AS line, 'not four valid ''::'' fields' AS reason
FROM (SELECT value, string_split(value, '::') AS f FROM rating_lines)
WHERE NOT coalesce(len(f) = 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false)
"""


def user_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The items with the highest predicted rating among those each user has not rated yet; all ratings train the model."""
    valid = ratings_parse(spark, data_dir)
    return rating_ops.recommend_unrated(rating_ops.fit_als(valid, seed=SEED), valid, k)


def similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every item the ten that the same users rate most alike, by each user's current rating."""
    return item_similarity.similar_items(ratings_current(spark, data_dir), k)


SIMILAR_ITEMS_SQL = f"""
WITH r AS (SELECT user_id, item_id, rating::DOUBLE AS rating FROM ({RATINGS_CURRENT_SQL})),
lengths AS (SELECT item_id, sqrt(sum(rating * rating)) AS length FROM r GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS similar_id, sum(a.rating * b.rating) AS product, count(*)::BIGINT AS common
          FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY a.item_id, b.item_id),
alike AS (SELECT p.item_id, similar_id, product / (x.length * y.length) AS likeness, common
          FROM pairs p JOIN lengths x ON x.item_id = p.item_id JOIN lengths y ON y.item_id = similar_id
          WHERE common >= 2 AND x.length > 0 AND y.length > 0)
SELECT item_id, pos::INTEGER AS pos, similar_id, likeness, common
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(likeness, 9) DESC, similar_id) AS pos FROM alike)
WHERE pos <= 10
"""


def als_regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the factorization for several regularization strengths, with the best one marked."""
    return rating_ops.compare_regularizations(ratings_parse(spark, data_dir), STRENGTHS, seed=SEED)
