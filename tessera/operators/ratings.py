"""Rating analytics: seeded splits, matrix factorization and error measures.

The item-mean baseline needs no join: for each item the squared error of
predicting its mean is ``sum(r^2) - sum(r)^2 / n``, so one grouped aggregate
(combined map-side, however popular an item is) gives the whole RMSE.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Factorization settings of the rating job.
ALS_RANK = 10
ALS_MAX_ITER = 5
ALS_REG = 0.01
TRAIN_SHARE = 0.8


def label_split(table: DataFrame, train_share: float = TRAIN_SHARE, seed: int = 42,
                part_col: str = "part", by: Sequence[str] | None = None) -> DataFrame:
    """``table`` plus ``part`` = 'train' (probability ``train_share``) or 'test'.

    The part follows from the seed and the row's values (only those of ``by``, if
    given), so it does not change with the order of the rows or the way files are
    split, and rows that are equal in these columns fall into the same part.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in by or table.columns]), F.lit(1_000_000))
    return table.withColumn(part_col, F.when(draw < round(train_share * 1_000_000), "train").otherwise("test"))


def fit_als(train: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating",
            rank: int = ALS_RANK, max_iter: int = ALS_MAX_ITER, reg: float = ALS_REG, seed: int = 42,
            cold_start: str = "drop") -> ALSModel:
    """Alternating least squares on explicit ratings (distributed, block-partitioned by Spark ML)."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol=user, itemCol=item, ratingCol=rating,
              coldStartStrategy=cold_start, seed=seed, nonnegative=False, implicitPrefs=False)
    # ALS passes over its input several times; keep the parsed ratings instead of re-reading them.
    cached = train.select(user, item, rating).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return als.fit(cached)
    finally:
        cached.unpersist()


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``prediction`` (dot product of the learned factors).

    With the default 'drop' cold-start strategy, pairs whose user or item was
    not seen in training are left out.
    """
    return model.transform(pairs)


def rmse(table: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` scored rows and the root mean square of ``prediction - label``."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return table.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def compare_regularizations(ratings: DataFrame, strengths: Sequence[float], user: str = "user_id", item: str = "item_id",
                            seed: int = 42) -> DataFrame:
    """(regularization, n_test, rmse, best): the error of one factorization per strength on the same held-out ratings.

    All ratings of a user for an item are in the same part of the split.  The lowest error is the best, of
    equal ones that of the larger strength; without a test rating that can be scored, none is.
    """
    parts = label_split(ratings, seed=seed, by=[user, item]).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (parts.where(F.col("part") == part) for part in ("train", "test"))
    scores = []
    for strength in strengths:
        found = (0, None) if train.isEmpty() else rmse(predict_pairs(fit_als(train, user, item, reg=strength, seed=seed), test)).first()
        scores.append((float(strength), *found))
    parts.unpersist()
    best = min(((error, -strength) for strength, n, error in scores if n), default=(None, None))
    return ratings.sparkSession.createDataFrame(
        [(strength, n, error, n > 0 and (error, -strength) == best) for strength, n, error in scores],
        "regularization double, n_test long, rmse double, best boolean")


def item_mean_rmse(ratings: DataFrame, item: str = "item_id", rating: str = "rating") -> DataFrame:
    """One row: ratings and RMSE of predicting each rating by its item's mean rating."""
    r = F.col(rating).cast("double")
    per_item = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"),
                                         F.sum(r * r).alias("q"))
    sse = F.col("q") - F.col("s") * F.col("s") / F.col("n")
    return per_item.agg(F.sum("n").alias("n"), F.sqrt(F.greatest(F.sum(sse), F.lit(0.0)) / F.sum("n")).alias("rmse"))


def _best_in_blocks(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` items of a block with the highest prediction for each user of another, without those already rated."""
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        known = users.filter(users.column("features").is_valid())
        ids, item_ids = known.column("user").to_numpy(), items.column("item").to_numpy()
        empty = {"user": pa.array([], pa.int32()), "item": pa.array([], pa.int32()), "prediction": pa.array([], pa.float32())}
        if not len(ids) or not len(item_ids):
            return pa.table(empty)
        factors, item_factors = (np.array(t.column("features").to_pylist(), np.float32) for t in (known, items))
        scores = factors @ item_factors.T
        rated = users.filter(users.column("item").is_valid())
        order, item_order = np.argsort(ids), np.argsort(item_ids)
        row = order[np.searchsorted(ids, rated.column("user").to_numpy(), sorter=order)]
        scores[row, item_order[np.searchsorted(item_ids, rated.column("item").to_numpy(), sorter=item_order)]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(scores, best, 1)
        place, at = np.nonzero(found > -np.inf)
        return pa.table({"user": ids[place], "item": item_ids[best[place, at]], "prediction": found[place, at]})

    return run


def recommend_unrated(model: ALSModel, ratings: DataFrame, k: int = 10, user: str = "user_id", item: str = "item_id",
                      block: int = 4096) -> DataFrame:
    """(user, pos, item, prediction): for each user the ``k`` items with the highest prediction that they haven't rated.

    Users and items are dealt over blocks of about ``block``.  Each pair of blocks is
    one task that multiplies their factors and returns ``k`` items per user, so the
    predictions of all pairs are never stored.
    """
    n_users, n_items = (t.count() // block + 1 for t in (model.userFactors, model.itemFactors))
    part = {"user": F.pmod(F.hash("user"), F.lit(n_users)), "item": F.pmod(F.hash("item"), F.lit(n_items))}
    users = model.userFactors.select(
        F.col("id").alias("user"), F.lit(None).cast("int").alias("item"), "features").withColumn("u", part["user"]).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(n_items - 1))))
    rated = ratings.select(F.col(user).alias("user"), F.col(item).alias("item")).distinct().select(
        "user", "item", F.lit(None).cast("array<float>").alias("features"), part["user"].alias("u"), part["item"].alias("i"))
    items = model.itemFactors.select(F.col("id").alias("item"), "features").withColumn("i", part["item"]).withColumn(
        "u", F.explode(F.sequence(F.lit(0), F.lit(n_users - 1))))
    found = (users.unionByName(rated).groupBy("u", "i").cogroup(items.groupBy("u", "i"))
             .applyInArrow(_best_in_blocks(k), "user int, item int, prediction float"))
    pos = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("prediction"), "item"))
    return found.withColumn("pos", pos).where(F.col("pos") <= k).select(
        F.col("user").alias(user), "pos", F.col("item").alias(item), "prediction")
