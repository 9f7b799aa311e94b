"""Items that the same users rate alike.

The likeness of two items is the cosine of the angle between their ratings as
vectors over all users.  Items are dealt over blocks.  A task takes the ratings of two
blocks by the users who rated items of both, multiplies them and returns only the
best few others of each item.  So pairs of items, which grow with the square of a
user's ratings, are never rows of a table, and a rating is sent to no more tasks than
its user has other ratings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_folder

# Products that a task computes at once.
SLICE = 1 << 22
# Items are dealt over so many blocks at least.
LEAST_BLOCKS = 12


def _summed(cells: np.ndarray, products: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each cell once, in order, with the sums of its products and counts."""
    found, at = np.unique(cells, return_inverse=True)
    return found, np.bincount(at, products, len(found)), np.bincount(at, common, len(found)).astype(np.int64)


def _first_places(group: np.ndarray, likeness: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` most alike of each group; of equal ones (to nine decimals) the earlier."""
    scaled = np.copysign(np.floor(np.abs(likeness) * 1e9 + 0.5), likeness).astype(np.int64)
    order = np.argsort((group << 32) - scaled, kind="stable")
    ordered = group[order]
    place = np.arange(len(order))
    start = np.maximum.accumulate(np.where(np.diff(ordered, prepend=-1) != 0, place, 0))
    return order[place - start < k]


def _best_of_blocks(k: int, least_common: int) -> Callable[[pa.Table], pa.Table]:
    """For each item of blocks ``i`` and ``j``, the ``k`` items of the other block (or the same, if i = j) most like it."""
    def run(table: pa.Table) -> pa.Table:
        user, item, rating, length, block, i, j = (
            table.column(c).to_numpy() for c in ("user", "item", "rating", "length", "block", "i", "j"))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        left, right = left[np.argsort(item[left], kind="stable")], right[np.argsort(user[right], kind="stable")]
        items, first_of, row = np.unique(item[left], return_index=True, return_inverse=True)
        others, other_at, column = np.unique(item[right], return_index=True, return_inverse=True)
        lengths, other_lengths, width = length[left][first_of], length[right][other_at], len(others)
        given, received = rating[left], rating[right]
        first = np.searchsorted(user[right], user[left], "left")
        matches = np.searchsorted(user[right], user[left], "right") - first
        ends = np.concatenate(([0], np.cumsum(matches)))
        bounds = np.append(first_of, len(left))  # ratings of each item
        pairs_up_to = np.concatenate(([0], np.cumsum(np.minimum(np.diff(ends[bounds]), width))))

        def products(start: int, stop: int, top: int) -> tuple[np.ndarray, np.ndarray]:
            """Cells (row below ``top``, column) and products of the ratings from ``start`` to ``stop``."""
            n = matches[start:stop]
            a = np.repeat(np.arange(start, stop), n)
            b = np.arange(len(a)) + np.repeat(first[start:stop] - (ends[start:stop] - ends[start]), n)
            return (row[a] - top) * width + column[b], given[a] * received[b]

        found, top = [], 0
        while top < len(items):
            bottom = max(top + 1, int(np.searchsorted(pairs_up_to, pairs_up_to[top] + SLICE, "right")) - 1)
            start, end, size = bounds[top], bounds[bottom], (bottom - top) * width
            dense = size <= 2 * SLICE
            product, common, parts = np.zeros(size * dense), np.zeros(size * dense, np.int64), []
            while start < end:
                stop = min(end, max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE, "right")) - 1))
                cell, value = products(start, stop, top)
                if dense:
                    product += np.bincount(cell, value, size)
                    common += np.bincount(cell, minlength=size)
                else:
                    parts.append(_summed(cell, value, np.ones(len(cell))))
                start = stop
            if dense:
                cells = np.flatnonzero(common >= least_common)
                product, common = product[cells], common[cells]
            else:
                cells, product, common = _summed(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]
                enough = common >= least_common
                cells, product, common = cells[enough], product[enough], common[enough]
            a, b = cells // width + top, cells % width
            scale = lengths[a] * other_lengths[b]
            alike = (scale > 0) & (items[a] != others[b])
            a, b, common, likeness = a[alike], b[alike], common[alike], product[alike] / scale[alike]
            for group, ids, partner, partners in ((a, items, b, others), (b, others, a, items))[:1 + (i[0] != j[0])]:
                best = _first_places(group, likeness, k)
                found.append((ids[group[best]], partners[partner[best]], likeness[best], common[best]))
            top = bottom
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, t) for t in (item.dtype, item.dtype, float, np.int64)]
        return pa.table(dict(zip(("item", "similar_id", "likeness", "common"), columns)))

    return run


def similar_items(ratings: DataFrame, k: int = 10, least_common: int = 2, user: str = "user_id", item: str = "item_id",
                  rating: str = "rating", user_block: int = 4096, item_block: int = 512) -> DataFrame:
    """(item, pos, similar_id, likeness, common): for each item the ``k`` others with the highest likeness.

    ``ratings`` holds one rating per user and item.  Only pairs that ``least_common`` users have
    both rated count.  Likeness is compared after rounding to nine decimals, equal
    ones by id.  Items whose ratings are all 0 are like no other.  A block of items has about as
    many ratings as ``user_block`` users can give to ``item_block`` items, or fewer.
    """
    spark, path = ratings.sparkSession, run_folder(ratings.sparkSession, "item-ratings")
    ratings.select(F.col(user).alias("user"), F.col(item).alias("item"), F.col(rating).cast("double").alias("rating")).write.parquet(path)
    rated = spark.read.parquet(path)
    blocks = max(LEAST_BLOCKS, rated.count() // (user_block * item_block) + 1)
    lengths = rated.groupBy("item").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    dealt = rated.withColumn("block", F.pmod(F.hash("item"), F.lit(blocks)))
    # The blocks that hold a rating of the user: only with these can a rating be multiplied.
    partners = dealt.groupBy("user").agg(F.collect_set("block").alias("with"))
    sent = (dealt.join(lengths, "item").join(partners, "user").withColumn("with", F.explode("with"))
            .select("user", "item", "rating", "length", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    kind = dict(rated.dtypes)["item"]
    alike = sent.groupBy("i", "j").applyInArrow(
        _best_of_blocks(k, least_common), f"item {kind}, similar_id {kind}, likeness double, common long")
    order = Window.partitionBy("item").orderBy(F.round("likeness", 9).desc(), "similar_id")
    return (alike.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
            .select(F.col("item").alias(item), "pos", "similar_id", "likeness", "common"))
