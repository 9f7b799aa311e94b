"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is quantised into 16 cells: numbers at their quantiles over all
rows, strings by hash.  Rows are sorted by the position of their cell on a
Hilbert curve through the grid and the sorted run is cut into shards whose row
counts differ by one at most.  Neighbours on the curve are neighbours in every
dimension, so a shard covers a small range of each, and ``shard_ranges`` lets a
reader skip the shards that cannot hold what it looks for.

The rows are range-partitioned by their full sort key, which no single value can
fill, and numbered from one count per partition.  The sorted rows are
checkpointed, so that numbers do not change if an executor is lost.

Edge cases: a null counts as the lowest number or the empty string; repeated
rows are kept and numbered each; columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import lookup_array
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

BITS = 4


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through ``2**bits`` cells in each dimension."""
    x, last = list(cell), len(cell) - 1
    for bit in range(bits - 1, 0, -1):  # undo the rotations of each level, coarsest first
        below = (1 << bit) - 1
        for k in range(len(x)):
            if x[k] >> bit & 1:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[k]) & below
                x[0] ^= swap
                x[k] ^= swap
    for k in range(last):
        x[k + 1] ^= x[k]
    flip = 0
    for bit in range(bits - 1, 0, -1):
        flip ^= ((1 << bit) - 1) * (x[last] >> bit & 1)
    return int("".join(str((value ^ flip) >> bit & 1) for bit in range(bits - 1, -1, -1) for value in x), 2)


def _cells(rows: DataFrame, numbers: Sequence[str], strings: Sequence[str]) -> list[Column]:
    """Cell number of a row in each dimension."""
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cells = []
    if numbers:
        cuts = rows.agg(*[F.percentile_approx(c, shares, 10_000).alias(f"c{k}") for k, c in enumerate(numbers)]).first()
        for column, bounds in zip(numbers, cuts):
            above = [F.coalesce(F.col(column) > F.lit(bound), F.lit(False)).cast("int") for bound in bounds or []]
            cells.append(sum(above, F.lit(0)))
    return cells + [F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit(1 << BITS)).cast("int")
                    for c in strings]


def hilbert_shards(rows: DataFrame, numbers: Sequence[str], strings: Sequence[str], shards: int,
                   ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``cells`` (one number per dimension), ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    ``ties`` orders the rows of one cell.
    """
    checkpoint_root(rows.sparkSession)
    new = ("cells", "shard", "slot")
    dimensions = len(numbers) + len(strings)
    curve = lookup_array([hilbert_index(c, BITS) for c in product(range(1 << BITS), repeat=dimensions)], "int")
    placed = rows.withColumn("__cells", F.array(*_cells(rows, numbers, strings)))
    at = sum((F.col("__cells")[k] * (1 << BITS * (dimensions - 1 - k)) for k in range(dimensions)), F.lit(0))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = [F.col("__curve"), *[F.col(c) for c in ties], F.col("__row")]
    ordered = (placed.withColumn("__curve", F.get(curve, at)).withColumn("__row", F.monotonically_increasing_id())
               .repartitionByRange(parts, *key).sortWithinPartitions(*key).checkpoint())
    counts = {r.part: r.n for r in ordered.groupBy(F.spark_partition_id().alias("part"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    before, total = [], 0
    for part in range(max(counts, default=0) + 1):
        before.append(total)
        total += counts.get(part, 0)
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = ordered.withColumn("__at", F.get(lookup_array(before, "long"), F.spark_partition_id()) + within)
    shard = F.expr(f"__at * {shards} div {max(total, 1)}")
    first = F.expr(f"(__shard * {total} + {shards - 1}) div {shards}")
    return (numbered.withColumn("__shard", shard)
            .select(*[F.col(f"`{c}`") for c in rows.columns if c not in new], F.col("__cells").alias("cells"),
                    F.col("__shard").cast("int").alias("shard"), (F.col("__at") - first).alias("slot")))


def shard_ranges(sharded: DataFrame) -> DataFrame:
    """Per shard its row count and the lowest and highest cell of each dimension."""
    return (sharded.select("shard", F.posexplode("cells").alias("dimension", "cell"))
            .groupBy("shard", "dimension").agg(F.count(F.lit(1)).alias("n_rows"), F.min("cell").alias("lowest"),
                                               F.max("cell").alias("highest")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One Parquet folder per shard, rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents by size, language and source; equal texts of a cell lie side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return hilbert_shards(rows, ["size"], ["lang", "source"], 8, ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
