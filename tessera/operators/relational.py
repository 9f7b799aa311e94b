"""Relational building blocks: filters, top-n and fractions.

These are mostly a single DataFrame call; they exist so that jobs share one
definition of the semantics (null groups, 64-bit counts, tie-breaking).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def anti_join(table: DataFrame, blocked: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key is not in ``blocked``; Spark broadcasts the list if its bytes allow."""
    keys = [on] if isinstance(on, str) else list(on)
    return table.join(blocked.select(*keys).distinct(), keys, "left_anti")


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based position column.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, so no full sort or shuffle of the
    input happens.  The position is numbered over those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_name, *[c for c in df.columns])


def with_group_size(table: DataFrame, keys: Sequence[str], spread: Sequence[str], out_col: str,
                    salts: int = 64) -> DataFrame:
    """``table`` plus the number of rows of each row's group; rows with a null key are left out.

    Groups are cut into ``salts`` parts by a hash of the ``spread`` columns.  Rows
    only ever meet their own part's count, so a group that holds a large share of
    the table is still handled by many tasks; the totals are made of at most
    ``salts`` rows per group.
    """
    salted = table.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    parts = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_part"))
    sizes = parts.withColumn(out_col, F.sum("_part").over(Window.partitionBy(*keys))).drop("_part")
    return salted.join(sizes, [*keys, "_salt"]).select(*table.columns, out_col)


def predicate_fraction(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows where ``predicate`` holds, all rows, and their ratio (null when empty)."""
    return (df.agg(F.count_if(predicate).alias("hits"), F.count(F.lit(1)).alias("n"))
            .withColumn("fraction", F.try_divide(F.col("hits").cast("double"), F.col("n"))))
