"""Jobs over the book catalogue of a relational database (``books``: id, name, xml_url, category_id).

``read_books`` is the one place that decides where the catalogue comes from:
a database over JDBC when connection settings are given (read in parallel
ranges of ``id``, with filters pushed into the database), otherwise the
catalogue's Parquet export in the data folder.  The jobs are the same either
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.files import read_partitioned, write_parquet, write_partition
from tessera.sources.jdbc import read_jdbc_table
from tessera.sources.tables import read_table


def read_books(spark: SparkSession, data_dir: str, jdbc: dict | None = None) -> DataFrame:
    """The books table: over JDBC when ``jdbc`` holds ``url``, ``table`` and ``properties``.

    ``jdbc`` may also give ``num_partitions`` (default 8); the table is split
    into that many ranges of ``id``.
    """
    if jdbc:
        return read_jdbc_table(spark, jdbc["url"], jdbc.get("table", "books"), jdbc.get("properties", {}),
                               partition_column="id", num_partitions=jdbc.get("num_partitions", 8))
    return read_table(spark, data_dir, "books")


def books_by_category(spark: SparkSession, data_dir: str, jdbc: dict | None = None) -> DataFrame:
    """Number of books per category; null categories form one group."""
    books = read_books(spark, data_dir, jdbc)
    return books.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))


BOOKS_BY_CATEGORY_SQL = "SELECT category_id, count(*)::BIGINT AS n FROM books GROUP BY category_id"


def books_low_ids(spark: SparkSession, data_dir: str, jdbc: dict | None = None,
                  below: int = 100) -> DataFrame:
    """Books with id below ``below`` in the book record shape (id, name, xml_url).

    The comparison is a plain column filter, so it reaches the database (or
    the Parquet scan) as a pushed filter.
    """
    books = read_books(spark, data_dir, jdbc)
    return books.where(F.col("id") < below).select("id", "name", "xml_url")


BOOKS_LOW_IDS_SQL = "SELECT id, name, xml_url FROM books WHERE id < 100"


def books_partitioned_export(spark: SparkSession, data_dir: str, root: str | None = None,
                             mode: str = "errorifexists") -> DataFrame:
    """Books written as one Parquet folder per category and read back with partition discovery."""
    target = root or run_folder(spark, "books-by-category")
    books = read_books(spark, data_dir)
    write_parquet(books, target, columns=["id", "name", "xml_url", "category_id"], mode=mode,
                  partition_by=["category_id"])
    return read_partitioned(spark, target).select("id", "name", "xml_url", F.col("category_id").cast("int"))


BOOKS_PARTITIONED_EXPORT_SQL = "SELECT id, name, xml_url, category_id FROM books"


def square_cube_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Squares and cubes written to ``key=1`` and ``key=2`` folders, read back with merged columns.

    The values stand in as ``id % 1000000`` of every book: even values go to
    ``key=1`` with their square, odd values to ``key=2`` with their cube.
    """
    target = root or run_folder(spark, "square-cube")
    value = (F.col("id") % 1_000_000).alias("value")
    values = read_books(spark, data_dir).select(value)
    squares = values.where(F.col("value") % 2 == 0).select("value", (F.col("value") * F.col("value")).alias("square"))
    cubes = values.where(F.col("value") % 2 != 0).select(
        "value", (F.col("value") * F.col("value") * F.col("value")).alias("cube"))
    write_partition(squares, target, {"key": 1})
    write_partition(cubes, target, {"key": 2})
    merged = read_partitioned(spark, target, merge_schema=True)
    return merged.select("value", "square", "cube", F.col("key").cast("int"))


SQUARE_CUBE_MERGE_SQL = """
SELECT id % 1000000 AS value,
       CASE WHEN id % 2 = 0 THEN (id % 1000000) * (id % 1000000) END AS square,
       CASE WHEN id % 2 <> 0 THEN (id % 1000000) * (id % 1000000) * (id % 1000000) END AS cube,
       CASE WHEN id % 2 = 0 THEN 1 ELSE 2 END AS key
FROM books
"""
