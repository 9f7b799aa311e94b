"""Relational-database tables read over JDBC in parallel ranges of a numeric column.

The caller supplies the connection (URL, driver, credentials); nothing is
hard-coded.  Reads are split into ``num_partitions`` ranges of
``partition_column`` so that executors query the database in parallel; when
the bounds are not given they are fetched with one pushed-down
``min``/``max`` query.  Filters and column selections on the result are
pushed into the database's ``WHERE`` and ``SELECT`` by Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, num_partitions: int = 8,
                    lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Database table ``table``, read in ``num_partitions`` parallel ranges of ``partition_column``.

    Rows outside [lower, upper] are still read (by the first and last range);
    the bounds only shape the split.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None:
        bounds = jdbc_bounds(spark, url, table, partition_column, properties)
        if bounds is None:
            return spark.read.jdbc(url, table, properties=properties)
        lower, upper = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=max(upper, lower + 1), numPartitions=num_partitions,
                           properties=properties)
