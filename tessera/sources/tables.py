"""Batch scans: Parquet, text, JSON, and files queried by path.

All readers are thin on purpose: they hand Spark a path and, where known, a
schema, so that column pruning and filter pushdown reach the file scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def text_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of text files, column ``value``."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def json_scan(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines files; the schema is inferred with one extra pass when not given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def sql_on_file(spark: SparkSession, fmt: str, path: str, where: str | None = None,
                columns: str = "*") -> DataFrame:
    """Query a file by path without registering it, e.g. ``SELECT * FROM parquet.`/x```."""
    query = f"SELECT {columns} FROM {fmt}.`{path}`"
    if where:
        query += f" WHERE {where}"
    return spark.sql(query)
