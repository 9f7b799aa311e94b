"""Catalog tables: create once, append delimited files, scan by name.

Tables are Parquet data-source tables, which every session supports (no Hive
metastore needed).  Loading appends, so loading the same file twice doubles
its rows, as a warehouse load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.records import parse_key_values

# Schema of a key/value table.
KEY_VALUE_SCHEMA = "key INT, value STRING"


def create_table_if_absent(spark: SparkSession, name: str, schema: str, location: str | None = None) -> DataFrame:
    """Create table ``name`` with ``schema`` unless it exists; returns a scan of it."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{clause}")
    return spark.table(name)


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` (matched to the table's columns by position) to table ``name``."""
    rows.write.insertInto(name)
    return spark.table(name)


def load_key_value_lines(spark: SparkSession, name: str, lines: DataFrame, separator: str = "\x01",
                         line_col: str = "value") -> DataFrame:
    """Append separator-delimited key/value lines to table ``name`` (one row per line)."""
    return append_rows(spark, name, parse_key_values(lines, separator, line_col))
