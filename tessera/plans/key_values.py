"""Jobs over a key/value catalog table loaded from Ctrl-A separated lines (``kv_lines``).

Each job creates a new table (only if absent), appends the lines once and
queries the table by name, as a warehouse job does.  Small keys are far more
frequent than others; every aggregation here combines map-side first, and the
only join broadcasts the fixed 99-row record list, so a hot key never lands in
one shuffle partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.catalog import KEY_VALUE_SCHEMA, create_table_if_absent, load_key_value_lines
from tessera.sources.tables import read_table

# Keys of the built record list joined to the table (1 to 99, value 'val_<key>').
RECORD_KEYS = (1, 99)


def kv_table_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create the key/value table if absent, append the lines once, return its rows."""
    name = table or f"kv_{uuid.uuid4().hex[:12]}"
    location = None if table else run_folder(spark, name)
    create_table_if_absent(spark, name, KEY_VALUE_SCHEMA, location)
    return load_key_value_lines(spark, name, read_table(spark, data_dir, "kv_lines").select("value"))


# Splitting as the load does: key is the first Ctrl-A field when it is a plain integer.
KV_TABLE_SQL = """
SELECT CASE WHEN regexp_full_match(split_part(value, chr(1), 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(value, chr(1), 1) AS INTEGER) END AS key,
       CASE WHEN len(string_split(value, chr(1))) >= 2 THEN string_split(value, chr(1))[2] END AS value
FROM kv_lines
"""

KV_TABLE_LOAD_SQL = KV_TABLE_SQL


def kv_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the loaded table (equals the number of input lines)."""
    return kv_table_load(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


KV_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM kv_lines"


def kv_small_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Key: k, Value: v' for rows with key below 10, ordered by key."""
    table = kv_table_load(spark, data_dir)
    return (table.where(F.col("key") < 10)
            .select("key", F.format_string("Key: %d, Value: %s", "key", "value").alias("label"))
            .orderBy("key"))


KV_SMALL_KEYS_SQL = f"""
SELECT key, 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS label
FROM ({KV_TABLE_SQL}) WHERE key < 10 ORDER BY key
"""


def built_records(spark: SparkSession, first: int = RECORD_KEYS[0], last: int = RECORD_KEYS[1]) -> DataFrame:
    """Records ``rec_key`` first..last with ``rec_value`` 'val_<key>', generated on the executors."""
    keys = spark.range(first, last + 1).select(F.col("id").cast("int").alias("rec_key"))
    return keys.select("rec_key", F.concat(F.lit("val_"), F.col("rec_key").cast("string")).alias("rec_value"))


def kv_records_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded table joined on key with the records 1 to 99; duplicate table keys multiply.

    The record list has a fixed size of 99 rows, so it is broadcast and the
    table is joined where it lies, without a shuffle.
    """
    table = kv_table_load(spark, data_dir)
    records = built_records(spark)
    joined = table.join(F.broadcast(records), table["key"] == records["rec_key"], "inner")
    return joined.select("rec_key", "rec_value", "key", "value")


KV_RECORDS_JOIN_SQL = f"""
SELECT r.rec_key::INTEGER AS rec_key, 'val_' || r.rec_key AS rec_value, t.key, t.value
FROM range(1, 100) AS r(rec_key) JOIN ({KV_TABLE_SQL}) t ON t.key = r.rec_key
"""


def kv_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key (null keys as one group): row count and sorted distinct non-null values.

    Rows are first counted per (key, value) with a map-side combine, so the
    per-key step sees each distinct value once however hot the key is.
    """
    table = kv_table_load(spark, data_dir)
    pairs = table.groupBy("key", "value").agg(F.count(F.lit(1)).alias("c"))
    return (pairs.groupBy("key")
            .agg(F.sum("c").alias("n"), F.sort_array(F.collect_list("value")).alias("values")))


KV_DISTINCT_KEYS_SQL = f"""
SELECT key, count(*)::BIGINT AS n, coalesce(list(DISTINCT value ORDER BY value) FILTER (WHERE value IS NOT NULL), []) AS values
FROM ({KV_TABLE_SQL}) GROUP BY key
"""
