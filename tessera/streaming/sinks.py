"""Running streams to durable results: per-batch folders, update logs, snapshots and restarts.

* ``run_per_batch`` writes each micro-batch's result to its own folder
  ``batch_id=N`` with overwrite, so a batch replayed after a failure replaces
  its earlier output instead of adding to it (exactly-once results).
* ``run_update_log`` runs a streaming aggregation in update mode and writes
  the changed rows of each batch the same way; every ``MERGE_EVERY`` batches it
  also writes the current row of every key.  ``read_update_log`` reads the
  current rows back from the last merged batch and the few batches after it,
  so a read does not grow with the number of past batches.
* ``run_snapshot`` runs an aggregation in complete mode and replaces a
  snapshot (Parquet folder or catalog table) at every trigger.

Every query has its own checkpoint folder, which holds its offsets, commits
and state; a query restarted on the same checkpoint resumes where it stopped.
A fresh start over existing output is refused unless ``overwrite`` is set.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tessera.session import run_folder
from tessera.sources.files import path_exists


# Batches of an update log after which the current rows of all keys are written anew.
MERGE_EVERY = 20


class StreamPaths(NamedTuple):
    checkpoint: str
    output: str


def stream_paths(spark: SparkSession, job: str) -> StreamPaths:
    """A new checkpoint and output folder for one run of ``job`` under the session's checkpoint root."""
    root = run_folder(spark, job)
    return StreamPaths(f"{root}/checkpoint", f"{root}/output")


def _guard_fresh_start(paths: StreamPaths, overwrite: bool) -> None:
    if not path_exists(f"{paths.checkpoint}/offsets") and path_exists(paths.output) and not overwrite:
        raise FileExistsError(f"{paths.output} holds output but {paths.checkpoint} has no progress; "
                              "pass overwrite=True to start afresh over it")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_per_batch(stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame], paths: StreamPaths,
                  trigger: dict | None = None, overwrite: bool = False, wait: bool = True) -> StreamingQuery:
    """Run ``stream``, writing ``per_batch(batch)`` of every micro-batch to ``output/batch_id=N``."""
    _guard_fresh_start(paths, overwrite)
    output = paths.output

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def _current_rows(spark: SparkSession, output: str, schema: StructType, keys: Sequence[str], merged: int,
                  last: int) -> DataFrame:
    """The current row of every key after batch ``last``, given that batch ``merged`` was merged (-1: none)."""
    changes = (spark.read.schema(schema).option("basePath", f"{output}/changes")
               .parquet(*[f"{output}/changes/batch_id={k}" for k in range(merged + 1, last + 1)])
               if last > merged else None)
    if merged < 0:
        return latest_per_key(changes, keys)
    before = spark.read.schema(schema).parquet(f"{output}/merged/batch_id={merged}")
    if changes is None:
        return before
    return latest_per_key(changes.unionByName(before.withColumn("batch_id", F.lit(merged))), keys)


def run_update_log(aggregated: DataFrame, keys: Sequence[str], paths: StreamPaths, trigger: dict | None = None,
                   overwrite: bool = False, wait: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in update mode, keeping the changed rows of each batch.

    They go to ``output/changes/batch_id=N``.  Every ``MERGE_EVERY`` batches the
    current rows of all ``keys`` go to ``output/merged/batch_id=N``; folders of
    earlier batches are not read any more and can be expired by the storage.
    """
    _guard_fresh_start(paths, overwrite)
    output = paths.output

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            merged = max(batch_id - MERGE_EVERY, -1)
            (_current_rows(batch.sparkSession, output, batch.schema, keys, merged, batch_id)
             .write.mode("overwrite").parquet(f"{output}/merged/batch_id={batch_id}"))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", paths.checkpoint))
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def read_update_log(spark: SparkSession, paths: StreamPaths, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key of a ``run_update_log`` query, up to its last committed batch."""
    declared = StructType.fromDDL(schema)
    last = last_committed_batch(paths.checkpoint)
    if last is None:
        return spark.createDataFrame([], declared)
    merged = (last + 1) // MERGE_EVERY * MERGE_EVERY - 1
    return _current_rows(spark, paths.output, declared, keys, merged, last).select(*declared.names)


def run_append(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None, overwrite: bool = False,
               wait: bool = True) -> StreamingQuery:
    """Append every output row of ``stream`` to a Parquet file sink (exactly once, via its commit log)."""
    _guard_fresh_start(paths, overwrite)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.output))
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def run_snapshot(aggregated: DataFrame, paths: StreamPaths, table: str | None = None,
                 trigger: dict | None = None, overwrite: bool = False, wait: bool = True) -> StreamingQuery:
    """Run an aggregation in complete mode, replacing the snapshot at every trigger.

    The snapshot is the catalog table ``table`` when given (stored under the
    output folder), otherwise the Parquet folder ``output``.
    """
    _guard_fresh_start(paths, overwrite)
    output = paths.output

    def publish(batch: DataFrame, batch_id: int) -> None:
        if table:
            batch.write.mode("overwrite").option("path", output).saveAsTable(table)
        else:
            batch.write.mode("overwrite").parquet(output)

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", paths.checkpoint))
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Stop a running query once it has completed at least ``batches`` micro-batches."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()


def last_committed_batch(checkpoint: str) -> int | None:
    """Highest batch id recorded in the commit log of a query's checkpoint (None before the first)."""
    import os

    import pyarrow.fs as pafs

    fs, root = pafs.FileSystem.from_uri(checkpoint if "://" in checkpoint else "file://" + os.path.abspath(checkpoint))
    commits = f"{root.rstrip('/')}/commits"
    if fs.get_file_info(commits).type != pafs.FileType.Directory:
        return None
    ids = [int(f.base_name) for f in fs.get_file_info(pafs.FileSelector(commits)) if f.base_name.isdigit()]
    return max(ids) if ids else None


def read_batches(spark: SparkSession, output: str, schema: StructType | str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Per-batch results under ``output`` with their ``batch_id`` (empty when there are none).

    With ``checkpoint``, only batches up to the last one committed by that
    query are read, so folders left by an earlier run that was overwritten
    (fresh start with ``overwrite``) are ignored rather than deleted.
    """
    empty = None
    if schema is not None:
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
        empty = declared.add("batch_id", LongType())
    last = last_committed_batch(checkpoint) if checkpoint else None
    if checkpoint and last is None:
        return spark.createDataFrame([], empty) if empty is not None else spark.read.parquet(output).limit(0)
    try:
        batches = spark.read.parquet(output)
    except AnalysisException:
        if empty is None:
            raise
        return spark.createDataFrame([], empty)
    return batches.where(F.col("batch_id") <= last) if last is not None else batches


def latest_per_key(updates: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """The latest row (highest ``version``) of every key of an update log, without the version."""
    values = [c for c in updates.columns if c not in keys and c != version]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(version)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
