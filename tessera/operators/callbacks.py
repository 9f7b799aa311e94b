"""User callbacks applied to whole tables: map, flat-map, filter and reduce-by-key.

These are the slow path, for logic that has no column expression: the user's
Python function runs inside the tasks over Arrow batches (``mapInArrow``,
``arrow_udf``), which keep integers beside nulls exact, never on the driver.  ``reduce_by_key`` merges in two steps:
each task folds its rows per key with a bounded table (flushed when it holds
``max_keys`` keys), then one merge per key combines the partial results.  A hot
key therefore reaches its final merge as at most a few rows per task, not as
every one of its records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def map_rows(table: DataFrame, fn: Callable[..., Sequence[Any]], schema: StructType | str,
             columns: Sequence[str] | None = None) -> DataFrame:
    """One output row per input row: ``fn(*values)`` returns the output row's values in schema order."""
    out = _schema(schema)
    cols = list(columns or table.columns)
    arrow = to_arrow_schema(out)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = [tuple(fn(*values)) for values in _values(frame, cols)]
            yield _batch(rows, arrow)

    return table.select(*cols).mapInArrow(batches, out)


def flat_map_rows(table: DataFrame, fn: Callable[..., Iterable[Sequence[Any]]], schema: StructType | str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Any number of output rows per input row: ``fn(*values)`` yields rows in schema order."""
    out = _schema(schema)
    cols = list(columns or table.columns)
    arrow = to_arrow_schema(out)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = [tuple(r) for values in _values(frame, cols) for r in fn(*values)]
            yield _batch(rows, arrow)

    return table.select(*cols).mapInArrow(batches, out)


def filter_rows(table: DataFrame, predicate: Callable[..., bool], columns: Sequence[str]) -> DataFrame:
    """Rows for which ``predicate(*values of columns)`` is true (a null or false result drops the row)."""
    cols = list(columns)

    @F.arrow_udf(BooleanType())
    def keep(*arrays: pa.Array) -> pa.Array:
        return pa.array([bool(predicate(*values)) for values in zip(*(a.to_pylist() for a in arrays))], pa.bool_())

    return table.where(keep(*[F.col(c) for c in cols]))


def reduce_by_key(table: DataFrame, keys: Sequence[str], values: Sequence[str],
                  merge: Callable[[tuple, tuple], tuple], schema: StructType | str,
                  max_keys: int = 100_000) -> DataFrame:
    """Merge the ``values`` of all rows sharing ``keys`` with an associative, commutative ``merge``.

    With no keys, all rows merge into one.  ``schema`` declares the output:
    the key columns followed by the value columns.  Null keys form one group.

    Step one folds each task's rows per key in a table of at most
    ``max_keys`` keys.  Step two hash-partitions the partial results by key,
    sorts each partition by key (Spark's sort spills to disk as needed) and
    folds runs of equal keys in one pass, so no step holds more than one key's
    running value per task in Python.
    """
    out = _schema(schema)
    key_cols, value_cols = list(keys), list(values)
    arrow = to_arrow_schema(out)

    def fold(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple, tuple] = {}
        for frame in frames:
            for key, vals in zip(_keys_of(frame, key_cols), _values(frame, value_cols)):
                acc[key] = merge(acc[key], vals) if key in acc else vals
            if len(acc) >= max_keys:
                yield _batch([k + tuple(v) for k, v in acc.items()], arrow)
                acc = {}
        if acc:
            yield _batch([k + tuple(v) for k, v in acc.items()], arrow)

    def fold_sorted(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, result, done = None, None, []
        for frame in frames:
            for key, vals in zip(_keys_of(frame, key_cols), _values(frame, value_cols)):
                if result is not None and key == current:
                    result = merge(result, vals)
                    continue
                if result is not None:
                    done.append(current + tuple(result))
                current, result = key, vals
            if len(done) >= max_keys:
                yield _batch(done, arrow)
                done = []
        if result is not None:
            done.append(current + tuple(result))
        if done:
            yield _batch(done, arrow)

    partial = table.select(*key_cols, *value_cols).mapInArrow(fold, out)
    grouped = partial.repartition(*key_cols).sortWithinPartitions(*key_cols) if key_cols else partial.repartition(1)
    return grouped.mapInArrow(fold_sorted, out)


_NAN = float("nan")


def _values(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    if not columns:
        return iter([()] * batch.num_rows)
    return zip(*(batch.column(c).to_pylist() for c in columns))


def _keys_of(batch: pa.RecordBatch, key_cols: Sequence[str]) -> Iterator[tuple]:
    """Key tuples in which all NaN values are the same object, so that they compare equal."""
    return (tuple(k if k == k else _NAN for k in key) for key in _values(batch, key_cols))


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
