"""File sinks and the readers that go with them: Parquet folders, partition folders, merged schemas.

Writes default to Spark's ``errorifexists`` mode, so a second run over an
existing path fails instead of silently mixing old and new files; callers ask
for ``overwrite`` or ``append`` explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(table: DataFrame, path: str, columns: Sequence[str] | None = None,
                  mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write ``table`` (or the chosen ``columns``) as a Parquet folder; returns ``path``.

    With ``partition_by``, rows are first brought together by those columns, and
    only large partitions are split again, so each folder gets few files.
    """
    out = table.select(*columns) if columns else table
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def convert_format(spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str,
                   columns: Sequence[str] | None = None, mode: str = "errorifexists",
                   schema: str | None = None) -> str:
    """Rewrite files of one format as another (for example JSON lines as Parquet)."""
    reader = spark.read.format(src_format)
    if schema:
        reader = reader.schema(schema)
    table = reader.load(src)
    if columns:
        table = table.select(*columns)
    table.write.format(dst_format).mode(mode).save(dst)
    return dst


def write_partition(table: DataFrame, root: str, spec: dict[str, object], mode: str = "errorifexists") -> str:
    """Write ``table`` into the single partition folder ``root/k1=v1/k2=v2``."""
    folder = "/".join([root.rstrip("/")] + [f"{k}={v}" for k, v in spec.items()])
    table.write.mode(mode).parquet(folder)
    return folder


def read_partitioned(spark: SparkSession, root: str, merge_schema: bool = False) -> DataFrame:
    """A partitioned Parquet root; ``key=value`` folders become columns.

    ``merge_schema`` unions the columns of files written with different
    schemas (missing columns read as null); without it one file's schema wins.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(root)


def path_exists(path: str) -> bool:
    """Whether ``path`` (local, HDFS, S3, ... as pyarrow knows them) exists and is not an empty folder."""
    import os

    import pyarrow.fs as pafs

    fs, root = pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.NotFound:
        return False
    if info.type == pafs.FileType.Directory:
        return bool(fs.get_file_info(pafs.FileSelector(root, recursive=False)))
    return True
