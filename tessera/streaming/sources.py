"""Stream sources: tables read as streams, topic logs, replayed tables and a user-defined source.

* ``table_stream`` reads a Parquet table's files as a file stream (new files
  become new micro-batches); a single-file table is read through its folder
  with a file-name filter, since a file stream needs a folder.
* ``topic_stream`` subscribes to chosen topics of a message log table (the
  shape of a Kafka source: topic, partition, offset, key, value, timestamp);
  ``kafka_stream`` is the same for a live Kafka cluster.
* ``replay_tables`` stages a list of tables so that each one is delivered as
  one micro-batch, in order.
* ``TableSlicesDataSource`` is a user-defined streaming source (Python data
  source API) that reads a Parquet table on the executors, one reader
  partition per row group, delivering each row once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tessera.functions.text import utf8_text
from tessera.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of a data folder as a stream (schema taken from the table)."""
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path)):
        # A single-file table: stream its folder, keeping only that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)


def parse_topics(topics: str | Sequence[str]) -> list[str]:
    """Topic names from a comma-separated list (blanks ignored)."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in items if t.strip()]


def topic_stream(spark: SparkSession, data_dir: str, topics: str | Sequence[str] | None = None,
                 table: str = "stream_records") -> DataFrame:
    """Records of the chosen topics (all when ``topics`` is None) of a message log table, as a stream."""
    records = table_stream(spark, data_dir, table)
    if topics is None:
        return records
    return records.where(F.col("topic").isin(parse_topics(topics)))


def kafka_stream(spark: SparkSession, brokers: str, topics: str | Sequence[str], options: dict | None = None) -> DataFrame:
    """Records of the chosen topics of a Kafka cluster (needs Spark's Kafka connector on the class path)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(parse_topics(topics))))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def decode_records(records: DataFrame) -> DataFrame:
    """Message records with ``key_text`` and ``value_text``: UTF-8, invalid bytes as U+FFFD, null kept."""
    return records.select("topic", "partition", "offset", "timestamp",
                          utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))


def replay_tables(tables: Sequence[DataFrame], folder: str, run: Callable[[DataFrame], object]) -> None:
    """Deliver ``tables`` through a stream, one per micro-batch, in order (batch ids 0, 1, ...).

    Each table is written in parallel to its own sub-folder of ``folder``.  Then
    ``run`` gets the stream over all tables so far and has to process what is
    available; with the same checkpoint each time, that is the new table.
    """
    for i, table in enumerate(tables):
        table.write.mode("errorifexists").parquet(f"{folder}/{i:06d}")
        run(table.sparkSession.readStream.schema(table.schema).parquet(f"{folder}/*"))


# ------------------------------------------------------------ user-defined source

class FilePartition(InputPartition):
    """One Parquet file."""

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class TableSlicesStreamReader(DataSourceStreamReader):
    """Reads every Parquet file of a table once, whenever it is added and whatever its name or age.

    The names of files found for the first time are listed in ``progress``, in one
    small file per offset; the offset is the number of lists.
    """

    def __init__(self, path: str, schema: StructType, progress: str):
        self.path = path
        self.schema = schema
        self.progress = progress

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def _listed(self) -> list[list[str]]:
        import pyarrow.fs as pafs

        fs, root = _file_system(self.progress)
        fs.create_dir(root, recursive=True)
        names = sorted(f.path for f in fs.get_file_info(pafs.FileSelector(root)) if f.path.endswith(".json"))
        lists = []
        for name in names:
            with fs.open_input_stream(name) as handle:
                lists.append(json.loads(handle.read()))
        return lists

    def latestOffset(self) -> dict:
        lists = self._listed()
        new = sorted(set(_parquet_files(self.path)[1]).difference(*lists))
        if new:
            fs, root = _file_system(self.progress)
            target = f"{root}/{len(lists) + 1:09}"
            with fs.open_output_stream(target) as handle:
                handle.write(json.dumps(new).encode())
            fs.move(target, f"{target}.json")
            lists.append(new)
        return {"lists": len(lists)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [FilePartition(name) for names in self._listed()[start["lists"]:end["lists"]] for name in names]

    def read(self, partition: FilePartition) -> Iterator:
        import pyarrow.parquet as pq

        fs, _ = _file_system(self.path)
        with fs.open_input_file(partition.path) as handle:
            yield from pq.ParquetFile(handle).iter_batches(columns=self.schema.fieldNames())


class TableSlicesDataSource(DataSource):
    """Streaming source ``table_slices``: a Parquet file or folder, read one file per partition.

    Options: ``path``, and ``progress``, a folder of the query's own beside its
    checkpoint, where the names of the files already read are kept.  The schema is
    the table's own unless one is given to the reader.
    """

    @classmethod
    def name(cls) -> str:
        return "table_slices"

    def schema(self) -> str:
        import pyarrow.parquet as pq

        fs, files = _parquet_files(self.options["path"])
        with fs.open_input_file(min(files)) as handle:
            arrow_schema = pq.read_schema(handle)
        return ", ".join(f"`{f.name}` {_ddl_type(f.type)}" for f in arrow_schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TableSlicesStreamReader(self.options["path"], schema, self.options["progress"])


def _file_system(path: str):
    """The file system of ``path`` and the path in it."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))


def _parquet_files(path: str):
    """The file system of ``path`` and the names of its Parquet files."""
    import pyarrow.fs as pafs

    fs, root = _file_system(path)
    if fs.get_file_info(root).type == pafs.FileType.File:
        return fs, [root]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    files = [f.path for f in found if f.type == pafs.FileType.File and f.base_name.endswith(".parquet")
             and not f.base_name.startswith(("_", "."))]
    if not files:
        raise FileNotFoundError(f"no Parquet files under {path}")
    return fs, files


def _ddl_type(arrow_type) -> str:
    import pyarrow as pa

    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        return "string"
    if pa.types.is_binary(arrow_type) or pa.types.is_large_binary(arrow_type):
        return "binary"
    if pa.types.is_int32(arrow_type):
        return "int"
    if pa.types.is_int64(arrow_type):
        return "bigint"
    if pa.types.is_float64(arrow_type):
        return "double"
    if pa.types.is_float32(arrow_type):
        return "float"
    if pa.types.is_boolean(arrow_type):
        return "boolean"
    if pa.types.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz else "timestamp_ntz"
    if pa.types.is_date(arrow_type):
        return "date"
    raise TypeError(f"unsupported column type {arrow_type}")


def table_slices_stream(spark: SparkSession, path: str, progress: str) -> DataFrame:
    """A Parquet file or folder read as a stream by the user-defined ``table_slices`` source."""
    spark.dataSource.register(TableSlicesDataSource)
    return spark.readStream.format("table_slices").option("path", path).option("progress", progress).load()
