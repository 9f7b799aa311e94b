"""Jobs over raw text files: read the files by path, run the job, write the result as Parquet.

These are the same jobs as the table-based ones (same operators), for inputs
that arrive as plain files: any number of files or folders, compressed or
not, read with Spark's text reader (one row per line, split across tasks).
Each returns the written result read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, logs, words
from tessera.sources.files import write_parquet
from tessera.sources.tables import text_scan


def _lines(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False) -> DataFrame:
    lines = text_scan(spark, paths)
    if with_path:
        return lines.select(F.input_file_name().alias("path"), "value")
    return lines


def word_count_files(spark: SparkSession, paths: str | Sequence[str], out: str,
                     mode: str = "errorifexists") -> DataFrame:
    """Occurrences of each space-separated word over all lines of the text files, written to ``out``."""
    write_parquet(words.word_count(_lines(spark, paths)), out, mode=mode)
    return spark.read.parquet(out)


def file_word_counts_files(spark: SparkSession, paths: str | Sequence[str], out: str,
                           mode: str = "errorifexists") -> DataFrame:
    """Occurrences of each word in each text file (``path`` is the file's URI), written to ``out``."""
    write_parquet(words.word_count(_lines(spark, paths, with_path=True), by=["path"]), out, mode=mode)
    return spark.read.parquet(out)


def access_log_report_files(spark: SparkSession, paths: str | Sequence[str], out: str,
                            mode: str = "errorifexists") -> DataFrame:
    """Requests and bytes per (address, user, request) over access-log files, written to ``out``."""
    write_parquet(logs.access_log_report(_lines(spark, paths)), out, mode=mode)
    return spark.read.parquet(out)


def pagerank_files(spark: SparkSession, paths: str | Sequence[str], rounds: int, out: str,
                   damping: float = 0.85, mode: str = "errorifexists") -> DataFrame:
    """Ranks after ``rounds`` rounds over link-list files (``src dst`` lines), written to ``out``."""
    ranks = graph.pagerank(graph.parse_edges(_lines(spark, paths)), rounds, damping)
    write_parquet(ranks, out, mode=mode)
    return spark.read.parquet(out)
