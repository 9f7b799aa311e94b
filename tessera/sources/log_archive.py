"""A lasting table of access-log requests, split by UTC day, into which files can be loaded again.

A load never changes what earlier loads wrote.  It adds its rows under a name of its own and,
at the end, a list of the files that it holds, one small Parquet file that appears at
once.  Of each log file, only the rows of its latest listed load are read.  So a repeated load
doubles nothing, a load that fails half-way is never seen, and readers always find a whole table.

Folders under the archive's path: ``rows/day=.../load=...``, ``rejects/load=...`` (lines that
do not match or have no valid time, with their file), ``loads/load=...``.  A load reads and parses
its lines once: the rejected ones are written with the others, under no day, and copied from there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logs import parse_access_log, request_time, utc_day

ROWS = ("requested_at timestamp, ip string, user string, request string, status int, bytes bigint, referer string, "
        "agent string, source string, day date, load string")
REJECTS = "value string, source string, load string"
LOADS = "source string, number bigint, load string"
# The folder in which Spark puts rows without a day.
NO_DAY = "day=__HIVE_DEFAULT_PARTITION__"


def dated_lines(lines: DataFrame) -> DataFrame:
    """Parsed ``lines`` with value, source, requested_at and ``stored``: whether a line matches and has a valid time."""
    parsed = parse_access_log(lines, keep=("value", "source")).withColumn("requested_at", request_time("time"))
    dated = parsed.withColumn("stored", F.col("matched") & F.col("requested_at").isNotNull())
    # A filter would be pushed below these columns and match the pattern several times per line.
    return dated.select(F.explode(F.array(F.struct(*dated.columns))).alias("line")).select("line.*")


class LogArchive:
    """Log files stored under ``path``; one load at a time may write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _latest(self) -> DataFrame:
        """(source, load): the load whose rows count for each file."""
        newest = F.max(F.struct("number", "load")).alias("newest")
        # All numbers are above 0, but only for a side with a comparison does Spark skip the folders of other loads.
        loads = self._read("loads", LOADS).where("number > 0")
        return loads.groupBy("source").agg(newest).select("source", F.col("newest.load").alias("load"))

    def load(self, lines: DataFrame) -> None:
        """Store all lines (value, source) of some log files in place of what the archive holds of these files."""
        name = f"load-{uuid.uuid4().hex}"
        number = (self._read("loads", LOADS).agg(F.max("number")).first()[0] or 0) + 1
        columns = ["requested_at", "ip", "user", "request", "status", "bytes", "referer", "agent", "source"]
        rows = dated_lines(lines).select(
            *columns, F.when(~F.col("stored"), F.col("value")).alias("value"),
            F.when(F.col("stored"), utc_day(F.col("requested_at"))).alias("day"), F.lit(name).alias("load"))
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day", "load").parquet(f"{self.path}/rows")
        rejects = self._read(f"rows/{NO_DAY}/load={name}", "value string, source string")
        rejects.write.parquet(f"{self.path}/rejects/load={name}")
        sources = self._read(f"rows/*/load={name}", "source string").distinct()
        sources.withColumn("number", F.lit(number).cast("long")).coalesce(1).write.parquet(f"{self.path}/loads/load={name}")

    def rows(self) -> DataFrame:
        """The stored requests."""
        found = self._read("rows", ROWS).where("day IS NOT NULL").join(self._latest(), ["source", "load"], "left_semi")
        return found.select("day", "requested_at", "ip", "user", "request", "status", "bytes", "referer", "agent", "source")

    def rejects(self) -> DataFrame:
        """The lines of the loaded files that are no requests with a valid time."""
        return self._read("rejects", REJECTS).join(self._latest(), ["source", "load"], "left_semi").select("value", "source")
