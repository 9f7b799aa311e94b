"""A lasting copy of a table that is brought up to date with its source and tells what changed.

A refresh writes the source's rows as a new version, compares it with the last one and, at
the end, lists the new version in one small Parquet file that appears at once.  A
refresh that fails half-way is never seen, and readers of an older version keep their files.

Folders under the copy's path: ``rows/<version>``, ``changes/<version>``, ``versions/<version>``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, old, new) for every key whose rows differ: 'added', 'removed' or 'changed', with both rows.

    Two nulls are equal.  If a key has several rows, their number counts too, and the
    smallest row of each side is returned.  A column that ``old`` lacks counts as null there.
    """
    both = old.withColumn("__new", F.lit(0)).unionByName(new.withColumn("__new", F.lit(1)), allowMissingColumns=True)
    sides = both.select(key, F.struct(*[F.col(f"`{c}`") for c in new.columns]).alias("row"), "__new").repartition(key)
    counted = sides.groupBy(key, "row").agg(F.count_if(F.col("__new") == 0).alias("n_old"), F.count_if(F.col("__new") == 1).alias("n_new"))
    keys = counted.groupBy(key).agg(F.min(F.when(F.col("n_old") > 0, F.col("row"))).alias("old"),
                                    F.min(F.when(F.col("n_new") > 0, F.col("row"))).alias("new"),
                                    F.max(F.col("n_old") != F.col("n_new")).alias("differs"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return keys.where("differs").select(key, change.alias("change"), "old", "new")


class TableCopy:
    """The copy stored under ``path`` of a table with the key column ``key``; one refresh at a time may run."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _latest(self) -> tuple[int, str | None]:
        try:
            versions = self.spark.read.schema("number long, version string").parquet(f"{self.path}/versions/*")
            newest = versions.agg(F.max(F.struct("number", "version")).alias("newest")).first().newest
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return tuple(newest) if newest else (0, None)

    def rows(self) -> DataFrame:
        """The rows of the last refresh."""
        version = self._latest()[1]
        if version is None:
            raise ValueError(f"nothing was copied to {self.path} yet")
        return self.spark.read.parquet(f"{self.path}/rows/{version}")

    def refresh(self, source: DataFrame) -> DataFrame:
        """Give the copy the state of ``source`` and return the changes (see ``table_changes``)."""
        (number, before), version = self._latest(), uuid.uuid4().hex
        source.write.parquet(f"{self.path}/rows/{version}")
        new = self.spark.read.parquet(f"{self.path}/rows/{version}")
        old = new.limit(0) if before is None else self.spark.read.parquet(f"{self.path}/rows/{before}")
        table_changes(old, new, self.key).write.parquet(f"{self.path}/changes/{version}")
        (self.spark.createDataFrame([(number + 1, version)], "number long, version string").coalesce(1)
         .write.parquet(f"{self.path}/versions/{version}"))
        return self.spark.read.parquet(f"{self.path}/changes/{version}")
