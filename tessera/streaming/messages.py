"""A lasting table of a message stream, and questions about devices that it answers.

``archive_records`` stores each record of the stream once, however often and late it is
delivered.  What is asked about a device's messages depends on times, and late records
change it; so it is computed from the stored records, and the order in which they
came does not matter.

A device that sends a large share of all messages is handled in parts: by the hour when
messages are counted, as one row per minute when gaps are looked for.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.logs import utc_day
from tessera.functions.text import utf8_text
from tessera.streaming.sinks import StreamPaths

# What makes two deliveries the same record.
RECORD_KEY = ["topic", "partition", "offset"]
RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, day date"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The stored records; none if nothing has been stored yet."""
    try:
        return spark.read.schema(RECORDS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORDS)


def archive_records(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Add the records of ``stream`` to the table at ``paths.output``, split by UTC day.

    A batch stores only what the table doesn't hold yet, so it can be repeated after a
    failure, and a query that starts anew can take in the whole stream again.  Only the
    days that occur in the batch are read.  One query at a time may write.
    """
    def store(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        records = batch.select(*RECORD_KEY, "timestamp", "key", "value", utc_day(F.col("timestamp")).alias("day"))
        days = [row.day for row in records.select("day").distinct().collect()]
        known = read_archive(spark, paths.output).where(F.col("day").isin(days)).select(*RECORD_KEY)
        new = records.dropDuplicates(RECORD_KEY).join(known, RECORD_KEY, "left_anti")
        new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(paths.output)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", paths.checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        query.awaitTermination()
    return query


def messages_before(records: DataFrame, topic: str, minutes: int) -> DataFrame:
    """(partition, offset, timestamp, device, n_before) for every record of ``topic`` with a key.

    ``n_before`` counts the records of other topics with the same key from ``minutes``
    before it up to its own time.  It is the difference of two running counts, one at each
    end.  The others are cut into parts of that length and also counted in the
    part that follows theirs.
    """
    span = minutes * 60_000_000
    at = F.unix_micros("timestamp")
    keyed = records.where(F.col("key").isNotNull())
    asked = keyed.where(F.col("topic") == topic)
    part = F.floor(at / span)

    def event(when: F.Column, order: int, sign: int) -> F.Column:
        return F.struct(when.alias("at"), F.lit(order).alias("order"), F.lit(sign).alias("sign"))

    ends = asked.select("key", part.alias("part"), "partition", "offset", "timestamp",
                        F.inline(F.array(event(at - span, 0, -1), event(at, 2, 1))))
    none = [F.lit(None).cast(asked.schema[c].dataType).alias(c) for c in ("partition", "offset", "timestamp")]
    others = keyed.where(F.col("topic") != topic).select(
        "key", F.explode(F.array(part, part + 1)).alias("part"), *none, at.alias("at"), F.lit(1).alias("order"), F.lit(0).alias("sign"))
    so_far = Window.partitionBy("key", "part").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0)
    counted = ends.unionByName(others).withColumn("n", F.count_if(F.col("order") == 1).over(so_far)).where("sign != 0")
    return counted.groupBy("partition", "offset").agg(
        F.any_value("timestamp").alias("timestamp"), utf8_text(F.any_value("key")).alias("device"),
        F.sum(F.col("sign") * F.col("n")).alias("n_before"))


def silences(records: DataFrame, minutes: int) -> DataFrame:
    """(device, silent_from, back_at): stretches of more than ``minutes`` without a message of a device.

    The last one ends with the latest record of all and has a null ``back_at``.
    """
    latest = records.agg(F.max("timestamp")).scalar()
    minute = F.floor(F.unix_micros("timestamp") / 60_000_000)
    busy = records.where(F.col("key").isNotNull()).groupBy("key", minute.alias("minute")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    gaps = busy.withColumn("back_at", F.lead("first").over(Window.partitionBy("key").orderBy("minute")))
    length = F.unix_micros(F.coalesce("back_at", latest)) - F.unix_micros("last")
    return gaps.where(length > minutes * 60_000_000).select(
        utf8_text("key").alias("device"), F.col("last").alias("silent_from"), "back_at")
