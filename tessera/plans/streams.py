"""Streaming jobs over a message topic log (``stream_records``) and access logs read as a stream.

Every job really runs a Structured Streaming query (until the available data
is consumed) with its own checkpoint folder under the session's checkpoint
root, then returns its durable result read back with Spark:

* tick jobs count per 1- or 2-second interval of message time, restarting in
  every interval; each micro-batch's partial counts are written once per
  batch id and merged when read, so late messages still land in their tick;
* running, windowed and keyed-state jobs keep streaming state in the
  checkpoint and survive restarts.

Message values are decoded as UTF-8 (invalid bytes as U+FFFD); null values
give no words.  Words are split at single spaces after removing trailing
spaces.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logs import request_time
from tessera.functions.text import utf8_text
from tessera.operators.logs import matched_lines, report_records
from tessera.plans.access_logs import PARSED_LOGS_SQL
from tessera.operators.text_features import fit_classifier
from tessera.session import run_folder
from tessera.sources.tables import read_table, table_path
from tessera.streaming import messages
from tessera.streaming import operators as ops
from tessera.streaming.sinks import (read_batches, read_update_log, run_append, run_per_batch, run_snapshot,
                                     run_update_log, stream_paths)
from tessera.streaming.sources import (decode_records, replay_tables, table_slices_stream,
                                       topic_stream, table_stream)

# Topics of the topic-subscription jobs, and the order of the replayed topic tables.
SUBSCRIBED_TOPICS = "lines,chatter"
REPLAY_ORDER = ("alerts", "chatter", "lines")

TICK_COUNTS = "batch_start timestamp, word string, n bigint"


def _words(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    return ops.message_words(topic_stream(spark, data_dir, topics).select("timestamp", "value"))


def _tick_word_count(spark: SparkSession, words: DataFrame, seconds: int, job: str) -> DataFrame:
    paths = stream_paths(spark, job)
    run_per_batch(words, lambda batch: ops.tick_word_counts(batch, seconds), paths)
    return ops.merge_tick_counts(read_batches(spark, paths.output, TICK_COUNTS, paths.checkpoint))


def tick_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 1-second interval of message time, all topics."""
    return _tick_word_count(spark, _words(spark, data_dir), 1, "tick-word-count")


def topic_tick_word_count(spark: SparkSession, data_dir: str, topics: str = SUBSCRIBED_TOPICS) -> DataFrame:
    """Word counts per 2-second interval of the messages of the subscribed topics."""
    return _tick_word_count(spark, _words(spark, data_dir, topics), 2, "topic-tick-word-count")


def custom_source_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 1-second interval of messages delivered by the user-defined ``table_slices`` source."""
    records = table_slices_stream(spark, table_path(data_dir, "stream_records"), run_folder(spark, "custom-source-progress"))
    words = ops.message_words(records.select("timestamp", "value"))
    return _tick_word_count(spark, words, 1, "custom-source-word-count")


def tick_mod_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 1-second interval, messages per offset remainder modulo 10."""
    paths = stream_paths(spark, "tick-mod-count")
    records = topic_stream(spark, data_dir).select("timestamp", "offset")

    def per_batch(batch: DataFrame) -> DataFrame:
        keyed = batch.select(ops.tick_start("timestamp", 1).alias("batch_start"),
                             F.pmod("offset", F.lit(10)).cast("int").alias("key"))
        return keyed.groupBy("batch_start", "key").agg(F.count(F.lit(1)).alias("n"))

    run_per_batch(records, per_batch, paths)
    return ops.merge_tick_counts(read_batches(spark, paths.output, "batch_start timestamp, key int, n bigint", paths.checkpoint),
                                 keys=("batch_start", "key"))


def _tick_sql(seconds: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us(timestamp) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000})"


TICK_MOD_COUNT_SQL = f"""
SELECT {_tick_sql(1)} AS batch_start, ("offset" % 10)::INTEGER AS key, count(*)::BIGINT AS n
FROM stream_records GROUP BY ALL
"""


def tick_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 2-second interval (payloads ignored), with the message 'Received <n> flume events'."""
    paths = stream_paths(spark, "tick-event-count")
    records = topic_stream(spark, data_dir).select("timestamp")

    def per_batch(batch: DataFrame) -> DataFrame:
        return (batch.select(ops.tick_start("timestamp", 2).alias("batch_start"))
                .groupBy("batch_start").agg(F.count(F.lit(1)).alias("n")))

    run_per_batch(records, per_batch, paths)
    counts = ops.merge_tick_counts(read_batches(spark, paths.output, "batch_start timestamp, n bigint", paths.checkpoint),
                                   keys=("batch_start",))
    return counts.select("batch_start", "n", F.format_string("Received %d flume events", "n").alias("message"))


TICK_EVENT_COUNT_SQL = f"""
SELECT batch_start, n, 'Received ' || n || ' flume events' AS message
FROM (SELECT {_tick_sql(2)} AS batch_start, count(*)::BIGINT AS n FROM stream_records GROUP BY ALL)
"""

# SQL run on every micro-batch over the view ``words`` (batch_start, word).
TICK_WORDS_SQL = "SELECT batch_start, word, count(*) AS total FROM words GROUP BY batch_start, word"


def tick_sql_word_count(spark: SparkSession, data_dir: str, sql: str = TICK_WORDS_SQL) -> DataFrame:
    """Per 1-second interval, word counts computed by SQL text over a view of each micro-batch's words."""
    paths = stream_paths(spark, "tick-sql-word-count")
    words = _words(spark, data_dir).select(ops.tick_start("timestamp", 1).alias("batch_start"), "word")

    def per_batch(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView("words")
        return batch.sparkSession.sql(sql)

    run_per_batch(words, per_batch, paths)
    partials = read_batches(spark, paths.output, "batch_start timestamp, word string, total bigint", paths.checkpoint)
    return ops.merge_tick_counts(partials, measure="total")


def _blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    # A short fixed list: broadcast to every task once its size is checked.
    return read_table(spark, data_dir, "blocked_words").select("word").distinct()


def blocked_tick_word_count(spark: SparkSession, data_dir: str, paths=None, overwrite: bool = False) -> DataFrame:
    """Per 1-second interval word counts without blocked words, written once per micro-batch.

    Restarting on the same ``paths`` resumes from the checkpoint; a replayed
    micro-batch overwrites its own folder.  A fresh start over existing output
    is refused unless ``overwrite`` is set.
    """
    paths = paths or stream_paths(spark, "blocked-tick-word-count")
    blocked = _blocked(spark, data_dir)

    def per_batch(batch: DataFrame) -> DataFrame:
        return ops.tick_word_counts(batch, 1).join(blocked, "word", "left_anti")

    run_per_batch(_words(spark, data_dir), per_batch, paths, overwrite=overwrite)
    return ops.merge_tick_counts(read_batches(spark, paths.output, TICK_COUNTS, paths.checkpoint))


def dropped_word_totals(spark: SparkSession, data_dir: str, paths=None, overwrite: bool = False) -> DataFrame:
    """Per 1-second interval: blocked-word occurrences removed and their running total since the start.

    The per-interval counts are stored per micro-batch, so totals survive
    restarts; the running total is computed when the counts are read.
    """
    paths = paths or stream_paths(spark, "dropped-word-totals")
    flagged = _blocked(spark, data_dir).withColumn("blocked", F.lit(True))

    def per_batch(batch: DataFrame) -> DataFrame:
        marked = batch.join(flagged, "word", "left").select(
            ops.tick_start("timestamp", 1).alias("batch_start"), F.col("blocked").isNotNull().alias("blocked"))
        return marked.groupBy("batch_start").agg(F.count(F.lit(1)).alias("words"),
                                                 F.count_if("blocked").alias("dropped"))

    run_per_batch(_words(spark, data_dir), per_batch, paths, overwrite=overwrite)
    partials = read_batches(spark, paths.output, "batch_start timestamp, words bigint, dropped bigint", paths.checkpoint)
    per_tick = (partials.groupBy("batch_start").agg(F.sum("words").alias("words"), F.sum("dropped").alias("dropped"))
                .where(F.col("words") > 0).select("batch_start", "dropped"))
    return ops.running_sum(per_tick, "batch_start", "dropped", "dropped_total",
                           bucket=F.date_trunc("hour", "batch_start"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts since the start of the stream; the whole table is republished at each trigger."""
    paths = stream_paths(spark, "running-word-count")
    counts = _words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_snapshot(counts, paths)
    return spark.read.parquet(paths.output)


def running_word_count_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running word count stopped twice and restarted from its checkpoint each time.

    The message log is replayed in three parts, dealt by hash over all records.
    A run ends with each part, and the next one resumes from the same checkpoint.
    """
    paths = stream_paths(spark, "running-word-count-restart")
    queue = paths.output.rsplit("/", 1)[0] + "/queue"
    records = read_table(spark, data_dir, "stream_records").select("topic", "partition", "offset", "timestamp", "value")
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3))

    def count(stream: DataFrame) -> None:
        run_snapshot(ops.message_words(stream).groupBy("word").agg(F.count(F.lit(1)).alias("n")), paths)

    replay_tables([records.where(part == k) for k in range(3)], queue, count)
    return spark.read.parquet(paths.output)


def stream_snapshot_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The running word-count table published to a catalog table, replaced at each trigger."""
    name = table or f"word_counts_{uuid.uuid4().hex[:12]}"
    paths = stream_paths(spark, "stream-snapshot-table")
    counts = _words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_snapshot(counts, paths, table=name)
    return spark.table(name)


def _window_word_count(spark: SparkSession, data_dir: str, size_s: int, slide_s: int, job: str) -> DataFrame:
    paths = stream_paths(spark, job)
    counts = ops.windowed_word_counts(_words(spark, data_dir), size_s, slide_s)
    keys = ["window_start", "word"]
    run_update_log(counts, keys, paths)
    schema = "window_start timestamp, window_end timestamp, word string, n bigint"
    return read_update_log(spark, paths, schema, keys).orderBy(*keys)


def sliding_window_word_count(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 300) -> DataFrame:
    """Word counts per 10-minute window sliding every 5 minutes of message time, ordered by window."""
    return _window_word_count(spark, data_dir, size_s, slide_s, "sliding-window-word-count")


def tumbling_window_word_count(spark: SparkSession, data_dir: str, size_s: int = 600) -> DataFrame:
    """Word counts per fixed 10-minute window of message time, ordered by window."""
    return _window_word_count(spark, data_dir, size_s, size_s, "tumbling-window-word-count")


def stateful_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with the word's running total, starting from its seeded total."""
    paths = stream_paths(spark, "stateful-word-totals")
    seeds = read_table(spark, data_dir, "seed_totals")
    totals = ops.seeded_running_totals(_words(spark, data_dir).select("word"), seeds)
    run_append(totals, paths)
    return spark.read.parquet(paths.output)


def stream_value_decode(spark: SparkSession, data_dir: str, topics: str = SUBSCRIBED_TOPICS) -> DataFrame:
    """Records of the subscribed topics with keys and values decoded as UTF-8 text."""
    paths = stream_paths(spark, "stream-value-decode")
    run_append(decode_records(topic_stream(spark, data_dir, topics)), paths)
    return spark.read.parquet(paths.output)


def stream_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's records replayed as one micro-batch (alerts, chatter, lines), counted per offset mod 10."""
    paths = stream_paths(spark, "stream-replay-batches")
    queue = paths.output.rsplit("/", 1)[0] + "/queue"
    records = read_table(spark, data_dir, "stream_records").select("topic", "offset")

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.pmod("offset", F.lit(10)).cast("int").alias("key")).agg(F.count(F.lit(1)).alias("n"))

    replay_tables([records.where(F.col("topic") == t) for t in REPLAY_ORDER], queue,
                  lambda stream: run_per_batch(stream, per_batch, paths))
    batches = read_batches(spark, paths.output, "key int, n bigint", paths.checkpoint)
    return batches.select(F.col("batch_id").cast("bigint"), "key", "n")


STREAM_REPLAY_BATCHES_SQL = """
SELECT CASE topic WHEN 'alerts' THEN 0 WHEN 'chatter' THEN 1 ELSE 2 END::BIGINT AS batch_id,
       ("offset" % 10)::INTEGER AS key, count(*)::BIGINT AS n
FROM stream_records WHERE topic IN ('alerts', 'chatter', 'lines') GROUP BY ALL
"""


def log_stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access-log report kept up to date over log lines read as a stream."""
    paths = stream_paths(spark, "log-stream-running-stats")
    records = report_records(table_stream(spark, data_dir, "access_logs").select("value"))
    stats = records.groupBy("ip", "user", "request").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    keys = ["ip", "user", "request"]
    run_update_log(stats, keys, paths)
    return read_update_log(spark, paths, "ip string, user string, request string, n bigint, bytes bigint", keys)


def log_stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC hour of request time and status over log lines read as a stream, late lines included."""
    paths = stream_paths(spark, "log-stream-hourly-status")
    parsed = matched_lines(table_stream(spark, data_dir, "access_logs").select("value"))
    timed = parsed.select(request_time("time").alias("ts"), "status").where(F.col("ts").isNotNull())
    hourly = (timed.groupBy(F.window("ts", "1 hour").alias("w"), "status").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("hour_start"), "status", "n"))
    keys = ["hour_start", "status"]
    run_update_log(hourly, keys, paths)
    return read_update_log(spark, paths, "hour_start timestamp, status int, n bigint", keys)


LOG_STREAM_HOURLY_STATUS_SQL = PARSED_LOGS_SQL + """
SELECT make_timestamp(CAST(floor(epoch(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z')) / 3600) AS BIGINT) * 3600000000)
         AS hour_start, status, count(*)::BIGINT AS n
FROM parsed WHERE matched AND try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL GROUP BY ALL
"""


def _archived(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The message log, taken in as a stream; each record once."""
    paths = stream_paths(spark, job)
    messages.archive_records(topic_stream(spark, data_dir), paths)
    return messages.read_archive(spark, paths.output)


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log in a lasting table that holds each record once, whatever is delivered again.

    The stream ends after each of two parts and goes on from its checkpoint.  Then
    the whole log is delivered again to a query without any progress.
    """
    paths = stream_paths(spark, "topic-archive")
    records = read_table(spark, data_dir, "stream_records")
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(2))
    replay_tables([records.where(part == k) for k in range(2)], run_folder(spark, "topic-archive-queue"),
                  lambda stream: messages.archive_records(stream, paths))
    again = paths._replace(checkpoint=f"{paths.checkpoint}-again")
    messages.archive_records(topic_stream(spark, data_dir), again)
    return messages.read_archive(spark, paths.output)


STREAM_TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT topic, partition, "offset", make_timestamp(epoch_us(timestamp)) AS timestamp, key, value,
       CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS day
FROM stream_records
"""


def stream_alert_context(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """For every alert, how many other messages its device sent in the hour before."""
    return messages.messages_before(_archived(spark, data_dir, "alert-context"), "alerts", minutes)


STREAM_ALERT_CONTEXT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", make_timestamp(epoch_us(timestamp)) AS timestamp, key
           FROM stream_records WHERE key IS NOT NULL)
SELECT a.partition, a."offset", a.timestamp, count(o.topic)::BIGINT AS n_before
FROM r a LEFT JOIN r o ON o.key = a.key AND o.topic <> 'alerts' AND o.timestamp BETWEEN a.timestamp - INTERVAL 60 MINUTE AND a.timestamp
WHERE a.topic = 'alerts' GROUP BY a.partition, a."offset", a.timestamp
"""


def stream_device_silence(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """When devices fell silent for longer than some minutes, and when they came back."""
    return messages.silences(_archived(spark, data_dir, "device-silence"), minutes)


STREAM_DEVICE_SILENCE_SQL = """
WITH r AS (SELECT key, timestamp AS silent_from, lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp) AS back_at
           FROM stream_records WHERE key IS NOT NULL)
SELECT make_timestamp(epoch_us(silent_from)) AS silent_from, make_timestamp(epoch_us(back_at)) AS back_at FROM r
WHERE coalesce(back_at, (SELECT max(timestamp) FROM stream_records)) - silent_from > INTERVAL 10 MINUTE
"""


def stream_text_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message scored by the text classifier, which is fitted, saved and loaded again before the stream starts."""
    paths = stream_paths(spark, "text-scoring")
    saved = f"{run_folder(spark, 'text-scoring-model')}/model"
    fit_classifier(read_table(spark, data_dir, "labeled_texts")).write().save(saved)
    texts = topic_stream(spark, data_dir).where("value IS NOT NULL").select(
        "topic", "partition", "offset", utf8_text("value").alias("text"))
    scored = PipelineModel.load(saved).transform(texts).select(
        "topic", "partition", "offset", vector_to_array("probability")[1].alias("probability"), "prediction")
    run_append(scored, paths)
    return spark.read.parquet(paths.output)
