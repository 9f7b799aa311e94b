"""The message archive and the questions it answers, against SQL and on made-up records in any order."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tessera.plans import streams
from tessera.streaming import messages
from tessera.streaming.sinks import stream_paths
from tessera.streaming.sources import replay_tables


@pytest.mark.parametrize("job, sql", [
    (streams.stream_topic_archive, streams.STREAM_TOPIC_ARCHIVE_SQL),
    (lambda *a: streams.stream_alert_context(*a).drop("device"), streams.STREAM_ALERT_CONTEXT_SQL),
    (lambda *a: streams.stream_device_silence(*a).drop("device"), streams.STREAM_DEVICE_SILENCE_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_counts_do_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(8)
    start = datetime.datetime(2026, 10, 15, tzinfo=datetime.timezone.utc)
    rows = [(rng.choice(["alerts", "lines"]), 0, k, start + datetime.timedelta(minutes=rng.randrange(300)),
             rng.choice([b"hot", b"hot", b"", b"\xff", None]), None) for k in range(300)]
    rows += rows[:50]
    want = {(k, sum(o[0] == "lines" and o[4] == key and datetime.timedelta(0) <= time - o[3] <= datetime.timedelta(hours=1)
                    for o in rows[:300])) for topic, _, k, time, key, _ in rows[:300] if topic == "alerts" and key is not None}
    for order in (rows, sorted(rows, key=lambda r: r[3]), rows[::-1]):
        paths = stream_paths(spark, "test-archive")
        parts = [spark.createDataFrame(order[k::2], messages.RECORDS.replace(", day date", "")) for k in range(2)]
        replay_tables(parts, paths.output + "-queue", lambda stream: messages.archive_records(stream, paths))
        stored = messages.read_archive(spark, paths.output)
        assert stored.count() == 300
        got = messages.messages_before(stored, "alerts", 60)
        assert {(r.offset, r.n_before) for r in got.collect()} == want
        assert {r.device for r in got.select("device").distinct().collect()} == {"hot", "", "�"}


def test_scored_messages(spark, sf_small):
    got = streams.stream_text_scoring(spark, sf_small)
    records = spark.read.parquet(f"{sf_small}/stream_records.parquet").where("value IS NOT NULL")
    assert got.count() == records.count()
    assert got.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).isEmpty()
