"""Streaming jobs against brute-force Python computations over the same Parquet files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from tessera.plans.access_logs import ACCESS_LOG_REPORT_SQL
from tessera.plans import streams
from tessera.streaming import operators as ops
from tessera.streaming import sinks
from tessera.streaming.sinks import stream_paths
from tessera.streaming.sources import replay_tables


def _records(data_dir):
    return pq.read_table(f"{data_dir}/stream_records.parquet").to_pylist()


def _words(value):
    """Words of a message value as the jobs define them (UTF-8 with replacement, single-space split)."""
    if value is None:
        return []
    text = value.decode("utf-8", "replace")
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _micros(ts):
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def _tick(ts, seconds):
    step = seconds * 1_000_000
    return (_micros(ts) // step) * step


def _blocked(data_dir):
    return {r["word"] for r in pq.read_table(f"{data_dir}/blocked_words.parquet").to_pylist()}


def tick_counts(data_dir, seconds, topics=None, blocked=()):
    counts = Counter()
    for r in _records(data_dir):
        if topics and r["topic"] not in topics:
            continue
        for w in _words(r["value"]):
            if w not in blocked:
                counts[(_tick(r["timestamp"], seconds), w)] += 1
    return sorted(((t, w, n) for (t, w), n in counts.items()), key=repr)


def _with_micros(df, col="batch_start"):
    return df.withColumn(col, F.unix_micros(col))


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_tick_word_count(spark, data_dir):
    got = rows_of(_with_micros(streams.tick_word_count(spark, data_dir)).select("batch_start", "word", "n"))
    assert got == tick_counts(data_dir, 1)


def test_topic_tick_word_count(spark, data_dir):
    got = rows_of(_with_micros(streams.topic_tick_word_count(spark, data_dir)).select("batch_start", "word", "n"))
    assert got == tick_counts(data_dir, 2, topics={"lines", "chatter"})


def test_custom_source_word_count(spark, data_dir):
    got = rows_of(_with_micros(streams.custom_source_word_count(spark, data_dir)).select("batch_start", "word", "n"))
    assert got == tick_counts(data_dir, 1)


def test_tick_sql_word_count(spark, sf_small):
    got = rows_of(_with_micros(streams.tick_sql_word_count(spark, sf_small)).select("batch_start", "word", "total"))
    assert got == tick_counts(sf_small, 1)


def test_blocked_tick_word_count_and_restart(spark, odd_dir):
    paths = stream_paths(spark, "blocked-test")
    first = rows_of(_with_micros(streams.blocked_tick_word_count(spark, odd_dir, paths=paths)))
    assert first == tick_counts(odd_dir, 1, blocked=_blocked(odd_dir))
    again = rows_of(_with_micros(streams.blocked_tick_word_count(spark, odd_dir, paths=paths)))
    assert again == first
    fresh = paths._replace(checkpoint=paths.checkpoint + "-new")
    with pytest.raises(FileExistsError):
        streams.blocked_tick_word_count(spark, odd_dir, paths=fresh)
    # A made-up folder of a later batch from an earlier run must be ignored after a fresh start with overwrite.
    spark.createDataFrame([(0, "stale", 99)], "batch_start bigint, word string, n bigint").selectExpr(
        "timestamp_micros(batch_start) AS batch_start", "word", "n").write.parquet(f"{paths.output}/batch_id=7")
    redone = rows_of(_with_micros(streams.blocked_tick_word_count(spark, odd_dir, paths=fresh, overwrite=True)))
    assert redone == first


def test_dropped_word_totals(spark, odd_dir):
    blocked = _blocked(odd_dir)
    per_tick = Counter()
    seen = set()
    for r in _records(odd_dir):
        for w in _words(r["value"]):
            t = _tick(r["timestamp"], 1)
            seen.add(t)
            per_tick[t] += w in blocked
    running, want = 0, []
    for t in sorted(seen):
        running += per_tick[t]
        want.append((t, per_tick[t], running))
    got = rows_of(_with_micros(streams.dropped_word_totals(spark, odd_dir)).select("batch_start", "dropped", "dropped_total"))
    assert got == sorted(want, key=repr)


def _running(data_dir):
    counts = Counter(w for r in _records(data_dir) for w in _words(r["value"]))
    return sorted(counts.items(), key=repr)


def test_running_word_count(spark, data_dir):
    assert rows_of(streams.running_word_count(spark, data_dir)) == _running(data_dir)


def test_running_word_count_restart(spark, odd_dir):
    assert rows_of(streams.running_word_count_restart(spark, odd_dir)) == _running(odd_dir)


def test_stream_snapshot_table(spark, odd_dir):
    assert rows_of(streams.stream_snapshot_table(spark, odd_dir)) == _running(odd_dir)


@pytest.mark.parametrize("size, slide", [(600, 300), (600, 600)])
def test_window_word_counts(spark, odd_dir, size, slide):
    counts = Counter()
    for r in _records(odd_dir):
        ts = _micros(r["timestamp"])
        last_start = (ts // (slide * 1_000_000)) * slide * 1_000_000
        for w in _words(r["value"]):
            start = last_start
            while start > ts - size * 1_000_000:
                counts[(start, start + size * 1_000_000, w)] += 1
                start -= slide * 1_000_000
    job = streams.sliding_window_word_count if slide != size else streams.tumbling_window_word_count
    result = job(spark, odd_dir) if slide != size else job(spark, odd_dir, size)
    got = result.select(F.unix_micros("window_start"), F.unix_micros("window_end"), "word", "n").collect()
    assert sorted(tuple(r) for r in got) == sorted((s, e, w, n) for (s, e, w), n in counts.items())
    starts = [r[0] for r in got]
    assert starts == sorted(starts)


def test_window_slide_above_size_is_an_error(spark):
    words = spark.createDataFrame([], "timestamp timestamp, word string")
    with pytest.raises(ValueError):
        ops.windowed_word_counts(words, 60, 120)


def test_stateful_word_totals(spark, odd_dir):
    seeds = {r["word"]: r["total"] for r in pq.read_table(f"{odd_dir}/seed_totals.parquet").to_pylist()}
    want = sorted(((w, seeds.get(w, 0) + i) for w, k in _running(odd_dir) for i in range(1, k + 1)), key=repr)
    assert rows_of(streams.stateful_word_totals(spark, odd_dir)) == want


def test_stateful_totals_across_batches(spark, tmp_path):
    # Made-up words in two batches: 'hello' is seeded at 1, so it reaches 2 and then 3.
    from tessera.streaming.sinks import run_append, StreamPaths
    batches = [spark.createDataFrame([(w,) for w in words], "word string") for words in (["hello", "a", "a"], ["hello", "b"])]
    seeds = spark.createDataFrame([("hello", 1), ("world", 1)], "word string, total int")
    paths = StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    replay_tables(batches, str(tmp_path / "queue"),
                  lambda stream: run_append(ops.seeded_running_totals(stream, seeds), paths))
    got = sorted(tuple(r) for r in spark.read.parquet(paths.output).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1), ("hello", 2), ("hello", 3)]


def test_stream_value_decode(spark, odd_dir):
    want = sorted(
        (r["topic"], r["partition"], r["offset"], _micros(r["timestamp"]),
         None if r["key"] is None else r["key"].decode("utf-8", "replace"),
         None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        for r in _records(odd_dir) if r["topic"] in ("lines", "chatter"))
    got = rows_of(_with_micros(streams.stream_value_decode(spark, odd_dir), "timestamp"))
    assert got == sorted(want, key=repr)


def test_running_sum_two_levels(spark):
    table = spark.createDataFrame([(i, i % 3) for i in range(50)], "t int, v int")
    got = ops.running_sum(table, "t", "v", "total", bucket=F.floor(F.col("t") / 7)).orderBy("t").collect()
    running, want = 0, []
    for i in range(50):
        running += i % 3
        want.append(running)
    assert [r.total for r in got] == want


def test_every_total_cuts_long_ranges(spark):
    ranges = spark.createDataFrame([("a", 3, 12), ("b", 1, 1), ("c", 5, 8)], "word string, first bigint, last bigint")
    got = sorted(tuple(r) for r in ops.every_total(ranges, piece=4).collect())
    assert got == [("a", k) for k in range(3, 13)] + [("b", 1)] + [("c", k) for k in range(5, 9)]


def test_update_log_reads_only_merged_and_later_batches(spark, tmp_path, monkeypatch):
    # Made-up words in seven batches; every third batch is merged.
    monkeypatch.setattr(sinks, "MERGE_EVERY", 3)
    words = [["a", "b"], ["a"], ["c", "a"], [None], ["b"], ["d"], ["a", "d"]]
    batches = [spark.createDataFrame([(w,) for w in batch], "word string") for batch in words]
    paths = sinks.StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    replay_tables(batches, str(tmp_path / "queue"), lambda stream: sinks.run_update_log(
        stream.groupBy("word").agg(F.count(F.lit(1)).alias("n")), ["word"], paths))
    got = sinks.read_update_log(spark, paths, "word string, n bigint", ["word"])
    assert rows_of(got) == sorted(Counter(w for batch in words for w in batch).items(), key=repr)
    read = {name.split("/out/")[1].rsplit("/", 1)[0] for name in got.inputFiles()}
    last = sinks.last_committed_batch(paths.checkpoint)
    merged = (last + 1) // 3 * 3 - 1
    assert read == {f"merged/batch_id={merged}"} | {f"changes/batch_id={k}" for k in range(merged + 1, last + 1)}


@pytest.mark.parametrize("job, sql", [(streams.log_stream_running_stats, ACCESS_LOG_REPORT_SQL),
                                      (streams.log_stream_hourly_status, streams.LOG_STREAM_HOURLY_STATUS_SQL)])
def test_log_streams(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)
