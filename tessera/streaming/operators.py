"""Stream transformations: ticks, per-batch word counts, windows, running totals and seeded state.

A *tick* is a fixed interval of event time (for example one second), aligned
to the epoch and half-open.  Tick counts restart in every tick, so they are
computed without streaming state: each micro-batch aggregates its own rows per
(tick, key), and rows of one tick that arrive in different micro-batches
(late data) are merged when the per-batch results are read.  Windowed and
running counts keep streaming state, without a watermark unless the caller
gives one: late rows still count and no window is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.functions.text import space_words, utf8_text


def tick_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long tick holding ``ts`` (epoch-aligned, half-open)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(step)) * F.lit(step))


def message_words(records: DataFrame, keep: tuple[str, ...] = ("timestamp",), value_col: str = "value") -> DataFrame:
    """One row per word of each message value (UTF-8 with replacement; null values give none)."""
    text = utf8_text(value_col)
    return records.select(*keep, F.explode(space_words(text)).alias("word"))


def tick_word_counts(words: DataFrame, seconds: int, time_col: str = "timestamp") -> DataFrame:
    """Per (tick, word): occurrences among the rows of ``words``."""
    return (words.select(tick_start(time_col, seconds).alias("batch_start"), "word")
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))


def merge_tick_counts(partials: DataFrame, keys: tuple[str, ...] = ("batch_start", "word"),
                      measure: str = "n") -> DataFrame:
    """Per-batch partial counts summed per key (a tick may span several micro-batches)."""
    return partials.groupBy(*keys).agg(F.sum(measure).alias(measure))


def windowed_word_counts(words: DataFrame, size_s: int, slide_s: int | None = None, time_col: str = "timestamp",
                         watermark: str | None = None) -> DataFrame:
    """Streaming word counts per time window of ``size_s`` seconds sliding by ``slide_s``.

    Windows are half-open and start at multiples of the slide from the epoch.
    A slide above the size is an error.
    """
    slide_s = slide_s or size_s
    if slide_s > size_s:
        raise ValueError(f"slide {slide_s}s must not exceed window size {size_s}s")
    if watermark:
        words = words.withWatermark(time_col, watermark)
    window = F.window(time_col, f"{size_s} seconds", f"{slide_s} seconds")
    return (words.groupBy(window.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))


def running_sum(table: DataFrame, order_col: str, value_col: str, out_col: str, bucket: Column) -> DataFrame:
    """``table`` plus the running sum of ``value_col`` ordered by ``order_col``.

    Computed in two levels so no single task sorts the whole table: sums per
    coarse ``bucket`` (a function of ``order_col``, monotone with it) are
    accumulated over the few buckets, and rows are accumulated within their
    bucket.
    """
    keyed = table.withColumn("_bucket", bucket)
    per_bucket = keyed.groupBy("_bucket").agg(F.sum(value_col).alias("_bucket_sum"))
    before = per_bucket.select(
        "_bucket", (F.sum("_bucket_sum").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    within = F.sum(value_col).over(Window.partitionBy("_bucket").orderBy(order_col)
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = keyed.withColumn("_within", within).join(before, "_bucket")
    return joined.select(*table.columns, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_within")).alias(out_col)) \
        .drop("_bucket")


# ------------------------------------------------------------------ seeded state

TOTALS_RANGES = "word string, first bigint, last bigint"
TOTALS_STATE = "total bigint"
# Occurrences of a word that one task writes out at a time.
TOTALS_PIECE = 1_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows per word of each Arrow batch, so that a frequent word reaches its state as few rows."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by("word").aggregate([([], "count_all")])
        yield from counts.select(["word", "count_all"]).rename_columns(["word", "n"]).to_batches()


def _advance_totals(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For the k new occurrences of a word, emit the range (seed+1, seed+k) and keep the new total.

    The function emits one row per word and micro-batch; the per-occurrence
    rows are generated in the JVM.
    """
    word = key[0]
    total = int(state.get[0]) if state.exists else None
    n = 0
    for frame in frames:
        if frame.empty:
            continue
        if total is None:
            seed = frame["seed"].iloc[0]
            total = 0 if pd.isna(seed) else int(seed)
        n += int(frame["n"].sum())
    if total is None or n == 0:
        return
    state.update((total + n,))
    yield pd.DataFrame({"word": [word], "first": [total + 1], "last": [total + n]})


def every_total(ranges: DataFrame, piece: int = TOTALS_PIECE) -> DataFrame:
    """One row (word, total) per number of each range (word, first, last).

    Long ranges are cut into pieces that are dealt over the tasks, so neither
    an array nor a task has to hold all occurrences of a frequent word.
    """
    pieces = ranges.select("word", "last", F.explode(F.sequence("first", "last", F.lit(piece).cast("bigint")))
                           .alias("start")).repartition("word", "start")
    end = F.least("last", F.col("start") + F.lit(piece - 1))
    return pieces.select("word", F.explode(F.sequence("start", end)).alias("total"))


def seeded_running_totals(words: DataFrame, seeds: DataFrame, seed_key: str = "word",
                          seed_value: str = "total") -> DataFrame:
    """One output row per word occurrence: the word's running total, starting from its seed (else 0).

    Words are counted where they are read; the seed list is joined onto these
    counts, and a keyed state per word carries the total across micro-batches
    and restarts.  State never expires.
    """
    seed_list = seeds.select(F.col(seed_key).alias("word"), F.col(seed_value).cast("bigint").alias("seed"))
    counts = words.select("word").mapInArrow(_count_words, "word string, n bigint")
    ranges = counts.join(seed_list, "word", "left").groupBy("word").applyInPandasWithState(
        _advance_totals, outputStructType=TOTALS_RANGES, stateStructType=TOTALS_STATE,
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    return every_total(ranges)
