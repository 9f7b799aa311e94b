"""Helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Text handled at once; a batch of long texts is cut into slices of about this size.
SLICE_BYTES = 16 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds ``most`` bytes at most, or one row if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        if texts.nbytes <= most:
            yield batch
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def source_last(rows: DataFrame) -> DataFrame:
    """``rows`` with plain column names and the last column named ``__source``.

    Functions over Arrow batches cannot take columns with a dot in their name.
    """
    return rows.toDF(*[f"c{k}" for k in range(len(rows.columns) - 1)], "__source")


class WordHashes(dict):
    """64-bit hash of each word (bytes), remembered up to ``limit`` words and then started anew."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Another 64-bit hash of each 64-bit value (multiply-xorshift finalizer with a seed)."""
    with np.errstate(over="ignore"):
        x = values ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes, in order; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    with np.errstate(over="ignore"):
        value = mixed(words[:count], size)
        for k in range(1, size):
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count], size)
    return value
