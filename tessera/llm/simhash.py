"""Document fingerprints by SimHash, and search within a Hamming radius.

A text's terms are its adjacent word pairs, the first word alone included.  Each
term is hashed, and every bit of the hash votes for or against that bit of the
fingerprint with the term's count as weight.  Texts that share most terms agree
in most bits; equal texts have equal fingerprints.

``fingerprints_within`` finds every fingerprint within a radius of a query.  The
bits are cut into blocks.  Two fingerprints that differ in at most ``radius`` bits
agree in all but ``radius`` blocks, so one table per choice of the agreeing blocks,
keyed by their bits, holds every match; each candidate's distance is then counted.

Fingerprints are arrays of 64-bit integers.

Edge cases: a null text counts as empty; a text without words has the
fingerprint 0.  Repeated rows pass through, and a column named like the new one
is replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.llm.batches import WordHashes, mixed, source_last, text_slices

WIDTH = 128


def simhash(terms: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of term hashes, each repeated as often as it occurs, as 64-bit integers."""
    votes = []
    for part in range(width // 64):
        bits = np.unpackbits(mixed(terms, part + 1).view(np.uint8)).reshape(-1, 64)
        votes.append(2 * bits.sum(axis=0, dtype=np.int64) > len(terms))
    return np.packbits(np.concatenate(votes)).view(">i8").astype(np.int64)


def with_fingerprints(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint",
                      width: int = WIDTH) -> DataFrame:
    """``docs`` with the fingerprint of each whole text; ``width`` is a multiple of 64."""
    kept = [c for c in docs.columns if c != fingerprint_col]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("binary").alias("__source"))
    schema = StructType([f for f in docs.schema if f.name != fingerprint_col]
                        + [StructField(fingerprint_col, ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches, "__source"):
            found = []
            for text in batch.column("__source").to_pylist():
                words = hashes.of((text or b"").lower().split())
                with np.errstate(over="ignore"):
                    before = np.concatenate(([np.uint64(0)], words[:-1])) * np.uint64(0x9E3779B97F4A7C15)
                    found.append(simhash(before[:len(words)] + words, width))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int64()))],
                                             names=[*kept, fingerprint_col])

    return source_last(rows).mapInArrow(run, schema)


def differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)


def likeness(a: Column, b: Column, width: int = WIDTH) -> Column:
    """Cosine of the angle that the differing bits stand for: 1 for equal terms, about 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(math.pi / width)))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits for each 64 bits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def number_within(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6,
                  width: int = WIDTH) -> DataFrame:
    """(query, n_near) for each distinct query: rows of ``stored`` whose fingerprint is at most ``radius`` bits apart."""
    copies = stored.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    found = fingerprints_within(queries, copies, radius, blocks, width)
    return found.join(copies, "fingerprint").groupBy("query").agg(F.sum("copies").alias("n_near"))


def fingerprints_within(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6,
                        width: int = WIDTH) -> DataFrame:
    """(query, fingerprint, distance) for each distinct query and stored fingerprint at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``.  More ``blocks`` make longer keys
    and fewer candidates, but ``blocks`` over ``radius`` tables.
    """
    if not radius < blocks <= width:
        raise ValueError("blocks must be more than radius and no more than width")
    edges = [width * k // blocks for k in range(blocks + 1)]

    def block(start: int, stop: int) -> Column:
        parts = []
        while start < stop:  # a block may reach over the border of two integers
            end = min(stop, start // 64 * 64 + 64)
            mask = (1 << (end - start)) - 1
            parts.append(F.shiftrightunsigned(F.get("fingerprint", F.lit(start // 64)), 63 - (end - 1) % 64)
                         .bitwiseAND(F.lit(mask if mask < 1 << 63 else -1)))
            start = end
        return F.struct(*parts)

    def tables(rows: DataFrame) -> DataFrame:
        keys = [F.struct(F.lit(n).alias("table"), F.xxhash64(*[block(edges[k], edges[k + 1]) for k in agreeing])
                         .alias("bits")) for n, agreeing in enumerate(combinations(range(blocks), blocks - radius))]
        distinct = rows.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
        return distinct.select("fingerprint", F.inline(F.array(*keys)))

    left = tables(queries).withColumnRenamed("fingerprint", "query")
    distance = differing_bits(F.col("query"), F.col("fingerprint"))
    return (left.join(tables(stored), ["table", "bits"]).where(distance <= radius)
            .select("query", "fingerprint", distance.alias("distance")).distinct())
