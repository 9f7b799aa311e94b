"""Exact duplicates: compressed fingerprints find the suspects, whose texts are then compared byte by byte.

Texts count as equal when they are identical without white space.  Every row gets a
short fingerprint, and the rows are dealt over senders.  A sender sorts its distinct
fingerprints, cuts them into ranges, and sends each range to its owner as the Golomb
code of the gaps, a few bits for each.  The owner sees which fingerprints come from
several senders and answers with one bit for each.  Only texts whose fingerprint is
marked, or occurs twice at its own sender, are moved and compared; about one in 2**8 of
the others is among them by chance.

There are as many senders as owners, and a list holds about ``LIST_LENGTH``
fingerprints at every size of the table.  A text that a third of all rows hold is one
fingerprint in each list, and one row of each task when texts are compared.

Edge cases: a null text counts as empty, and all texts without a character besides white
space are equal.  Of rows that repeat id and text one stays.  Null ids stay last.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
LIST_LENGTH = 64
# Bits of a fingerprint beyond those that number the rows.
SPARE_BITS = 8


def golomb_code(values: np.ndarray) -> bytes:
    """Sorted distinct integers (not negative, at least one) as the Golomb code of their gaps.

    The divisor is a power of two.  All quotients stand before all remainders, so
    that both can be read without a loop.
    """
    gaps = np.diff(values, prepend=0)
    width = max(int(gaps.mean()).bit_length() - 1, 0)
    ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(int(ends[-1]), np.uint8)
    quotients[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
    return struct.pack("<IB", len(values), width) + np.packbits(np.concatenate([quotients, remainders])).tobytes()


def golomb_values(code: bytes) -> np.ndarray:
    """The integers that ``golomb_code`` packed."""
    n, width = struct.unpack_from("<IB", code)
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=5))
    ends = np.flatnonzero(bits)[:n]
    start = int(ends[-1]) + 1
    remainders = bits[start:start + n * width].reshape(n, width) @ (1 << np.arange(width, dtype=np.int64))
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + remainders)


def _short(part: pa.Table, bits: int) -> np.ndarray:
    """The first ``bits`` bits of each row's fingerprint."""
    return (part.column("fingerprint").to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _sender(parts: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    span = -(-(1 << bits) // parts)

    def run(part: pa.Table) -> pa.Table:
        values = np.unique(_short(part, bits))
        owners = values // span
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        lists = [golomb_code(x) for x in np.split(values - owners * span, starts[1:])]
        return pa.table({"owner": owners[starts].astype(np.int32), "code": pa.array(lists, pa.binary()),
                         "sender": pa.array([part.column("sender")[0].as_py()] * len(lists), pa.int32())})

    return run


def _answer(lists: pa.Table) -> pa.Table:
    """For each list that an owner got, one bit for each fingerprint: whether another list holds it too."""
    values = [golomb_values(code) for code in lists.column("code").to_pylist()]
    _, place, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    marks = np.split(counts[place] > 1, np.cumsum([len(x) for x in values])[:-1])
    return pa.table({"sender": lists.column("sender"), "owner": lists.column("owner"),
                     "marks": pa.array([np.packbits(x).tobytes() for x in marks], pa.binary())})


def _marker(parts: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    span = -(-(1 << bits) // parts)

    def run(part: pa.Table, answers: pa.Table) -> pa.Table:
        values, place, counts = np.unique(_short(part, bits), return_inverse=True, return_counts=True)
        sizes = np.unique(values // span, return_counts=True)[1]
        marks = answers.sort_by("owner").column("marks").to_pylist()
        shared = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n) for m, n in zip(marks, sizes)])
        suspect = (shared > 0) | (counts > 1)
        return pa.table({"fingerprint": np.unique(part.column("fingerprint").to_numpy()[suspect[place]])})

    return run


def suspected_fingerprints(rows: DataFrame, n_rows: int) -> DataFrame:
    """Distinct fingerprints of ``rows`` (row_no, fingerprint) that occur twice or more, and a few others."""
    parts = max(1, math.ceil(math.sqrt(n_rows / LIST_LENGTH)))
    bits = min(n_rows.bit_length() + SPARE_BITS, 62)
    dealt = rows.select("fingerprint", F.pmod(F.xxhash64("row_no"), F.lit(parts)).cast("int").alias("sender"))
    lists = dealt.groupBy("sender").applyInArrow(_sender(parts, bits), "owner int, code binary, sender int")
    answers = lists.groupBy("owner").applyInArrow(_answer, "sender int, owner int, marks binary")
    return (dealt.groupBy("sender").cogroup(answers.groupBy("sender"))
            .applyInArrow(_marker(parts, bits), "fingerprint long").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256 (of the text without white space).

    Of equal texts the row with the most characters, white space included, stays, then
    the one with the smallest id.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-duplicates")
    whole = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.length(whole).cast("long").alias("n_chars"),
                        F.translate(whole, WHITE_SPACE, "").alias("text"))
    keyed = texts.select("id", "n_chars", "text", F.xxhash64("text").alias("fingerprint"),
                         F.sha2("text", 256).alias("text_sha256"))
    keyed.drop("text").withColumn("row_no", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    suspected_fingerprints(rows, rows.count()).write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")

    different = (keyed.join(suspects, "fingerprint", "left_semi").groupBy("text_sha256", "text").agg(F.count(F.lit(1)))
                 .groupBy("text_sha256").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"))
    if not different.isEmpty():
        raise ValueError("different texts have the same SHA-256")

    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull(), "id", "row_no"))
    (rows.join(suspects, "fingerprint", "left_semi").groupBy("text_sha256")
     .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")).where("group_size > 1")
     .select("text_sha256", "group_size", F.col("best.id").alias("keep_id"), F.col("best.row_no").alias("keep_row"))
     .write.parquet(f"{folder}/groups"))
    found = rows.join(spark.read.parquet(f"{folder}/groups"), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select(F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        (alone | (F.col("row_no") == F.col("keep_row"))).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
