"""Ranked keyword search over all documents, with upper bounds for single terms and for pairs of terms.

``build_index`` reads each text once and writes, for every block of documents, the
places and counts of each term.  ``search`` weighs the terms that are asked for and
deals the blocks over shards.  For the terms that most documents of a shard hold, it first
stores the largest score that a document holding both terms of a pair gets from the two.
That is often much less than the sum of the two terms' own maxima.

A shard takes a query's terms in the order of their largest scores.  Terms that are left
are bounded by single maxima and pairs, combined to the smallest sum.  Once documents
without any of the terms seen so far can't reach the best k any more, only those that
still can are looked up in the remaining terms.  This skips work, never a result.

One part of the shards is searched first.  The k-th best score found there is where all
others start, so that they return few documents.

A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))).  A document's score is the sum
over the query's terms, repeats included, of weight * (10**9 * tf div (1000 * tf + 12 * m)),
where m is 75 + 25 * n * N div L; N counts the documents that hold a term, L is the number
of all their terms, n that of the document.

Edge cases: null texts and texts without terms are never found, and such queries find
nothing.  Repeated rows of documents are found each; repeated queries are answered once.
Equal scores are ordered by id, null ids last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices
from tessera.session import run_folder
from tessera.sources.tables import read_table

# Text of a block of the index.
BLOCK_BYTES = 4 << 20
# About as many documents are searched at once.
SHARD_DOCUMENTS = 8192
# Queries answered in one pass over the index; more are answered in several.
MOST_QUERIES = 5000
# Terms of a shard whose pairs have stored maxima: those that most of its documents hold.
PAIRED_TERMS = 32
# One in so many shards is searched first.
FIRST_SHARDS = 32

# Letters and digits of ASCII, A-Z lower-cased, and all bytes of other characters; the rest separates terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or b"").translate(FOLDED).split()


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block a row per term (places and counts) and one without a term (ids and lengths)."""
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    task = TaskContext.get().partitionId()
    for number, block in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
        words = [terms(text) for text in block.column("text").to_pylist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = {}
        fresh = count()
        flat = np.fromiter((codes[w] if w in codes else codes.setdefault(w, next(fresh)) for doc in words for w in doc),
                           np.int64, int(lengths.sum()))
        pairs, counts = np.unique(flat * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
        ends = np.searchsorted(pairs, np.arange(len(codes) + 1) * len(words)).astype(np.int32)
        n = len(codes) + 1
        alone = pa.array([0] * n + [block.num_rows], pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, (task << 32) + number)), pa.array([*codes, None], pa.binary()),
            pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array((pairs % max(len(words), 1)).astype(np.int32))),
                              pa.array([None], ints)]),
            pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                              pa.array([lengths.astype(np.int32)], ints)]),
            pa.ListArray.from_arrays(alone, block.column("id").cast(pa.int64())).cast(longs)],
            names=["block", "term", "places", "counts", "ids"])


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index of every term of every document, written to ``folder``; ids are integers."""
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    rows.mapInArrow(_index_blocks, "block long, term binary, places array<int>, counts array<int>, ids array<long>"
                    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class _Shard:
    """Documents and the scores that each asked term gives them, put together from blocks."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        blocks = rows.filter(rows.column("term").is_null()).combine_chunks()
        sizes = np.array([len(x) for x in blocks.column("ids")], np.int64)
        starts = dict(zip(blocks.column("block").to_pylist(), np.cumsum(sizes) - sizes))
        self.ids = pa.array([x for row in blocks.column("ids").to_pylist() for x in row], pa.int64())
        lengths = [n for row in blocks.column("counts").to_pylist() for n in row]
        norm = 12 * np.array([75 + 25 * n * n_docs // n_terms for n in lengths], np.int64)
        found: dict[bytes, list] = {}
        held = rows.filter(rows.column("term").is_valid())
        for block, term, weight, places, counts in zip(
                held.column("block").to_pylist(), held.column("term").to_pylist(), held.column("weight").to_pylist(),
                *([row.values.to_numpy() for row in held.column(c)] for c in ("places", "counts"))):
            at, tf = places + starts[block], counts.astype(np.int64)
            found.setdefault(term, []).append((at, weight * (10**9 * tf // (1000 * tf + norm[at]))))
        self.postings = {}
        for term, parts in found.items():
            at, score = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(at)
            self.postings[term] = at[order], score[order]
        self.most = {term: int(score.max()) for term, (_, score) in self.postings.items()}


def _pair_maxima(n_docs: int, n_terms: int) -> Callable[[pa.Table], pa.Table]:
    """For each pair of a shard's most frequent terms, the most that a document with both gets from the two."""
    def run(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, n_docs, n_terms)
        names = sorted(shard.postings, key=lambda t: (-len(shard.postings[t][0]), t))[:PAIRED_TERMS]
        scores = np.full((len(names), len(shard.ids)), -1, np.int64)
        for k, name in enumerate(names):
            at, score = shard.postings[name]
            scores[k, at] = score
        a, b, most = [], [], []
        for k, name in enumerate(names):
            at, score = shard.postings[name]
            others = scores[k + 1:, at]
            a += [name] * len(others)
            b += names[k + 1:]
            most += np.where(others >= 0, others + score, 0).max(axis=1, initial=0).tolist()
        number = rows.column("shard")[0].as_py()
        return pa.table({"shard": pa.array([number] * len(a), pa.int64()),
                         "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "most": pa.array(most, pa.int64())})

    return run


def remaining_bounds(asked: list[tuple[bytes, int]], most: dict[bytes, int], pairs: dict[tuple, int]) -> list[int]:
    """For each place in ``asked`` (term, repeats) an upper bound of what the terms from there on give together.

    Neighbours are taken as a pair where that lowers the sum; the last entry is 0.
    """
    left = [0] * (len(asked) + 1)
    for k in range(len(asked) - 1, -1, -1):
        a, n_a = asked[k]
        left[k] = n_a * most[a] + left[k + 1]
        if k + 1 < len(asked):
            b, n_b = asked[k + 1]
            joint = pairs.get((a, b), pairs.get((b, a)))
            if joint is not None:
                both = min(n_a, n_b)
                # A document may also hold one of the two only.
                bound = max(both * joint + (n_a - both) * most[a] + (n_b - both) * most[b], n_a * most[a], n_b * most[b])
                left[k] = min(left[k], bound + left[k + 2])
    return left


def _best_of(shard: _Shard, query: Counter, pairs: dict[tuple, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that may be among the best ``k`` and reach ``least``."""
    asked = sorted(((t, n) for t, n in query.items() if t in shard.postings), key=lambda x: (-x[1] * shard.most[x[0]], x[0]))
    left = remaining_bounds(asked, shard.most, pairs)
    total, places = np.zeros(len(shard.ids), np.int64), None
    for number, (term, n) in enumerate(asked):
        at, score = shard.postings[term]
        if places is None:
            total[at] += n * score
            if number % 4 < 3 and number + 1 < len(asked):
                continue
            if len(total) > k:
                least = max(least, int(np.partition(total, -k)[-k]))
            if left[number + 1] < least:
                places = np.flatnonzero(total + left[number + 1] >= least)
                total = total[places]
        else:
            spot = np.minimum(np.searchsorted(at, places), len(at) - 1)
            total += np.where(at[spot] == places, n * score[spot], 0)
            reach = total + left[number + 1] >= least
            places, total = places[reach], total[reach]
    if places is None:
        places = np.arange(len(total))
    good = (total > 0) & (total >= least)
    return places[good], total[good]


def _searcher(queries: list[tuple[int, Counter]], least: dict[int, int], k: int, n_docs: int,
              n_terms: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, maxima: pa.Table) -> pa.Table:
        shard = _Shard(rows, n_docs, n_terms)
        pairs = dict(zip(zip(maxima.column("a").to_pylist(), maxima.column("b").to_pylist()), maxima.column("most").to_pylist()))
        last = shard.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        numbers, found, scores = [], [], []
        for number, query in queries:
            places, total = _best_of(shard, query, pairs, k, least.get(number, 1))
            best = np.lexsort((last[places], -total))[:k]
            numbers.append(np.full(len(best), number))
            found.append(places[best])
            scores.append(total[best])
        return pa.table({"query": np.concatenate(numbers).astype(np.int64), "score": np.concatenate(scores).astype(np.int64),
                         "doc_id": shard.ids.take(pa.array(np.concatenate(found).astype(np.int64)))})

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: DataFrame, queries: DataFrame, folder: str, k: int = 20, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """(id, rank, doc_id, score) of the ``k`` best documents for each distinct query; works in ``folder``."""
    spark = index.sparkSession
    sizes = index.where("term IS NULL").select(F.explode("counts").alias("n")).where("n > 0")
    n_docs, n_terms = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = index.where("term IS NULL").agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0] // SHARD_DOCUMENTS + 1
    asked = queries.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text")).distinct()
    parts = asked.count() // MOST_QUERIES + 1
    kind = asked.schema["id"].dataType.simpleString()
    spark.createDataFrame([], f"id {kind}, rank int, doc_id long, score long").write.parquet(f"{folder}/ranked/part=0")
    for part in range(1, parts + 1) if n_docs else ():
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part - 1).collect()
        if not rows:
            continue
        counted = [(number, Counter(terms(bytes(row.text or b"")))) for number, row in enumerate(rows)]
        words = spark.createDataFrame([(t,) for t in sorted(set().union(*[c for _, c in counted]))], "term binary")
        held = index.select("term", F.size("places").alias("n")).join(words, "term")
        (held.groupBy("term").agg(F.sum("n").alias("df"))
         .select("term", F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight"))
         .write.parquet(f"{folder}/weights/part={part}"))
        weights = spark.read.parquet(f"{folder}/weights/part={part}")
        columns = ["shard", "block", "term", "places", "counts", "ids", "weight"]
        dealt = (index.join(weights, "term").unionByName(index.where("term IS NULL").withColumn("weight", F.lit(0).cast("long")))
                 .withColumn("shard", F.pmod(F.xxhash64("block"), F.lit(shards))).select(*columns))
        (dealt.groupBy("shard").applyInArrow(_pair_maxima(n_docs, n_terms), "shard long, a binary, b binary, most long")
         .write.parquet(f"{folder}/pairs/part={part}"))
        pairs = spark.read.parquet(f"{folder}/pairs/part={part}")

        least: dict[int, int] = {}
        for step, chosen in enumerate([F.col("shard") % FIRST_SHARDS == 0, F.col("shard") % FIRST_SHARDS != 0]):
            run = _searcher(counted, least, k, n_docs, n_terms)
            (dealt.where(chosen).groupBy("shard").cogroup(pairs.where(chosen).groupBy("shard"))
             .applyInArrow(run, "query long, score long, doc_id long").write.parquet(f"{folder}/found/part={part}/step={step}"))
            if not step:
                best = _ranked(spark.read.parquet(f"{folder}/found/part={part}/step=0"), k).where(F.col("rank") == k)
                least = dict(best.select("query", "score").collect())
        names = spark.createDataFrame([(number, row.id) for number, row in enumerate(rows)], f"query long, id {kind}")
        found = spark.read.parquet(f"{folder}/found/part={part}").select("query", "score", "doc_id")
        (_ranked(found, k).join(names, "query").select("id", "rank", "doc_id", "score")
         .write.parquet(f"{folder}/ranked/part={part}"))
    return spark.read.parquet(f"{folder}/ranked").select(F.col("id").alias(id_col), "rank", "doc_id", "score")


def searched_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    folder = run_folder(spark, "search")
    index = build_index(read_table(spark, data_dir, "documents"), f"{folder}/index")
    return search(index, read_table(spark, data_dir, "benchmark"), folder)
