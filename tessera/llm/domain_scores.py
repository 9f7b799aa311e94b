"""Cross-entropy difference: how much better a target model predicts a document than a background model.

Both models predict each word from the two before it, and back off to one and to none
where they have seen little of it.  The target model is counted on the trusted
documents, the background model on all of them, and they share one vocabulary and one
smoothing.  What a document itself added to a model is left out when it is scored, or
the background model would know each text by heart.  A document's score is the difference of the two models' mean losses per
word; higher means closer to the target.  Words are split at ASCII white space, with
A-Z lower-cased.

The models are never gathered in one place.  Documents are dealt by id over blocks
of about ``BLOCK_BYTES`` of text, so the number of blocks grows with the corpus and
their memory does not.  Each block counts its own n-grams and cuts the sorted hashes
into as many ranges as there are blocks.  Every range goes to its owner as a Golomb
code, a few bytes for each n-gram, with the counts.  The owner adds up what all blocks
sent and answers with the totals in the same order, so no n-gram travels back.

Hashes are cut to ``SPARE_BITS`` more bits than the text has bytes, so that about one
n-gram in 100,000 shares its count with another.

Edge cases: a text without words has score 0.  With no trusted documents the target
model knows nothing and predicts every word alike.  Repeated rows are counted and
scored each; rows with a null id are never trusted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import WordHashes, mixed
from tessera.llm.exact_duplicates import golomb_code, golomb_values
from tessera.sources.tables import read_table

BLOCK_BYTES = 8 << 20
SPARE_BITS = 14
SMOOTHING = 0.1
# How many sightings of a context the shorter n-gram's prediction weighs as much as.
BACK_OFF = 1.0


def _ngrams(texts: list[str | None], hashes: WordHashes) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """N-grams of one, two and three words that end at each place, the places of words, and how many each text has.

    Two empty places stand before each text.  The last two bits of an n-gram are its length.
    """
    words = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 2) - sizes - 2
    is_word = np.ones(int(sizes.sum()) + 2 * len(words), bool)
    is_word[starts] = is_word[starts + 1] = False
    one = np.zeros(len(is_word), np.uint64)
    one[is_word] = hashes.of([word for text in words for word in text])
    grams = [one]
    for length in (2, 3):
        before = np.concatenate([np.zeros(1, np.uint64), grams[-1][:-1]])[:len(one)]
        with np.errstate(over="ignore"):
            grams.append(mixed(before * np.uint64(0x9E3779B97F4A7C15) + one, length))
    return [(x & ~np.uint64(3) | np.uint64(k)).view(np.int64) for k, x in enumerate(grams, 1)], is_word, sizes


class _Block(NamedTuple):
    """The documents of a block, and each of their n-grams at the place where it ends."""
    ids: list
    good: np.ndarray     # per document: whether it is trusted
    sizes: np.ndarray    # per document: words
    text_of: np.ndarray  # per place: its document
    grams: list[np.ndarray]
    used: list[np.ndarray]  # places whose n-gram of that length counts


def _read(block: pa.Table) -> _Block:
    trusted = set(block.filter(block.column("trusted")).column("id").to_pylist()) - {None}
    documents = block.filter(pc.invert(block.column("trusted")))
    ids = documents.column("id").to_pylist()
    grams, is_word, sizes = _ngrams(documents.column("text").to_pylist(), WordHashes())
    context = is_word.copy()
    context[:-1] |= is_word[1:]  # the empty place before a first word is what that word follows
    places, words = np.flatnonzero(context), np.flatnonzero(is_word)
    return _Block(ids, np.fromiter((x in trusted for x in ids), bool, len(ids)), sizes,
                  np.repeat(np.arange(len(sizes)), sizes + 2), grams, [places, places, words])


class _Ranges(NamedTuple):
    """How hashes are cut to ``bits`` bits, and those into ``parts`` ranges."""
    parts: int
    bits: int

    def short(self, grams: np.ndarray) -> np.ndarray:
        """Cut hashes; the last bit tells words from longer n-grams."""
        return (grams.view(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64) << 1 | (grams & 3 == 1)

    @property
    def span(self) -> int:
        """Length of a range; even, so that the last bit stays in values counted from its start."""
        return 2 * -(-(1 << self.bits) // self.parts)


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.int64)


def _counter(ranges: _Ranges) -> Callable[[pa.Table], pa.Table]:
    """What a block sends to each owner: the n-grams in its range and their counts in all and in trusted documents."""
    def run(block: pa.Table) -> pa.Table:
        own = _read(block)
        grams = ranges.short(np.concatenate([x[used] for x, used in zip(own.grams, own.used)]))
        good = np.concatenate([own.good[own.text_of[used]] for used in own.used])
        values, n = np.unique(grams, return_counts=True)
        found, n_found = np.unique(grams[good], return_counts=True)
        sums = n, np.zeros(len(values), np.int64)
        sums[1][np.searchsorted(values, found)] = n_found
        starts = np.searchsorted(values, np.arange(ranges.parts + 1) * ranges.span)
        rows = [(k, golomb_code(values[i:j] - k * ranges.span) if i < j else b"", int(j - i), *[_packed(x[i:j]) for x in sums])
                for k, (i, j) in enumerate(zip(starts[:-1], starts[1:]))]
        owner, code, size, n, n_target = zip(*rows)
        number = block.column("block")[0].as_py()
        return pa.table({"block": pa.array([number] * len(rows), pa.int32()), "owner": pa.array(owner, pa.int32()),
                         "code": pa.array(code, pa.binary()), "size": pa.array(size, pa.int64()),
                         "n": pa.array(n, pa.binary()), "n_target": pa.array(n_target, pa.binary())})

    return run


def _total(lists: pa.Table) -> pa.Table:
    """An owner's answer to each block: total counts of its n-grams, and the vocabulary and words of the range."""
    owner, sizes = lists.column("owner")[0].as_py(), lists.column("size").to_pylist()
    values = np.concatenate([golomb_values(x) if x else np.zeros(0, np.int64) for x in lists.column("code").to_pylist()])
    distinct, place = np.unique(values, return_inverse=True)
    totals = [np.bincount(place, np.concatenate([_unpacked(x, n) for x, n in zip(lists.column(c).to_pylist(), sizes)]), len(distinct))
              for c in ("n", "n_target")]
    words = distinct & 1 == 1
    if not owner:
        words &= distinct != 1  # the empty place before a text is no word
    ends = np.cumsum(sizes)[:-1]
    answers = {c: pa.array([_packed(x) for x in np.split(total[place], ends)], pa.binary())
               for c, total in zip(("n", "n_target"), totals)}
    sums = [int(words.sum()), *[int(total[words].sum()) for total in totals]]
    return pa.table({"block": lists.column("block"), "owner": lists.column("owner"), "size": lists.column("size"), **answers,
                     "words": pa.array([sums] * len(sizes), pa.list_(pa.int64()))})


def _scorer(ranges: _Ranges) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores a block's documents with the totals that the owners answered."""
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _read(block)
        distinct, place, times = [], np.zeros((3, len(own.text_of)), np.int64), np.zeros((3, len(own.text_of)), np.int64)
        for k, used in enumerate(own.used):
            grams = ranges.short(own.grams[k][used])
            order = np.argsort(grams, kind="stable")  # equal n-grams stay in the order of their texts
            grams, used = grams[order], used[order]
            new = np.diff(grams, prepend=-1) != 0
            starts = np.flatnonzero(new | (np.diff(own.text_of[used], prepend=-1) != 0))
            repeats = np.diff(starts, append=len(used))
            distinct.append(grams[new])
            place[k, used], times[k, used] = np.cumsum(new) - 1, np.repeat(repeats, repeats)

        answers = answers.sort_by("owner")
        vocabulary, *totals = np.sum(answers.column("words").to_pylist(), axis=0).tolist()
        sent = np.sort(np.concatenate(distinct))
        sent = sent[np.diff(sent, prepend=-1) != 0]
        at = own.used[2]
        owner = own.text_of[at]
        means = []
        for name, total, held in zip(("n", "n_target"), totals, (np.ones(len(own.ids), bool), own.good)):
            table = np.concatenate([_unpacked(x, n) for x, n in zip(answers.column(name).to_pylist(),
                                                                    answers.column("size").to_pylist())])
            tables = [table[np.searchsorted(sent, x)] for x in distinct]

            def seen(k: int, where: np.ndarray) -> np.ndarray:
                return tables[k][place[k, where]] - times[k, where] * held[owner]

            chance = (seen(0, at) + SMOOTHING) / (total - own.sizes[owner] * held[owner] + SMOOTHING * max(vocabulary, 1))
            for k in (1, 2):
                chance = (seen(k, at) + BACK_OFF * chance) / (seen(k - 1, at - 1) + BACK_OFF)
            means.append(np.bincount(owner, -np.log(chance), len(own.ids)) / np.maximum(own.sizes, 1))
        return pa.table({"id": pa.array(own.ids, pa.int64()), "n_tokens": own.sizes, "target_loss": means[1],
                         "background_loss": means[0]})

    return score


def domain_scores(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, the two models' mean losses in nats, and score (background minus target)."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.lit(False).alias("trusted"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = _Ranges(int(size // BLOCK_BYTES) + 1, min(size.bit_length() + SPARE_BITS, 60))
    marks = trusted_ids.select(F.col(trusted_ids.columns[0]).cast("long").alias("id"), F.lit(None).cast("string").alias("text"),
                               F.lit(True).alias("trusted")).distinct()
    place = F.xxhash64(F.coalesce("id", F.xxhash64("text")))
    dealt = rows.unionByName(marks).withColumn("block", F.pmod(place, F.lit(ranges.parts)).cast("int"))

    # The texts are dealt once: both uses of a block's documents read the same shuffled data.
    lists = dealt.groupBy("block").applyInArrow(
        _counter(ranges), "block int, owner int, code binary, size long, n binary, n_target binary")
    answers = lists.groupBy("owner").applyInArrow(
        _total, "block int, owner int, size long, n binary, n_target binary, words array<long>")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scorer(ranges), "id long, n_tokens long, target_loss double, background_loss double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "target_loss", "background_loss",
                         (F.col("background_loss") - F.col("target_loss")).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score against the documents labelled as good and not toxic."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    return domain_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), trusted)
