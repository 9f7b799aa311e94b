"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, with the space
around a word) of a language's texts by rank.  A document's own profile is
compared with each: every n-gram adds the number of places by which its ranks
differ, or the profile's full length if the language's profile lacks it.  The
language with the smallest sum is predicted.

Profiles are learned from a bounded sample of the labelled rows, about
``sample`` documents for each language, chosen by a hash of their id.  Every
document is predicted from its whole text.

Edge cases: a null text, or one without a letter, is ``und`` with score 0.  Ties go
to the language that comes first by name.  If there is nothing to learn from, all
documents are ``und``.  Repeated rows are judged each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm.batches import source_last, text_slices
from tessera.sources.tables import read_table

SAMPLE = 1500
PROFILE = 400
LONGEST = 3
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


def word_ngrams(word: str) -> list[str]:
    """N-grams of a word with a space on both sides; the lone space is left out."""
    padded = f" {word} "
    grams = list(word)
    for n in range(2, LONGEST + 1):
        grams += [padded[k:k + n] for k in range(len(padded) - n + 1)]
    return grams


def learn_profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                   sample: int = SAMPLE) -> dict[str, list[str]]:
    """The ``PROFILE`` most frequent n-grams of each language, most frequent first."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n")
    chosen = rows.join(sizes, "lang").where(share < F.lit(sample * 1_000_000)).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, n in counts.items():
                for gram in word_ngrams(word):
                    grams[gram] += n
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()),
                                              pa.array(list(grams), pa.string()),
                                              pa.array(list(grams.values()), pa.int64())], names=["lang", "gram", "n"])

    totals = (chosen.mapInArrow(run, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[str]] = {}
    top = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE)
    for row in sorted(top.collect(), key=lambda r: (r.lang, r["rank"])):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class NgramNumbers(dict):
    """Number of each n-gram in the order of first use, with its rank in each profile and a hash to break ties."""

    def __init__(self, profiles: list[list[str]], room: int):
        super().__init__()
        self.ties = np.zeros(room, np.uint64)
        self.ranks = np.full((len(profiles), room), -1, np.int16)
        for k, profile in enumerate(profiles):
            for rank, gram in enumerate(profile):
                self.ranks[k, self[gram]] = rank

    def __missing__(self, gram: str) -> int:
        number = self[gram] = len(self)
        if number >= len(self.ties):
            self.ties = np.concatenate((self.ties, np.zeros_like(self.ties)))
            self.ranks = np.concatenate((self.ranks, np.full_like(self.ranks, -1)), axis=1)
        self.ties[number] = xxhash.xxh3_64_intdigest(gram)
        return number


class ProfileMatcher:
    """Predicts languages; remembers the n-grams of words, up to a fixed number of n-grams and words."""

    def __init__(self, profiles: dict[str, list[str]], most_grams: int = 200_000, most_words: int = 300_000):
        self.most_grams, self.most_words = most_grams, most_words
        self.languages = sorted(profiles)
        self.profiles = [profiles[language] for language in self.languages]
        self._start()

    def _start(self) -> None:
        self.words: dict[str, np.ndarray] = {}
        self.numbers = NgramNumbers(self.profiles, 1 << 16)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and score: how far the best distance lies below the largest possible one."""
        counts = Counter(LETTERS.findall(text.lower()))
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        if len(self.numbers) > self.most_grams or len(self.words) > self.most_words:
            self._start()
        grams = []
        for word in counts:
            known = self.words.get(word)
            if known is None:
                known = self.words[word] = np.array(list(map(self.numbers.__getitem__, word_ngrams(word))), np.int32)
            grams.append(known)
        weights = np.repeat(np.fromiter(counts.values(), np.int64, len(counts)), [len(x) for x in grams])
        totals = np.bincount(np.concatenate(grams), weights)
        present = np.flatnonzero(totals)
        if len(present) > PROFILE:
            least = np.partition(totals[present], -PROFILE)[-PROFILE]
            present = present[totals[present] >= least]
        own = present[np.lexsort((self.numbers.ties[present], -totals[present]))][:PROFILE]
        theirs = self.numbers.ranks[:, own]
        away = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own), dtype=np.int16))).sum(axis=1)
        best = int(away.argmin())
        return self.languages[best], 1.0 - float(away[best]) / (PROFILE * len(own))


def with_language(docs: DataFrame, profiles: dict[str, list[str]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced."""
    new = ("lang_pred", "score")
    kept = [c for c in docs.columns if c not in new]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__source"))
    schema = StructType([f for f in docs.schema if f.name not in new]
                        + [StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ProfileMatcher(profiles)
        for batch in text_slices(batches, "__source"):
            found = [matcher.predict(text or "") for text in batch.column("__source").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=[*kept, *new])

    return source_last(rows).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents that nothing is learned from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; three quarters of the documents teach the profiles."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return with_language(docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text"),
                         profiles).select("doc_id", "held_out", "lang_pred", "score")
