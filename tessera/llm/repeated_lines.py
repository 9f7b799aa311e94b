"""Removes passages that repeat across documents, found by windows of three sentences.

Each line is cut into sentences.  Every run of three consecutive sentences that hold
a word is hashed, so is every run of one or two that has more than ``LONG_WORDS``
words, and so is the whole of a text that has fewer than three.  Of a run that occurs
more than once anywhere, the first occurrence (smallest document, then smallest
position) stays; the sentences that later occurrences cover are merged and removed.
In the document of the first occurrence, its own sentences stay.

A run's occurrences are counted with partial sums.  The runs, and then the repeated
ones, are written to the shared folder and joined back, which lets adaptive execution
split a run that many documents hold.  Only these positions travel; each text is joined with
its own list of covered sentences.

Edge cases: null texts stay as they are; so do sentences without a word, unless the
whole text goes and it becomes empty.  White space around a sentence does not count
when sentences are compared.  A line that loses all of its sentences goes with its
line break.  Rows equal in id and text count as one document and are treated alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_table

# One or two sentences with more words than this are a passage of their own.
LONG_WORDS = 50
# The space after a sentence's end, or the place after a full-width mark, which no space follows.
FULL_WIDTH = "。！？"
SPACED_BREAK = r" (?<=[.!?…][\"'”’»)]? {1,4})(?=\S)"
SENTENCE_BREAK = rf"{SPACED_BREAK}|(?<=[{FULL_WIDTH}])(?=\S)"
WHITE_SPACE = " \t\n\x0b\f\r"
HAS_WORD = r"[^\x20\x09-\x0D]"


def _sentences(text: Column) -> Column:
    """The sentences of a text in order, each with the number of its line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(
        F.split(line, SENTENCE_BREAK), lambda sentence: F.struct(n.alias("line"), sentence.alias("sentence")))))


def _joined(kept: Column) -> Column:
    """The text of an array of sentences, with the spaces and line breaks that stood between them."""
    def with_gap(x: Column, k: Column) -> Column:
        before = F.get(kept, k - 1)
        gap = (F.when(k == 0, "").when(before["line"] != x["line"], "\n")
               .when(F.right(before["sentence"], F.lit(1)).isin(*FULL_WIDTH), "").otherwise(" "))
        return F.concat(gap, x["sentence"])

    return F.array_join(F.transform(kept, with_gap), "")


def _passages(text: DataFrame) -> DataFrame:
    """Each run that is looked for, as one hash, with the positions a, b and c of its sentences (b, c: null if shorter).

    Takes ``__id``, ``__key`` and ``text``.
    """
    # Most texts have no full-width mark, and looking for one behind every character takes long.
    full_width = reduce(Column.__or__, [F.col("text").contains(mark) for mark in FULL_WIDTH])
    sentences = F.when(full_width, F.split("text", rf"\n|{SENTENCE_BREAK}")).otherwise(
        F.split("text", rf"\n|{SPACED_BREAK}"))
    trimmed = F.transform(sentences, lambda x, k: F.struct(
        k.alias("at"), F.btrim(x, F.lit(WHITE_SPACE)).alias("sentence")))
    units = F.transform(F.filter(trimmed, lambda x: x["sentence"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["sentence"]).alias("hash"),
        F.size(F.split(x["sentence"], r"\s+")).alias("words")))
    n = F.size("units")

    def runs(one: Column, k: Column) -> Column:
        two, three = F.get("units", k + 1), F.get("units", k + 2)
        none = F.lit(None).cast("int")

        def run(wanted: Column, *sentences: Column) -> Column:
            places = [x["at"] for x in sentences] + [none] * (3 - len(sentences))
            return F.when(wanted, F.struct(F.xxhash64(*[x["hash"] for x in sentences]).alias("passage"),
                                           *[place.alias(name) for place, name in zip(places, "abc")]))

        return F.array(run((one["words"] > LONG_WORDS) | (n == 1), one),
                       run((one["words"] + two["words"] > LONG_WORDS) | (n == 2) & (k == 0), one, two),
                       run(three.isNotNull(), one, two, three))

    found = F.filter(F.flatten(F.transform("units", runs)), lambda run: run.isNotNull())
    return text.select("__id", "__key", units.alias("units")).select("__id", "__key", F.inline(found))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           removed_col: str = "n_removed_lines") -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from the text.

    ``removed_col`` is the number of lines that lost some or all of their sentences.
    """
    spark = docs.sparkSession
    text = F.col(f"`{text_col}`")
    keyed = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != removed_col],
                        F.col(f"`{id_col}`").alias("__id"), F.xxhash64(text).alias("__key"))
    folder = run_folder(spark, "repeated-lines")
    _passages(keyed.select("__id", "__key", text.alias("text"))).write.parquet(f"{folder}/passages")
    found = spark.read.parquet(f"{folder}/passages")
    (found.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("passage")
     .write.parquet(f"{folder}/counted"))
    found.join(spark.read.parquet(f"{folder}/counted"), "passage").write.parquet(f"{folder}/repeated")
    found = spark.read.parquet(f"{folder}/repeated")

    place = F.struct("__id", "__key", "a", "b", "c")
    found.groupBy("passage").agg(F.min(place).alias("first")).write.parquet(f"{folder}/first")
    later = found.join(spark.read.parquet(f"{folder}/first"), "passage").where(place > F.col("first"))
    same = F.col("__id").eqNullSafe(F.col("first.__id")) & (F.col("__key") == F.col("first.__key"))
    covers = F.array("a", "b", "c")
    cut = later.select("__id", "__key", F.explode(F.when(
        same, F.array_except(covers, F.array("first.a", "first.b", "first.c"))).otherwise(covers)).alias("at"))
    covered = (cut.groupBy("__id", "__key").agg(F.collect_set("at").alias("__covered"))
               .withColumnsRenamed({"__id": "__cut_id", "__key": "__cut_key"}))

    joined = keyed.join(covered, F.col("__id").eqNullSafe(F.col("__cut_id")) & (F.col("__key") == F.col("__cut_key")),
                        "left")
    split = joined.withColumn("__all", F.when(F.col("__covered").isNotNull(), _sentences(text)))
    left = F.array_except(F.sequence(F.lit(0), F.size("__all") - 1), "__covered")
    parted = split.withColumns({
        "__kept": F.when(F.col("__covered").isNotNull(), F.transform(left, lambda k: F.get("__all", k))),
        "__lines": F.size(F.array_distinct(F.transform("__covered", lambda k: F.get("__all", k)["line"])))})
    shorter = parted.withColumn("__shorter", _joined(F.col("__kept")))
    result = F.when(F.col("__covered").isNull(), text).when(F.col("__shorter").rlike(HAS_WORD), F.col("__shorter"))
    return shorter.select(
        *[result.otherwise(F.lit("")).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns if c != removed_col],
        F.when(F.col("__covered").isNull(), 0).otherwise(F.col("__lines")).alias(removed_col))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "text", "n_removed_lines")
