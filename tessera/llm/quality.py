"""Quality rules: base counts, then a hashed n-gram log-likelihood ratio against trusted documents.

Words and pairs of adjacent words are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted, one over the trusted documents and
one over the whole corpus.  A document's score is the log-likelihood ratio of
its n-grams under the two, divided by their number, and every document whose
score reaches the threshold is kept; nothing is drawn at random.

Everything runs as built-in expressions.  Counting adds up inside each task
before one small shuffle of bucket counts.  Whole texts are shuffled only to find the
trusted ones, after a filter of fixed size has dropped most others.  The ratio of each
bucket, a table whose size is the ``buckets`` parameter, then becomes a constant of the
scoring expression, so scoring needs no shuffle at all.

Edge cases: a null text, or one without words, has zero counts and a score of 0,
and fails the base rules.  With no trusted documents every score is 0.  Columns
named like the new ones are replaced; repeated rows are judged each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import lookup_array
from tessera.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
BUCKETS = 8192
THRESHOLD = -0.08
# Bits of the filter for trusted documents, sent as 262,144 rows at most.  With as many such documents as bits, it
# still drops a third of the others.
FILTER_BITS = 1 << 24
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]


def _words(text: Column) -> Column:
    """Words between ASCII white space; one empty word if there is none."""
    text = F.coalesce(text, F.lit(""))
    ends = F.substring(text, 1, 1).isin(*WHITE_SPACE) | F.substring(text, -1, 1).isin(*WHITE_SPACE)
    return F.split(F.when(ends, F.btrim(text, F.lit(WHITE_SPACE))).otherwise(text), r"[\x20\x09-\x0D]+")


def likely_listed(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without most of those whose id is not in ``ids``, so that a join with ``ids`` need not shuffle their texts.

    Each listed id sets one of ``FILTER_BITS`` bits.  Only these are sent to all tasks, however many ids there are.
    """
    if docs.schema[id_col].dataType != ids.schema[id_col].dataType:  # equal ids would have different hashes
        return docs
    bit = F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    marks = ids.select(word.alias("__word"), place.alias("__place")).groupBy("__word").agg(
        F.expr("bit_or(shiftleft(1L, __place))").alias("__bits"))
    return docs.join(F.broadcast(marks), (F.col("__word") == word) & (F.getbit("__bits", place) == 1), "left_semi")


def ngram_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 buckets: int = BUCKETS) -> list[float]:
    """Per bucket the log of its share in the trusted documents over its share in all documents.

    The trusted counts are smoothed by ``buckets`` more n-grams that follow the whole corpus.
    """
    def counts(rows: DataFrame, name: str) -> DataFrame:
        words = rows.select(_words(F.col(f"`{text_col}`")).alias("words"))
        places = words.select("words", F.posexplode("words").alias("at", "word"))
        pair = F.get("words", F.col("at") + 1)
        hashed = places.where("word != ''").select(F.explode(F.array(
            F.pmod(F.xxhash64("word"), F.lit(buckets)),
            F.when(pair.isNotNull(), F.pmod(F.xxhash64("word", pair), F.lit(buckets))))).alias("bucket"))
        return hashed.where("bucket IS NOT NULL").groupBy("bucket").agg(F.count(F.lit(1)).alias(name))

    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias(id_col)).distinct()
    trusted_docs = likely_listed(docs, ids, id_col).join(ids.hint("shuffle_hash"), id_col, "left_semi")
    trusted = dict(counts(trusted_docs, "n").collect())
    if not trusted:
        return [0.0] * buckets
    corpus = dict(counts(docs, "n").collect())
    total, trusted_total = sum(corpus.values()) + buckets, sum(trusted.values())
    shares = [(corpus.get(k, 0) + 1) / total for k in range(buckets)]
    return [round(math.log((trusted.get(k, 0) / share + buckets) / (trusted_total + buckets)), 4)
            for k, share in enumerate(shares)]


def quality_measures(docs: DataFrame, ratios: list[float], text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``.

    ``n_repeat_words`` counts the words covered by runs of three words that occur
    twice or more in the text.  Runs are found by hash and position packed into
    one sorted number, so a long text costs no more per word than a short one, and
    only in texts where some hash occurs twice;
    in texts of over 65,536 words, where fewer bits are left for the hash, runs with
    equal hashes are then compared word by word.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES], _words(text).alias("__words"),
                       (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
                       lines.alias("__lines"))
    n = F.when(F.get("__words", F.lit(0)) == "", 0).otherwise(F.size("__words"))
    rows = rows.withColumn("__n", n).withColumn(
        "__mask", F.expr("shiftleft(1L, length(bin(size(__words)))) - 1"))
    hashes = F.expr("""transform(sequence(0, greatest(__n - 3, 0)), k ->
        xxhash64(get(__words, k), get(__words, k + 1), get(__words, k + 2)))""")
    rows = rows.withColumn("__hashes", F.when(F.col("__n") > 3, hashes))
    rows = rows.withColumn("__runs", F.expr("""CASE WHEN size(array_distinct(__hashes)) < size(__hashes)
        THEN sort_array(transform(__hashes, (hash, k) -> (hash & ~__mask) | k)) END"""))

    def same(other: str) -> str:
        words = " AND ".join(f"get(__words, int(run & __mask) + {n}) = get(__words, int({other} & __mask) + {n})" for n in range(3))
        return f"((run ^ {other}) & ~__mask = 0 AND (__mask < 65536 OR {words}))"

    rows = rows.withColumn("__repeats", F.expr(f"""sort_array(transform(filter(__runs, (run, k) ->
        {same("get(__runs, k + 1)")} OR {same("get(__runs, k - 1)")}), run -> run & __mask))"""))
    covered = F.expr("""aggregate(transform(__repeats, (at, k) -> least(3L, coalesce(at - get(__repeats, k - 1), 3L))),
        0L, (total, more) -> total + more)""")
    ratio = lookup_array(ratios)
    buckets = len(ratios)

    def ratio_at(*words: Column) -> Column:
        return F.get(ratio, F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int"))

    total = F.aggregate(F.sequence(F.lit(1), F.col("__n") - 1), ratio_at(F.get("__words", F.lit(0))), lambda sum_, k: (
        sum_ + ratio_at(F.get("__words", k)) + ratio_at(F.get("__words", k - 1), F.get("__words", k))))
    score = (F.when(F.col("__n") > 1, total / (2 * F.col("__n") - 1))
             .when(F.col("__n") == 1, ratio_at(F.get("__words", F.lit(0)))).otherwise(F.lit(0.0)))
    rows = (rows.withColumn("n_words", F.col("__n").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("score", score)
            .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES], *MEASURES)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = ngram_ratios(docs, trusted_documents(spark, data_dir))
    return quality_measures(docs, ratios).select("doc_id", *MEASURES)
