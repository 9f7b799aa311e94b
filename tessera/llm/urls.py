"""Address filter: allow and block rules, and gradient-boosted trees for the addresses no rule fits.

The trees see only the address: its length, depth, share of digits, entropy of
its characters, number of parameters, and statistics of its host's suffix (how many
addresses have it, and which share of the labelled ones is blocked).  They learn
from labelled addresses, about ``sample`` of them chosen by hash; the suffix
statistics count every address.  Suffixes are hashed into a fixed number of
buckets, so their statistics are a table of bounded size inside the expression.

Edge cases: a null address, or one without ``://``, has an empty host and path, and no
rule fits it.  Without both allowed and blocked examples, what no rule fits is
allowed.  Repeated rows are judged each; columns named like the new ones are replaced.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import lookup_array
from tessera.sources.tables import read_table

SAMPLE = 20_000
SUFFIX_BUCKETS = 1024
FEATURES = ["f_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_suffix_pages", "f_suffix_blocked"]
# Rules as (verdict, host and path prefix).
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/")]


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, and the longest fitting ``rule`` with its ``rule_verdict`` (else null)."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    parts = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "rule_verdict")],
                         F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1).alias("__host"),
                         F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2).alias("path"))
    parts = (parts.withColumn("host", F.translate("__host", string.ascii_uppercase, string.ascii_lowercase))
             .drop("__host"))

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)

    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    chosen = F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                          for verdict, rule in longest_first])
    return (parts.withColumn("__rule", chosen).withColumn("rule", F.col("__rule.rule"))
            .withColumn("rule_verdict", F.col("__rule.verdict")).drop("__rule"))


def _suffix_bucket() -> Column:
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)).cast("int")


def suffix_statistics(pages: DataFrame) -> tuple[list[float], list[float]]:
    """Per suffix bucket the log of its number of pages, and the blocked share of its labelled pages."""
    counts = {r.bucket: r for r in pages.groupBy(_suffix_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rule_verdict").alias("labelled"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked")).collect()}
    found = [counts.get(k) for k in range(SUFFIX_BUCKETS)]
    return ([round(math.log1p(r.n), 4) if r else 0.0 for r in found],
            [round((r.blocked + 1) / (r.labelled + 2), 4) if r else 0.5 for r in found])


def with_features(pages: DataFrame, statistics: tuple[list[float], list[float]], url_col: str = "url") -> DataFrame:
    """``pages`` with the lexical features of each address."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: (
        F.length(url) - F.length(F.replace(url, c, F.lit("")))).cast("double"))
    entropy = F.log2(size) - F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0), lambda a, n: a + n * F.log2(n)) / size
    query = F.when(url.contains("?"), F.substring_index(F.substring_index(url, "#", 1), "?", -1)).otherwise(F.lit(""))
    values = [F.length(url), F.regexp_count("path", F.lit("/[^/]")), F.regexp_count(url, F.lit("[0-9]")) / size, entropy,
              F.regexp_count(query, F.lit("[^&]+")), *[F.get(lookup_array(s), _suffix_bucket()) for s in statistics]]
    return pages.select("*", *[v.cast("double").alias(name) for name, v in zip(FEATURES, values)])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url",
                sample: int = SAMPLE) -> DataFrame:
    """``pages`` with host, path, rule and ``verdict`` (allow or block): the rule's, else the trees'.

    The addresses that a rule fits are the labelled ones the trees learn from.
    """
    packed = pages.select(F.struct("*").alias("page"), F.col(f"`{url_col}`").alias("url"))
    ruled = with_rule(packed, rules)
    rows = with_features(ruled, suffix_statistics(ruled))
    labelled = rows.where("rule_verdict IS NOT NULL").withColumn(
        "label", (F.col("rule_verdict") == "block").cast("double"))
    # Addresses with equal features count once, with their number as weight.
    different = labelled.groupBy("label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    sizes = dict(different.groupBy("label").count().collect())
    judged = F.lit("allow")
    if len(sizes) == 2:
        parts = [different.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES)).limit(
            max(1, sample * n // sum(sizes.values()))) for label, n in sizes.items()]
        chosen = parts[0].unionByName(parts[1])
        trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, seed=1,
                              predictionCol="__blocked")
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(chosen)
        rows = model.transform(rows)
        judged = F.when(F.col("__blocked") == 1.0, "block").otherwise("allow")
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.select(*kept, "host", "path", "rule", F.coalesce("rule_verdict", judged).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page address."""
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES).select(
        "page_id", "host", "path", "rule", "verdict")
