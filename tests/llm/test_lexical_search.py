"""Keyword search against scoring every document, on made-up texts over several blocks and shards."""

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical_search

TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def _expected(docs, queries, k):
    texts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    texts = [(doc_id, c) for doc_id, c in texts if c]
    n_docs, n_terms = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = set()
    for item, text in set(queries):
        scored = []
        for doc_id, c in texts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [3, 20])
def test_best_documents_match_scoring_all(spark, tmp_path, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 60)
    monkeypatch.setattr(lexical_search, "FIRST_SHARDS", 3)
    monkeypatch.setattr(lexical_search, "MOST_QUERIES", 9)
    rng = random.Random(4)
    words = ["the", "of", "And", *[f"w{k}" for k in range(300)], "É", "漢字", "x_y", "a\x7fb", "tab\tq"]
    weights = [200, 150, 100, *[100 / (k + 1) for k in range(300)], 5, 5, 5, 5, 5]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for k in range(400)]
    docs += [(None, docs[3][1]), (3, docs[3][1]), (900, docs[3][1]), (901, None), (902, " .,"), (903, "w1 " * 30_000)]
    queries = [(q, " ".join(rng.choices(words, weights, k=rng.randrange(1, 40)))) for q in range(25)]
    queries += [(100, None), (101, ""), (102, "nowhere"), (103, docs[3][1]), queries[2]]
    index = lexical_search.build_index(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(9), str(tmp_path / "index"))
    got = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), str(tmp_path / "run"), k)
    assert {tuple(r) for r in got.collect()} == _expected(docs, queries, k)


def test_pairs_lower_the_bounds():
    most = {b"a": 10, b"b": 8, b"c": 3}
    asked = [(b"a", 2), (b"b", 1), (b"c", 1)]
    assert lexical_search.remaining_bounds(asked, most, {}) == [31, 11, 3, 0]
    # A document with both a and b gets 11 from them, and 10 more from the second a.
    assert lexical_search.remaining_bounds(asked, most, {(b"b", b"a"): 11}) == [24, 11, 3, 0]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    index = lexical_search.build_index(docs, str(tmp_path / "index"))
    assert lexical_search.search(index, queries, str(tmp_path / "run")).count() == 0
    index = lexical_search.build_index(spark.createDataFrame([(1, "a b")], docs.schema), str(tmp_path / "index2"))
    assert lexical_search.search(index, queries.limit(0), str(tmp_path / "run2")).count() == 0
