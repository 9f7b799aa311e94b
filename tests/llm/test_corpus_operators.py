"""Corpus operators against brute-force versions on small tables made up for the tests.

The tables hold null, empty and repeated texts, repeated ids and extra columns
whose names clash with those that the operators add.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, domain_scores, language, near_duplicates, packing, quality, repeated_lines, shards, simhash, urls

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
WHITE_SPACE = "[^\x20\x09-\x0D]+"


def _texts(seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeimnorst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randrange(20, 120))) for _ in range(25)]
    near = []
    for text in base[:12]:
        for share in (0.02, 0.06, 0.1):
            near.append(" ".join(rng.choice(words) if rng.random() < share else w for w in text.split()))
    return [*base, *near, *base[:3], None, "", " \n\t", "one", "one", "ONE two", "x " * 500, "a\x1cb c 漢字"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "old", 7) for k, text in enumerate(_texts())] + [(3, _texts()[3], "old", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, `a.b` int").repartition(3)


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return set(zip(*(words[k:] for k in range(size))))


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates(docs, shingle):
    sets = {r.doc_id: _shingles(r.text, shingle) for r in docs.collect()}
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    got = near_duplicates.near_duplicates(docs, shingle=shingle).collect()
    assert len(got) == docs.count()
    assert {tuple(r) for r in got} == {(k, len(sets[k]), find(k), find(k) == k) for k in sets}


def test_sketch_coordinates_are_filled_and_estimate_similarity():
    rng = np.random.default_rng(1)
    one, both = rng.integers(1, 1 << 63, (2, 400)).astype(np.uint64)
    a, b = (np.concatenate((both, x)) for x in (one[:100], one[100:200]))
    x, y = (near_duplicates.bin_sketch(s, 512) for s in (a, b))
    assert abs((x == y).mean() - 400 / 600) < 0.08
    assert (near_duplicates.bin_sketch(one[:1], 64) != np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_quality_measures(docs):
    rows = {r.doc_id: r for r in quality.quality_measures(docs, [0.0] * 16).collect()}
    for k, text in enumerate(_texts()):
        words = re.findall(WHITE_SPACE, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(WHITE_SPACE, x)]
        runs = list(zip(words, words[1:], words[2:]))
        counts = Counter(runs)
        repeats = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeats) > 50 * len(words)
        got = rows[k]
        assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words, got.base_failed, got.kept) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeats), failed, not failed)
    assert rows[0]["a.b"] == 7


def test_ratios_tell_trusted_text_from_junk(spark):
    good, junk = "the old house by the river " * 12, "buy!! cheap!! pills!! now!! " * 15
    table = spark.createDataFrame([(k, good if k % 2 else junk) for k in range(20)], "doc_id long, text string")
    ratios = quality.ngram_ratios(table, spark.createDataFrame([(k,) for k in (1, 3, 5)], "doc_id long"))
    scores = {r.doc_id % 2: r.score for r in quality.quality_measures(table, ratios).collect()}
    assert scores[1] > 0 > scores[0]
    assert quality.ngram_ratios(table, spark.createDataFrame([], "doc_id long"), buckets=8) == [0.0] * 8


@pytest.mark.parametrize("bits", [64, quality.FILTER_BITS])
def test_texts_of_other_documents_are_left_out_before_the_join(spark, monkeypatch, bits):
    monkeypatch.setattr(quality, "FILTER_BITS", bits)
    rows = [(k, f"w{k % 7} w{k % 5}") for k in [*range(3000), 3, 3]] + [(None, "w1"), (6, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    listed = [*range(0, 300, 3), 3, None, 9999]
    ids = spark.createDataFrame([(k,) for k in listed], "doc_id long")
    left = [r.doc_id for r in quality.likely_listed(docs, ids, "doc_id").collect()]
    want = [k for k, _ in rows if k is not None and k in listed]
    assert not Counter(want) - Counter(left)
    assert len(left) < len(want) + 5 or bits == 64
    only = docs.where(F.col("doc_id").isin(want))
    others = spark.createDataFrame([(k,) for k in listed], "doc_id int")
    ratios = quality.ngram_ratios(docs, ids, buckets=32)
    assert ratios == quality.ngram_ratios(docs, others, buckets=32) == quality.ngram_ratios(docs, only.select("doc_id"), buckets=32)
    assert any(ratios)


def test_repeated_passages_go_where_they_occur_later(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb\nc"), (4, "s\ns\ns\ns\ns"), (5, "a\nb"), (6, None), (None, "q"),
            (2, "x\na\nb\nc\ny")]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "a\nb\nc\nd", 0), (2, "x\ny", 3), (2, "x\ny", 3), (3, "", 3), (4, "s\ns\ns", 2), (5, "a\nb", 0), (6, None, 0),
         (None, "q", 0)], key=str)


def test_repeated_sentences_go_from_lines_and_short_texts(spark):
    long = " ".join(f"w{k}" for k in range(60)) + "."
    two = " ".join(f"a{k}" for k in range(30)) + ". " + " ".join(f"b{k}" for k in range(30)) + "!"
    rows = [(1, f"Start. {long} End.\n{two}"), (2, long), (3, f"Other.  {long} More. Words.\n\nLast."), (4, f"X y. {two}\nZ."),
            (5, "One two. Three."), (6, "One two.\nThree."), (7, "One two. Four."), (8, "甲。乙。丙。丁"), (9, "戊。甲。乙。丙。己")]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [
        (1, rows[0][1], 0), (2, "", 1), (3, "Other.  More. Words.\n\nLast.", 1), (4, "X y.\nZ.", 1), (5, "One two. Three.", 0),
        (6, "", 2), (7, "One two. Four.", 0), (8, "甲。乙。丙。丁", 0), (9, "戊。己", 1)]


def test_fingerprints_and_search(docs):
    rows = simhash.with_fingerprints(docs)
    found = {r.doc_id: tuple(r.fingerprint) for r in rows.collect()}
    texts = _texts()
    assert found[0] == found[texts.index(texts[0], 1)]
    values, mask = set(found.values()), (1 << 64) - 1
    want = {(a, b) for a in values for b in values if sum(((x ^ y) & mask).bit_count() for x, y in zip(a, b)) <= 12}
    got = simhash.fingerprints_within(rows, rows, radius=12, blocks=13).collect()
    assert {(tuple(r["query"]), tuple(r.fingerprint)) for r in got} == want


def test_languages(spark):
    texts = {"en": "the cat and the dog went to the house", "de": "der hund und die katze gingen in das haus"}
    known = spark.createDataFrame([(k, lang, text) for k, (lang, text) in enumerate(texts.items())],
                                  "doc_id long, lang string, text string")
    profiles = language.learn_profiles(known)
    asked = spark.createDataFrame([(1, "the house and the cat"), (2, "das haus und der hund"), (3, None), (4, "12 !")],
                                  "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.with_language(asked, profiles).collect()}
    assert [got[k][0] for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and got[3][1] == 0.0
    assert {r.lang_pred for r in language.with_language(asked, {}).collect()} == {"und"}


def test_hilbert_curve_and_shards(docs):
    path = sorted((shards.hilbert_index((x, y, z), 2), (x, y, z)) for x in range(4) for y in range(4) for z in range(4))
    assert [k for k, _ in path] == list(range(64))
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for (_, a), (_, b) in zip(path, path[1:]))
    got = shards.hilbert_shards(docs, ["doc_id"], ["text"], 5, ["doc_id"]).collect()
    slots = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(got) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shards.hilbert_shards(docs.limit(0), ["doc_id"], ["text"], 5).count() == 0


def test_address_rules(spark):
    pages = ["http://A.example.org/en/12?q#f", "https://example.org/es/", "http://notexample.org/x", "x.org/", None,
             "http://org", "ftp://b.com/x"]
    got = [(r.host, r.path, r.rule) for r in urls.with_rule(
        spark.createDataFrame([(u,) for u in pages], "url string").coalesce(1), urls.RULES).collect()]
    assert got == [("a.example.org", "/en/12", "example.org/en/1"), ("example.org", "/es/", "example.org/es/"),
                   ("notexample.org", "/x", "org/"), ("", "", None), ("", "", None), ("org", "", None),
                   ("b.com", "/x", None)]


def test_domain_scores_prefer_the_target(spark):
    rows = [(k, "river and house " * 5 if k % 2 else "0101 1100 " * 6) for k in range(20)] + [(99, None)]
    scored = domain_scores.domain_scores(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(1,), (3,)], "doc_id long"))
    got = {r.doc_id: r for r in scored.collect()}
    assert got[5].score > got[4].score and got[99].score == 0 and len(got) == 21 and got[5].n_tokens == 15


def test_domain_scores_tell_word_order_and_sum_over_blocks(spark, monkeypatch):
    # The same words, and so nearly the same characters, in another order.
    rows = [(k, ("red fox sees old owl " if k % 2 else "owl old sees fox red ") * 4) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(1,), (3,)], "doc_id long")
    whole = {r.doc_id: r for r in domain_scores.domain_scores(docs, trusted).collect()}
    assert whole[5].score - whole[4].score > 1
    monkeypatch.setattr(domain_scores, "BLOCK_BYTES", 200)
    parts = {r.doc_id: r for r in domain_scores.domain_scores(docs, trusted).collect()}
    assert all(parts[k].score == pytest.approx(whole[k].score) for k in whole) and len(parts) == 20


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_bpe_matches_the_library_and_round_trips(docs):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    own, rng = bpe.ByteBpe(ranks), random.Random(2)
    for _ in range(200):
        data = bytes(rng.choice(b"aeinrst ") for _ in range(60))
        state = bpe.PrefixEncoding(own, data[:30])
        state.append(data[30:])
        assert state.ids() == bpe.PrefixEncoding(own, data).ids()
        state.replace(5, 9, b"tion")
        assert state.ids() == bpe.PrefixEncoding(own, data[:5] + b"tion" + data[9:]).ids()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_whole_texts_are_cut_at_white_space_as_the_pattern_does():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer, encode, rng = Tokenizer.from_file(path), packing.WholeTexts(packing.vocabulary_ranks(path)), random.Random(6)
    assert "(?!" not in encode.encoding._pat_str
    parts = [" ", " ", "\n", "\t", "\x1c", "\x85", "\u3000", "\u200b", "a", "ing", "'s", "'", "9", "é", "漢", "!"]
    for _ in range(3000):  # made-up texts
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_packing(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_pieces(packing.token_pieces(docs, path, capacity=100), capacity=100).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 100
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 100) * 1.03 + 1
    pieces = {(r.doc_id, r.piece): bytes(r.ids) for r in rows}
    for k, text in enumerate(_texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        own = [pieces[key] for key in sorted(pieces) if key[0] == k]
        assert zlib.crc32(b"".join(own)) == zlib.crc32(ids) and all(len(x) == 400 for x in own[1:])
