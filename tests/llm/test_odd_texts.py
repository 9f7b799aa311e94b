"""Corpus operators on odd texts and addresses, near-duplicate comparison in small blocks, pruned shards and the whole
pipeline.  All rows are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import language, near_duplicates, quality, shards, simhash, urls

TEXT = "doc_id long, text string"


def test_words_end_at_ascii_white_space_only(spark):
    texts = ["a b \x85", "a  ", "a  b", "a" + " " * 1_000_000 + "b", "x " * 60]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    got = quality.quality_measures(rows, [0.0] * 8).orderBy("doc_id").collect()
    assert [r.n_words for r in got] == [3, 2, 2, 2, 60]
    assert got[4].n_repeat_words == 60


def test_numbers_are_no_letters(spark):
    profiles = {"en": [" ", "e", "t"]}
    rows = spark.createDataFrame(list(enumerate(["½ ²", "Ⅷ ①", "_ 12", "x²"])), TEXT)
    assert [r.lang_pred for r in language.with_language(rows, profiles).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]


def test_trees_learn_from_labelled_addresses(spark):
    rng = random.Random(1)
    rows = [(k, f"http://a.com/de/{'x' * 60}?a=1&b=2&c=3" if k % 2 else f"http://a.com/fr/{rng.randrange(9)}", 1, 2) for k in range(400)]
    rows += [(1000, "http://b.net/q/" + "x" * 58 + "?a=1&b=2&c=3", 1, 2), (1001, "http://b.net/q/7", 1, 2), (1002, None, 1, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, features int, f_length int")
    for sample in (20_000, 2):
        got = {r.page_id: r for r in urls.filter_urls(pages, urls.RULES, sample=sample).collect()}
        assert len(got) == len(rows) and got[1].verdict == "block" and got[2].verdict == "allow"
        assert got[5].features == 1 and got[5].f_length == 2
        if sample > 2:
            assert (got[1000].verdict, got[1001].verdict) == ("block", "allow")


def test_unlinked_candidates_are_compared_block_by_block(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    base = rng.choices(words, k=100)
    rows = []
    for k in range(60):  # copies that drift away from the first, so that many are near each other but not near it
        base = [rng.choice(words) if rng.random() < 0.012 else w for w in base]
        rows.append((k, " ".join(base)))
    docs = spark.createDataFrame(rows, TEXT)
    want = {tuple(r) for r in near_duplicates.near_duplicates(docs, shingle=2, block=1000).collect()}
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, shingle=2, block=5).collect()} == want
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    component = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {(k, c) for k, c in enumerate(component)} == {(r[0], r[2]) for r in want}


def test_fingerprints_are_counted_within_the_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = [v ^ sum(1 << b for b in rng.sample(range(128), n)) for v in base for n in (0, 0, 2, 4, 5, 9)]
    signed = lambda v: [x - (1 << 64) if x >> 63 else x for x in (v >> 64, v & (1 << 64) - 1)]
    stored = spark.createDataFrame([(signed(v),) for v in values], "fingerprint array<long>")
    got = {tuple(r["query"]): r.n_near for r in simhash.number_within(stored.limit(30), stored, 4).collect()}
    assert got == {tuple(signed(v)): sum((v ^ o).bit_count() <= 4 for o in values) for v in values[:30]}


def test_only_matching_shards_are_read(spark, tmp_path):
    rows = spark.createDataFrame([(k, k % 50, k // 50) for k in range(2500)], "id long, x int, y int").repartition(3)
    placed = shards.hilbert_shards(rows, ["x", "y"], [], 16, ["id"])
    wanted = placed.where("x <= 9 AND y <= 9").agg(F.max(F.col("cells")[0]), F.max(F.col("cells")[1])).first()
    ranges = shards.shard_ranges(placed).collect()
    away = {r.shard for r in ranges if r.lowest > wanted[r.dimension]}
    chosen = sorted({r.shard for r in ranges} - away)
    assert len({r.shard for r in ranges}) == 16 and len(chosen) <= 4
    shards.write_shards(placed, str(tmp_path / "shards"))
    found = spark.read.parquet(str(tmp_path / "shards")).where(F.col("shard").isin(chosen) & (F.col("x") <= 9) & (F.col("y") <= 9))
    assert found.count() == 100


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_one_of_each_clean_document(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(300)]
                  for lang, letters in (("en", "etaoinshrdlu"), ("xx", "zqjxkvbpygfw"))}
    text = lambda lang: ". ".join(" ".join(rng.choices(vocabulary[lang], k=12)) for _ in range(10))
    rows = [(k, text(lang), lang, "web", 0) for k, lang in enumerate(["en", "xx"] * 40)]
    rows += [(100, rows[0][1], "en", "web", 0), (101, None, None, None, None), (102, "", "en", "web", 0), (103, "buy " * 400, "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == set(range(80)) | {100}  # 100 repeats 0: its passages go, and an empty text is left
