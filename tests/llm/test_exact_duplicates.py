"""Exact duplicates against grouping in plain Python, on made-up rows with repeated rows and null ids."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import exact_duplicates


@pytest.mark.parametrize("top", [1, 50, 10**6, 1 << 60])
def test_golomb_code_round_trip(top):
    rng = np.random.default_rng(1)
    for n in (1, 2, 300):
        values = np.unique(rng.integers(0, top, n))
        assert exact_duplicates.golomb_values(exact_duplicates.golomb_code(values)).tolist() == values.tolist()
    dense = np.arange(1000)
    assert len(exact_duplicates.golomb_code(dense)) < 300


def test_groups_match_plain_grouping(spark):
    rng = random.Random(3)
    # Made up: one text fills a third of the rows, others repeat with other white space, some ids are null.
    texts = ["hot text", "hot\ttext ", *[f"text {k % 150}" + " " * rng.randrange(3) for k in range(400)],
             None, "", " \n\r\x0b\f\t", " ", "é" * 70_000, "é" * 70_000 + " "]
    texts += ["hot text"] * 200
    rows = [(k if k % 50 else None, text, "x") for k, text in enumerate(texts)]
    rows += [rows[1], rows[1], rows[60]]
    got = exact_duplicates.exact_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(5)).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        text = text or ""
        plain = text.translate({ord(c): None for c in " \t\n\x0b\f\r"})
        groups[hashlib.sha256(plain.encode()).hexdigest()].append((-len(text), doc_id is None, doc_id or 0, doc_id))
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for row in got:
        group = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(group)[3], len(group))
        kept[row.text_sha256] += row.kept
        assert not row.kept or row.doc_id == row.keep_id
    assert set(kept) == set(groups) and set(kept.values()) == {1}


def test_no_rows(spark):
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
