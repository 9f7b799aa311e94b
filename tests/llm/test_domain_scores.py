"""Domain scores against models counted in plain Python, on made-up texts over several blocks."""

import math
import random
from collections import Counter

import pytest

from tessera.llm import domain_scores

EMPTY = ""


def _expected(rows, trusted):
    grams = {}
    for place, (doc_id, text) in enumerate(rows):
        words = [w.lower() if w.isascii() else w for w in (text or "").split(" ") if w]
        padded = [EMPTY, EMPTY, *words]
        counts = Counter((w,) for w in padded[1:] if words)
        counts.update(tuple(padded[k - 1:k + 1]) for k in range(1 if words else 2, len(padded)))
        counts.update(tuple(padded[k - 2:k + 1]) for k in range(2, len(padded)))
        grams[place] = padded, counts
    models = []
    for chosen in (set(grams), {k for k in grams if rows[k][0] in trusted}):
        table = sum((grams[k][1] for k in chosen), Counter())
        models.append((chosen, table, sum(n for g, n in table.items() if len(g) == 1 and g != (EMPTY,))))
    vocabulary = len([g for g in models[0][1] if len(g) == 1 and g != (EMPTY,)])
    out = []
    for place, (padded, own) in grams.items():
        losses = []
        for chosen, table, total in models:
            seen = lambda *g: table[g] - (own[g] if place in chosen else 0)
            loss, n_own = 0.0, (len(padded) - 2) * (place in chosen)
            for k in range(2, len(padded)):
                a, b, c = padded[k - 2:k + 1]
                chance = (seen(c) + 0.1) / (total - n_own + 0.1 * vocabulary)
                chance = (seen(b, c) + chance) / (seen(b) + 1)
                chance = (seen(a, b, c) + chance) / (seen(a, b) + 1)
                loss -= math.log(chance)
            losses.append(loss / max(len(padded) - 2, 1))
        out.append((rows[place][0], len(padded) - 2, losses[1], losses[0], losses[0] - losses[1]))
    return out


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_scores_equal_plain_models(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(domain_scores, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    words = ["The", "the", "of", *[f"w{k}" for k in range(40)], "É"]
    rows = [(k, " ".join(rng.choices(words, [30, 20, 20, *[10] * 40, 2], k=rng.randrange(1, 30)))) for k in range(80)]
    rows += [(80, None), (81, ""), (82, "w1 " * 300), (None, "the w2"), rows[4], rows[4], (5, "another text")]
    trusted = {1, 4, 5, 40, 82, 999}
    got = domain_scores.domain_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                                      spark.createDataFrame([(k,) for k in trusted] + [(None,)], "doc_id long")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(_expected(rows, trusted), key=key), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], abs=1e-9)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert domain_scores.domain_scores(docs, docs.select("doc_id")).count() == 0
