"""Triangles of links, items alike, networks of addresses, refreshed copies and the search for a regularization,
against SQL or brute force.  All rows that the tests build are made up."""

import ipaddress
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators.item_similarity import _best_of_blocks, similar_items
from tessera.operators.logs import network_traffic
from tessera.operators.ratings import compare_regularizations
from tessera.operators.triangles import neighbour_density
from tessera.plans import links, ratings
from tessera.sources.table_copy import TableCopy


@pytest.mark.parametrize("job, sql", [(links.link_triangles, links.LINK_TRIANGLES_SQL), (ratings.similar_items, ratings.SIMILAR_ITEMS_SQL)])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_triangles_around_a_hub(spark):
    rng = random.Random(3)
    edges = [("hub", f"n{k}") for k in range(150)] + [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(400)]
    edges += [("alone", "alone"), ("", "hub"), ("", "n1"), ("n1", ""), ("hub", "hub")]
    near = defaultdict(set)
    for a, b in edges:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    want = {}
    for node, others in near.items():
        n = sum(b in near[a] for a, b in itertools.combinations(others, 2))
        want[node] = (len(others), n, n / (len(others) * (len(others) - 1) / 2) if len(others) > 1 else None)
    got = neighbour_density(spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: (r.neighbours, r.triangles, r.density) for r in got.collect()} == want
    assert neighbour_density(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_likeness_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tessera.operators.item_similarity.SLICE", 50)
    rng = random.Random(4)
    rows = {(rng.randrange(60), rng.randrange(40)): rng.choice([-1.0, 0.0, 2.5, 3.0, 5.0]) for _ in range(900)}
    rows |= {(99, k): 4.0 for k in range(40)} | {(k, 77): 0.0 for k in range(60)}
    matrix, given = np.zeros((100, 78)), np.zeros((100, 78), int)
    for (user, item), value in rows.items():
        matrix[user, item], given[user, item] = value, 1
    table = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "user_id int, item_id int, rating float")
    length, common, product = np.sqrt((matrix ** 2).sum(0)), given.T @ given, matrix.T @ matrix
    want = []
    for a in range(78):
        found = sorted((-round(product[a, b] / (length[a] * length[b]), 9), b) for b in range(78)
                       if a != b and common[a, b] > 1 and length[a] and length[b])[:10]
        want += [(a, pos, b, round(-x, 6), common[a, b]) for pos, (x, b) in enumerate(found, 1)]
    got = similar_items(table, user_block=9, item_block=7)
    assert rows_of(got) == sorted(want, key=repr)
    assert similar_items(table.limit(0)).count() == 0


def test_pairs_of_items_stay_in_their_task():
    n = 300  # two users who rated the same items, which makes 44,850 pairs
    rows = pa.table({"user": np.repeat([1, 2], n), "item": np.tile(np.arange(n), 2), "rating": np.full(2 * n, 4.0),
                     "length": np.full(2 * n, np.sqrt(32)), "block": np.zeros(2 * n, int), "i": np.zeros(2 * n, int), "j": np.zeros(2 * n, int)})
    best = _best_of_blocks(k=3, least_common=2)(rows).to_pylist()
    assert len(best) == 3 * n and {r["common"] for r in best} == {2}
    assert [r["similar_id"] for r in best if r["item"] == 1] == [0, 2, 3]


def test_longest_network_wins(spark):
    rng = random.Random(5)
    networks = [(k, f"10.{rng.randrange(4)}.{rng.randrange(4)}.{rng.randrange(256)}", rng.choice([0, 8, 14, 16, 23, 24, 32])) for k in range(40)]
    networks = [n for n in networks if n[2]] + [(90, "10.1.0.0", 16), (91, "10.1.0.0", 16), (92, "no address", 8)]
    ips = [f"10.{rng.randrange(5)}.{rng.randrange(4)}.{rng.randrange(256)}" for _ in range(300)]
    ips += ["11.0.0.1", "10.1.1", "10.1.1.256", "10.1.1.1.1", "...", "010.1.1.1", "10.1.1.0001", "99999999999999999999.1.1.1"] + ips[:50]
    line = '{} - - [01/Oct/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 {} "r" "a"'
    lines = [(line.format(ip, "-" if k % 7 == 0 else 5_000_000_000),) for k, ip in enumerate(ips)] + [("junk",)]

    def owner(ip):
        parts = ip.split(".")
        if len(parts) != 4 or not all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts):
            return None
        address = ipaddress.ip_address(".".join(str(int(p)) for p in parts))
        fits = [(-bits, k) for k, base, bits in networks if k != 92 and address in ipaddress.ip_network(f"{base}/{bits}", strict=False)]
        return min(fits)[1] if fits else None

    n, size, clients = Counter(), Counter(), defaultdict(set)
    for k, ip in enumerate(ips):
        n[owner(ip)] += 1
        size[owner(ip)] += 0 if k % 7 == 0 else 5_000_000_000
        clients[owner(ip)].add(ip)
    logs = spark.createDataFrame(lines, "value string")
    got = network_traffic(logs, spark.createDataFrame(networks, "id long, address string, bits int"))
    assert rows_of(got) == sorted(((k, n[k], len(clients[k]), size[k]) for k in n), key=repr)
    got = network_traffic(logs, spark.createDataFrame([], "id long, address string, bits int"))
    assert rows_of(got) == [(None, len(ips), len(set(ips)), sum(size.values()))]


def test_copy_follows_its_source(spark, tmp_path):
    copy = TableCopy(spark, str(tmp_path / "copy"), "id")
    with pytest.raises(ValueError):
        copy.rows()

    def refresh(rows, schema="id long, name string, n int"):
        source = spark.createDataFrame(rows, schema)
        changes = sorted((r.id, r.change, r.old and r.old.name, r.new and r.new.name) for r in copy.refresh(source).collect())
        assert rows_of(copy.rows()) == rows_of(source)
        return changes

    first = [(1, "a", 1), (2, None, 2), (3, "c", None), (4, "d", 4), (5, "e", 5), (5, "e", 5)]
    assert refresh(first) == [(k, "added", None, name) for k, name in ((1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"))]
    assert refresh(first[::-1]) == []
    changed = [(1, "a", 1), (2, "", 2), (3, "c", 0), (5, "e", 5), (6, "f", 6)]
    assert refresh(changed) == [(2, "changed", None, ""), (3, "changed", "c", "c"), (4, "removed", "d", None),
                                (5, "changed", "e", "e"), (6, "added", None, "f")]
    wider = [(*row, None if row[0] < 6 else "x") for row in changed]
    assert refresh(wider, "id long, name string, n int, more string") == [(6, "changed", "f", "f")]
    assert len(refresh([], "id long, name string, n int, more string")) == 5


def test_regularization_search(spark, sf_small):
    rows = ratings.als_regularization_search(spark, sf_small).collect()
    assert [r.regularization for r in rows] == [0.01, 0.1, 0.3, 1.0] and len({r.n_test for r in rows}) == 1
    assert [r.best for r in rows] == [r.rmse == min(x.rmse for x in rows) for r in rows]
    empty = spark.createDataFrame([], "user_id int, item_id int, rating float, ts long")
    assert rows_of(compare_regularizations(empty, [0.1, 1.0])) == [(0.1, 0, None, False), (1.0, 0, None, False)]
