"""Connected components against union-find on small random graphs."""

import random

from tessera.operators.components import connected_components


def _expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def test_random_graph_chain_and_star(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2001 + i) for i in range(50)]
    links += [(5, 5), (None, 3), (4, None)] + links[:10]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == _expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
