"""Connected components on shapes that are hard for iterative methods."""

from __future__ import annotations

import random

from tidemark.operators.components import connected_components


def components_of(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_long_chain_star_and_repeated_links(spark):
    descending = [(1, 200), *((i, i - 1) for i in range(200, 2, -1))]
    star = [(1000, i) for i in range(1001, 1300)]
    pick = random.Random(3)
    loose = [(pick.randrange(2000, 2300), pick.randrange(2000, 2300)) for _ in range(150)]
    links = [*descending, *star, *loose, *loose[:20], (7000, 7000), (None, 5), (6, None)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components_of(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
