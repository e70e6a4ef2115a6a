"""Connected components against union-find, with long chains in awkward orders."""

from __future__ import annotations

import random

from matchflow.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    order = [1, *range(200, 1, -1)]
    rng = random.Random(3)
    edges = list(zip(order, order[1:]))
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    edges += [(5000, 5000), (None, 7), (2000, 2001), (2001, 2000), (2000, 2001)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
