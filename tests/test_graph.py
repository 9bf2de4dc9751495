"""Connected components against union-find, on long chains and random graphs."""

import random

import pytest

from starmart.operators.graph import connected_components, pagerank


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    linked = {x for a, b in edges if a != b for x in (a, b)}
    return {x: find(x) for x in linked}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(3000)],
    [(7, i) for i in range(500)] + [(900, 900)],
    [(random.Random(5).randrange(400) * k % 397, k) for k in range(300)],
    [],
], ids=["chain", "star", "random", "empty"])
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    found = [(r.node, r.component) for r in connected_components(df).collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == _expected(edges)


def test_unfinished_runs_raise(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
    weighted = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 3.0), ("b", "c", 1.0), ("c", "a", 1.0)],
                                     "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        pagerank(weighted, max_iter=4)
