"""Components against a plain union-find on random graphs."""

import random

from paddock.operators.graph import connected_components


def _brute(n, edges):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in range(n)}


def _components(spark, scratch, n, edges):
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    links = spark.createDataFrame(edges, "src long, dst long")
    return {r.id: r.component for r in connected_components(spark, vertices, links, scratch).collect()}


def test_random_graph_with_a_long_chain_and_a_hub(spark, scratch):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(200, 260)] + [(290, i) for i in range(262, 290)]
    edges += [(5, 5), (3, 4), (4, 3), (3, 4)]
    assert _components(spark, scratch, 300, edges) == _brute(300, edges)


def test_no_edges(spark, scratch):
    assert _components(spark, scratch, 3, []) == {0: 0, 1: 1, 2: 2}
