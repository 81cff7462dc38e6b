"""Breadth-first search against hand-worked answers and a plain Python search."""

import random
from collections import deque

from kestrel.plans import graph as g

EDGES = [("34", "1"), ("34", "2"), ("1", "12"), ("2", "12"), ("12", "34"), ("12", "5"), ("7", "8"), ("1", "1"), ("34", "1")]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def python_bfs(pairs, source):
    adj = {}
    for s, d in pairs:
        if s is not None and d is not None:
            adj.setdefault(s, set()).add(d)
    dist, todo = {source: 0}, deque([source])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    return dist


def test_path_lengths(spark):
    e = edges_df(spark, EDGES)
    assert g.path_length(e, "34", "12").first().distance == 2
    assert g.path_length(e, "34", "5").first().distance == 3
    assert g.path_length(e, "34", "34").first().distance == 0
    assert g.path_length(e, "34", "8").first().distance is None
    assert g.path_length(e, "5", "12").first().distance is None
    assert g.path_length(e, "absent", "absent").first().distance == 0
    assert g.path_length(e, "34", "5", max_hops=2).first().distance is None
    assert g.reachability(e, "34", "5").first().reachable is True
    assert g.reachability(e, "5", "12").first().reachable is False


def test_distances_match_python_search(spark):
    rng = random.Random(7)
    nodes = [str(i) for i in range(60)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)] + [("0", None), (None, "3")]
    got = {r.node: r.distance for r in g.distances_from(edges_df(spark, pairs), "0").collect()}
    assert got == python_bfs(pairs, "0")


def test_degrees(spark):
    rows = {r.vertex: (r.out_degree, r.in_degree) for r in g.degree_table(edges_df(spark, EDGES)).collect()}
    assert rows["34"] == (2, 1)
    assert rows["1"] == (2, 2)
    assert rows["8"] == (0, 1)
