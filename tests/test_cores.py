"""Core numbers against plain peeling, on made-up graphs."""

import random
from itertools import combinations

from kestrel.operators.cores import core_numbers


def peel(links):
    """Takes away vertices with fewer than k neighbours left, for each k in turn."""
    near = {v: set() for link in links for v in link}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    cores, k = {}, 0
    while near:
        weak = [v for v in near if len(near[v]) <= k]
        k += not weak
        for v in weak:
            cores[v] = k
            for other in near.pop(v):
                near[other].discard(v)
    return cores


def test_cores_match_peeling(spark):
    draw = random.Random(8)
    links = [*combinations("abcdef", 2), ("f", "g"), ("g", "h"), ("me", "me"), ("b", "a"), ("a", "b")]
    links += [("hub", str(i)) for i in range(60)]
    links += [(str(draw.randrange(60)), str(int(60 * draw.random() ** 2))) for _ in range(150)]
    edges = spark.createDataFrame([*links, ("x", None), (None, "y")], "src string, dst string")
    want = peel(links)
    assert {r.vertex: r.core for r in core_numbers(edges).collect()} == want
    assert want["a"] == 5 and want["h"] == 1 and want["me"] == 0 and len(set(want.values())) > 4


def test_cores_without_links(spark):
    for rows in ([], [("me", "me")]):
        edges = spark.createDataFrame(rows, "src string, dst string")
        assert [tuple(r) for r in core_numbers(edges).collect()] == [("me", 0) for _ in rows]
