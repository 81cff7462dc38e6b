"""Strongly connected groups and triangles on small made-up graphs."""

import random
from itertools import combinations

from kestrel.operators.connectivity import count_triangles, reachable_groups


def groups_of(links):
    """Groups by walking from every vertex."""
    vertices = {v for link in links for v in link}
    reach = {}
    for start in vertices:
        seen, front = {start}, [start]
        while front:
            at = front.pop()
            for a, b in links:
                if a == at and b not in seen:
                    seen.add(b)
                    front.append(b)
        reach[start] = seen
    result = set()
    for v in vertices:
        group = [w for w in reach[v] if v in reach[w]]
        result.add((v, min(group), len(group)))
    return result


def test_groups_and_triangles(spark):
    draw = random.Random(3)
    ring = [(f"r{i}", f"r{(i + 1) % 15}") for i in range(15)]
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(12)]
    # two rings with a one-way link, a chain from one of them, a loop, and random links
    links = [*ring, *((a.upper(), b.upper()) for a, b in ring), ("r3", "R5"), ("r1", "c00"), *chain, ("me", "me")]
    links += [(str(draw.randrange(40)), str(draw.randrange(40))) for _ in range(55)] + ring[:3]
    edges = spark.createDataFrame([*links, ("x", None), (None, "y")], "src string, dst string")
    assert {tuple(r) for r in reachable_groups(edges).collect()} == groups_of(links)
    near = {frozenset(link) for link in links if link[0] != link[1]}
    vertices = {v for link in links for v in link}
    closed = [t for t in combinations(vertices, 3) if all(frozenset(p) in near for p in combinations(t, 2))]
    want = {(v, sum(v in link for link in near), sum(v in t for t in closed)) for v in vertices}
    assert {tuple(r) for r in count_triangles(edges).collect()} == want


def test_graphs_without_links(spark):
    for rows in ([], [("me", "me")]):
        edges = spark.createDataFrame(rows, "src string, dst string")
        assert [tuple(r) for r in reachable_groups(edges).collect()] == [("me", "me", 1) for _ in rows]
        assert [tuple(r) for r in count_triangles(edges).collect()] == [("me", 0, 0) for _ in rows]
