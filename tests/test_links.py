"""Link ranks against the exact solution of their equations."""

import random

import numpy as np

from kestrel.operators.links import rank_by_links, suggest_by_common_links


def exact_ranks(pairs):
    links = {(s, d) for s, d in pairs if s is not None and d is not None}
    names = sorted({v for link in links for v in link})
    at = {v: i for i, v in enumerate(names)}
    share = np.zeros((len(names), len(names)))
    for s, d in links:
        share[at[d], at[s]] = 1
    out = share.sum(0)
    share = np.where(out > 0, share / np.maximum(out, 1), 1 / len(names))
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * share, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, solved, strict=True))


def test_ranks_solve_the_equations(spark):
    draw = random.Random(5)
    pairs = [(str(draw.randrange(60)), str(draw.choice([1, 2, draw.randrange(90)]))) for _ in range(300)]
    # a long chain into a pair that keeps its rank, a repeated link, a self-loop and missing ends
    pairs += [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("c30", "c29"), ("7", "7"), pairs[0], ("x", None), (None, "y")]
    got = {r.vertex: r.rank for r in rank_by_links(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    want = exact_ranks(pairs)
    assert got.keys() == want.keys()
    assert max(abs(got[v] / want[v] - 1) for v in want) < 0.01
    assert abs(sum(got.values()) - 1) < 0.01


def test_ranks_stay_off_the_driver(spark):
    pairs = [("1", "2"), ("2", "3"), ("3", "1"), ("3", "4")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # any broadcast, which the driver gathers first, fails
    try:
        got = {r.vertex: r.rank for r in rank_by_links(edges).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    want = exact_ranks(pairs)
    assert got.keys() == want.keys()
    assert max(abs(got[v] / want[v] - 1) for v in want) < 0.01


def test_empty_graph(spark):
    nothing = spark.createDataFrame([("a", None)], "src string, dst string")
    assert rank_by_links(nothing).collect() == []
    assert suggest_by_common_links(nothing).collect() == []
