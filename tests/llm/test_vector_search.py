"""Top-k search against all products. All vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import vector_search


def expected(rows, k, every):
    usable = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    result = set()
    for query in (i for i in usable if i % every == 0):
        scores = sorted(
            (-sum(a * b for a, b in zip(usable[query], v, strict=False)), i)
            for i, v in usable.items()
            if i != query
        )
        result |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return result


@pytest.mark.parametrize("clustered", [False, True])
def test_matches_all_products(spark, monkeypatch, clustered):
    monkeypatch.setattr(vector_search, "ROUND_GROWTH", 2)
    draw = random.Random(8)
    rows = []
    for i in range(600):
        centre = (i // 60) * clustered
        rows.append((i * 7 - 700, [draw.choice([-1, 0, 0.5]) + centre * draw.random() for _ in range(8)]))
    rows += [(5000, None), (5001, [None] * 8), (5100, [math.nan] + [0.0] * 7), (5200, [math.inf] * 8)]
    rows += [(5300, []), (5400, [1.0, 2.0]), (5500, [1e9] * 8)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, block string")
    found = vector_search.search(vectors, F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in found.collect()} == expected(rows, 10, 100)


def test_repeated_queries(spark):
    rows = [(100, [1.0]), (100, [1.0]), (1, [3.0]), (2, [2.0]), (2, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vector_search.search(vectors, F.col("vec_id") % 100 == 0).collect()
    scores = [(1, 3 * 1024**2), (2, 2 * 1024**2), (2, 2 * 1024**2)]
    assert sorted(tuple(r) for r in found) == [(100, n + 1, *score) for n, score in enumerate(scores)]


def test_few_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(100, [1.0])], [(100, [1.0]), (1, [0.5])], [(1, [0.5])]):
        found = vector_search.search(spark.createDataFrame(rows, schema), F.col("vec_id") % 100 == 0)
        assert {tuple(r) for r in found.collect()} == expected(rows, 10, 100)
