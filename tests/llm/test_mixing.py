"""Source mixes of made-up documents."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm.mixing import fill_budget, mix_documents

SCHEMA = "doc_id bigint, text string, source string, size string, taken string"


def targets(sizes):
    """Share 1.5 times all words by weight; hand on what is above twice a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        share = {s: 2 * sizes[s] if s in capped else rest * weight[s] / free for s in order}
        above = {s for s in order if share[s] > 2 * sizes[s]}
        if not above:
            return share
        capped |= above


def test_each_source_meets_its_target(spark):
    draw = random.Random(9)
    rows = []
    for i in range(1500):
        source = draw.choice(["hot"] * 5 + ["b", "B", "é", "", None, "small"])
        count = 0 if source == "small" and i % 3 else draw.choice([0, 1, 7, 7, 7, 40, 300])
        rows.append((i, draw.choice([" ", "\t\n", "\x0b"]).join(["w\xa0"] * count), source, "", ""))
    rows += [(9000, None, "hot", "", ""), (9001, None, "null only", "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mix_documents(frame).collect()
    assert sorted(found) == sorted(mix_documents(frame.repartition(3)).collect())
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    goal = targets(sizes)
    for row in found:
        assert row.source_size == sizes[row.source] and abs(row.target - goal[row.source]) < 1e-6
    assert all(abs(taken[s] - goal[s]) <= 1 for s in sizes)


def test_short_documents_repeat_where_a_long_one_does_not_fit(spark):
    sizes = [("a", 1000), ("a", 100), ("a", 100), ("a", 100), ("b", 900)]
    rows = [(i, "w " * size, source, "", "") for i, (source, size) in enumerate(sizes)]
    found = mix_documents(spark.createDataFrame(rows, SCHEMA), weights=(7, 15), total_share=1).collect()
    target = {r.doc_id: r.target for r in found}[0]
    assert 600 < target < 1000
    taken = {r.doc_id: r.taken for r in found}
    assert taken[0] == 0 and [taken[i] for i in (1, 2, 3)] == [200, 200, 200]


def test_empty_tables(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    only = mix_documents(spark.createDataFrame([(1, None, None, "", "")], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in only] == [(0, 0.0, 0)]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5), min_size=1, max_size=5), st.integers(0, 400))
def test_budget_is_never_exceeded_and_mostly_met(tally, budget):
    lengths, counts = (np.array(x, np.int64) for x in (list(tally), list(tally.values())))
    taken = fill_budget(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    words = int((taken * lengths).sum())
    assert words <= budget and (words > budget - lengths.max() or (taken == counts).all())
