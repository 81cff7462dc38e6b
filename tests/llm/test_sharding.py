"""Shards along a Hilbert curve. All documents are made up."""

import random

import numpy as np
import pytest

from kestrel.llm.sharding import hilbert_places, read_shards, write_shards
from kestrel.session import run_folder

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars int, shard string, curve string"


@pytest.mark.parametrize("dims,bits", [(2, 5), (3, 3), (4, 2), (1, 4)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims)).reshape(dims, -1)
    places = hilbert_places(cells, bits)
    assert sorted(places.tolist()) == list(range(1 << bits * dims))
    walk = cells[:, np.argsort(places)]
    assert (np.abs(np.diff(walk, axis=1)).sum(0) == 1).all()


def shards_of(spark, rows, shards):
    path = run_folder(spark, "test-shards")
    write_shards(spark.createDataFrame(rows, SCHEMA), path, shards)
    return read_shards(spark, path, "doc_id bigint, text string, source string, lang string").collect()


def test_equal_runs_that_filters_can_skip(spark):
    draw = random.Random(4)
    rows = []
    for i in range(3000):
        source = draw.choice(["hot"] * 5 + [None, *(f"site{n}" for n in range(300))])
        rows.append((i, draw.choice(["text", "", None]), source, draw.choice(["de", "en", "fr", None]), draw.randrange(99), "x", "y"))
    found = shards_of(spark, rows, 7)
    assert sorted((r.doc_id, r.text or "") for r in found) == [(r[0], r[1] or "") for r in rows]
    sizes = [sum(r.shard == s for r in found) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    for s in range(7):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sizes[s]))
    # one value of a column lies in half of the space's eight parts, so filters leave shards out
    assert len({r.shard for r in found if r.source == "site7"}) <= 4
    assert any(len({r.shard for r in found if r.lang == lang}) < 7 for lang in ("de", "en", "fr"))


def test_few_equal_and_no_rows(spark):
    row = (1, "a", None, None, None, "", "")
    assert shards_of(spark, [], 4) == []
    assert sorted(r.slot for r in shards_of(spark, [row] * 3, 4)) == [0, 1, 2]
    found = shards_of(spark, [(i, *row[1:]) for i in range(3)], 4)
    assert len({r.shard for r in found}) == 3 and {r.slot for r in found} == {0}
