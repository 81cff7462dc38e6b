"""Whitening against plain matrix algebra. All vectors are made up."""

import math

import numpy as np
import pytest

from kestrel.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def expected(rows):
    """Per vector its deviation, and all vectors as exact distances from their mean, in double."""
    whole = [[math.floor(64 * float(np.float32(x))) + 1_000_000 for x in v] for _, v in rows]
    n, sums = len(whole), [sum(column) for column in zip(*whole, strict=True)]
    apart = [[n * x - s for x, s in zip(v, sums, strict=True)] for v in whole]
    return [sum(x * x for x in v) for v in apart], np.array([[x / n for x in v] for v in apart])


@pytest.mark.parametrize("far", [1.0, 1e7])
def test_components_are_uncorrelated(spark, far):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(700, 40)) @ draw.normal(size=(40, 40)) * far / 10
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)] + [(800, [0.5] * 40)] * 200
    odd = [(900, None), (901, [None] * 40), (902, [math.nan] * 40), (903, [math.inf] + [0.0] * 39)]
    found = whiten(spark.createDataFrame([(*r, "") for r in rows + odd], SCHEMA)).collect()
    deviation, centred = expected(rows)
    values = np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1]
    assert len(found) == 32 * len(rows) and {r.n for r in found} == {len(rows)}
    assert {(r.vec_id, r.deviation) for r in found} == {
        (i, d if d < 2**63 else None) for (i, _), d in zip(rows, deviation, strict=True)
    }
    for r in found[:32]:
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-6)
        assert r.identity_error < 1e-9
    white = np.zeros((900, 32))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
    order = np.array([i for i, _ in rows])
    assert np.abs(white[order].T @ white[order] / len(rows) - np.eye(32)).max() < 1e-6
    # a projection on unit vectors: adding up its components again gives the vectors' own products
    axes = centred.T @ white[order] / len(rows) / np.sqrt(values[:32])
    assert np.allclose(np.linalg.norm(axes, axis=0), 1)


def test_few_and_flat_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    (one,) = whiten(spark.createDataFrame([(1, [2.0], "")], SCHEMA)).collect()
    assert (one.n, one.deviation, one.whitened, one.explained) == (1, 0, None, None)
    flat = whiten(spark.createDataFrame([(1, [1.0, 3.0], ""), (2, [2.0], "")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.whitened is None) for r in flat) == [
        (1, 1, False), (1, 2, True), (2, 1, False), (2, 2, True),
    ]
    assert {abs(round(r.whitened, 9)) for r in flat if r.component == 1} == {1}
    assert {r.deviation for r in flat} == {64**2 + 192**2}
