"""Whiten embeddings: project them so that their components are uncorrelated with variance 1.

The covariance comes from variances alone. Tasks sum the exact squares of centred values for
every dimension and for the sum of every two dimensions; half of what the variance of a sum
exceeds the two single variances by is their covariance. The sums are whole numbers, so they
do not depend on how the rows are dealt, and only one number for each two dimensions reaches
the driver, which finds the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
#: Larger entries count as this much, which keeps all sums within 38 digits.
_LARGEST = 2.0**40
#: Entries and result rows that a task handles at once.
_ENTRIES_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Whitening:
    """Components of a set of vectors, and what is needed to project a vector on them."""

    rows: int
    centre: np.ndarray  # a whole number near the mean of each dimension
    offset: np.ndarray  # sum of all rows' distances from it
    projection: np.ndarray  # a column for each component, not a number where there is no variance
    explained: np.ndarray  # share of all variance, by component
    identity_error: float | None


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has only finite entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    )


def _distances(lists: pa.Array, centre: np.ndarray) -> Iterator[np.ndarray]:
    """Whole numbers of the vectors minus ``centre``, some rows at a time; missing entries are 0."""
    step = max(1, _ENTRIES_AT_ONCE // max(len(centre), 1))
    for at in range(0, len(lists), step):
        part = lists.slice(at, step)
        sizes = part.value_lengths().to_numpy()
        entries = np.zeros((len(part), len(centre)))
        entries[np.arange(len(centre)) < sizes[:, None]] = part.flatten().to_numpy()
        whole = np.clip(np.floor(SCALE * entries), -_LARGEST, _LARGEST).astype(np.int64)
        yield whole + SHIFT - centre


def _exact(values: np.ndarray, squares: int) -> np.ndarray:
    """``values`` as Python numbers if that many of their squares could add up to over 64 bits."""
    most = int(np.abs(values).max(initial=0))
    return values if most * most * squares < 2**63 else values.astype(object)


def squares_of_sums(distances: np.ndarray) -> np.ndarray:
    """Sums over the rows: each dimension, its square, and the square of every two dimensions' sum."""
    columns = np.ascontiguousarray(_exact(distances, 4 * len(distances)).T)
    parts = [columns.sum(1), (columns * columns).sum(1)]
    for i in range(len(columns) - 1):
        both = columns[i + 1 :] + columns[i]
        parts.append((both * both).sum(1))
    return np.concatenate(parts)


def _summed(
    vectors: DataFrame, centre: np.ndarray, measure: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """``measure`` of all vectors' distances from ``centre``, added up exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for distances in _distances(batch.column(0), centre):
                found = measure(distances).astype(object)
                total = found if total is None else total + found
        if total is not None:
            sums = pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), sums], ["place", "total"])

    sums = vectors.select("vector").mapInArrow(add, "place int, total decimal(38,0)")
    rows = sums.groupBy("place").agg(F.sum("total").alias("total")).collect()
    return np.array([int(r.total) for r in sorted(rows, key=lambda r: r.place)], object)


def covariance(sums: np.ndarray, dims: int, rows: int) -> np.ndarray:
    """The covariance matrix that ``squares_of_sums`` of all ``rows`` vectors stand for."""
    first, second = np.triu_indices(dims, 1)
    single, squares, both = np.split(sums, [dims, 2 * dims])
    variance = rows * squares - single**2  # times rows squared, as are the next two
    of_sums = rows * both - (single[first] + single[second]) ** 2
    matrix = np.diag(variance)
    matrix[first, second] = (of_sums - variance[first] - variance[second]) // 2
    matrix[second, first] = matrix[first, second]
    return (matrix / rows**2).astype(float)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of usable vectors, largest variance first; None without vectors."""
    rows, dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows:
        return None
    centre = np.zeros(dims, np.int64)
    if dims:
        totals = _summed(vectors, centre, lambda x: x.sum(0))
        centre = ((2 * totals + rows) // (2 * rows)).astype(np.int64)
    sums = _summed(vectors, centre, squares_of_sums) if dims else np.zeros(0, object)
    matrix = covariance(sums, dims, rows)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > dims * np.finfo(float).eps * values.max(initial=0)
    projection = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    white = projection[:, varied].T @ matrix @ projection[:, varied]
    error = float(np.abs(white - np.eye(len(white))).max()) if len(white) else None
    spread = float(np.trace(matrix))
    explained = values / spread if spread else np.full(len(values), np.nan)
    return Whitening(rows, centre, sums[:dims], projection, explained, error)


_SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double,"
    " explained double, identity_error double"
)


def project(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """One row for each vector and component of ``fit``."""
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    count = len(fit.explained)
    mean = (fit.offset / fit.rows).astype(float)

    def deviations(distances: np.ndarray) -> list[int | None]:
        most = fit.rows * int(np.abs(distances).max(initial=0)) + int(np.abs(fit.offset).max(initial=0))
        small = most * most * max(len(mean), 1) < 2**63
        kind = np.int64 if small else object
        apart = fit.rows * distances.astype(kind) - fit.offset.astype(kind)
        found = (apart * apart).sum(1).tolist()
        return found if small else [x if x < 2**63 else None for x in found]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _ROWS_AT_ONCE // max(count, 1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                ids, lists = batch.slice(at, step).columns
                begun = 0
                for distances in _distances(lists, fit.centre):
                    size = len(distances)
                    owner = np.repeat(np.arange(size), count)
                    white = ((distances - mean) @ fit.projection).ravel()
                    columns = [
                        ids.slice(begun, size).take(pa.array(owner)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                        pa.array(np.full(size * count, fit.rows)),
                        pa.array(deviations(distances), pa.int64()).take(pa.array(owner)),
                        pa.array(white, from_pandas=True),
                        pa.array(np.tile(fit.explained, size), from_pandas=True),
                        pa.array([fit.identity_error] * (size * count), pa.float64()),
                    ]
                    yield pa.record_batch(columns, names)
                    begun += size

    return vectors.select("vec_id", "vector").mapInArrow(spread, _SCHEMA)


def whiten(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Each usable vector's projection on the components with the largest variance.

    Returns a row for each vector and component: vec_id; component, from 1 by falling variance;
    n, the number of vectors; deviation, the squared distance of n times the vector from the
    sum of all, or null beyond 64 bits; whitened, the projection with variance 1; explained, the
    component's share of all variance; and identity_error, how far the covariance of all
    components is from the identity. Vectors that are null or hold a null or non-finite entry
    take no part. A shorter vector ends in zeros. Repeated rows count each. A component without
    variance has null in ``whitened``. An empty table gives no rows.
    """
    usable = usable_vectors(vectors, vec_id, vector)
    fit = fit_whitening(usable, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    return project(usable, fit)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings to their 32 strongest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
