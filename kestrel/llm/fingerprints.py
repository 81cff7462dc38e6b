"""Fixed-size fingerprints of texts whose difference tells how alike the texts are.

Every triplet of bytes within a sliding window of five is hashed to one of 128 buckets.
The digest stores, for each bucket, in which quartile of all bucket counts its count lies
(2 bits), and the text's length on a logarithmic scale. It does not depend on where in the
text something stands, so a moved or edited passage changes few buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

BUCKETS = 128
#: Long texts are counted in pieces of this many bytes.
PIECE_BYTES = 1 << 20
#: Two differing quartile codes cost their distance, codes at opposite ends a bit more.
_CODE_COST = np.array([0, 1, 2, 4])
_LENGTH_COST = 2
_LENGTH_STEPS_COUNTED = 16
#: Half of this difference or more than it separates unrelated texts: likeness is 0 there.
MAX_DIFFERENCE = BUCKETS * 5 / 4
#: One table of random bytes for each place in the window; fixed, as digests are stored.
_TABLES = np.random.Generator(np.random.PCG64(20240229)).integers(0, BUCKETS, (5, 256), np.uint8)


def bucket_counts(text: bytes) -> np.ndarray:
    """How many byte triplets of ``text`` fall into each bucket."""
    codes = np.frombuffer(text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(codes) - 2, 0), PIECE_BYTES):
        piece = codes[start : start + PIECE_BYTES + 4]
        places = [table[piece] for table in _TABLES]
        own = min(PIECE_BYTES, len(codes) - start)
        for i, j in ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)):
            size = min(own, len(piece) - j)
            if size > 0:
                keys = places[0][:size] ^ places[i][i : i + size] ^ places[j][j : j + size]
                counts += np.bincount(keys, minlength=BUCKETS)
    return counts


def fingerprint_text(text: bytes) -> str:
    """Digest of a text: two hex digits of length, then 64 of quartile codes."""
    length = min(255, int(np.log(len(text) + 1) / np.log(1.1)))
    counts = bucket_counts(text)
    quartiles = np.partition(counts, (31, 63, 95))[[31, 63, 95]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    return f"{length:02x}{packed.tobytes().hex()}"


def _codes(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    shifts = np.array([6, 4, 2, 0], np.uint8)
    return raw[:, 0].astype(int), (raw[:, 1:, None] >> shifts & 3).reshape(len(raw), -1)


def likeness_of(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of pairs of digests: 1 for equal digests, 0 for the largest difference."""
    if not left:
        return np.zeros(0)
    (n, a), (m, b) = _codes(left), _codes(right)
    cost = _CODE_COST[np.abs(a.astype(int) - b)].sum(1)
    cost += _LENGTH_COST * np.minimum(np.abs(n - m), _LENGTH_STEPS_COUNTED)
    return 1 - np.minimum(cost / MAX_DIFFERENCE, 1)


def fingerprint(text: F.Column) -> F.Column:
    """The digest of a text column; null counts as the empty text."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(x.as_buffer().to_pybytes()) for x in texts], pa.string())

    return digest(F.coalesce(text, F.lit("")))


def likeness(left: F.Column, right: F.Column) -> F.Column:
    """How alike two texts are by their digests, from 0 to 1; null if either is null."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            both = np.array(a.is_valid()) & np.array(b.is_valid())
            result = np.zeros(len(both))
            keep = pa.array(both)
            result[both] = likeness_of(a.filter(keep).to_pylist(), b.filter(keep).to_pylist())
            yield pa.array(result, pa.float64(), mask=~both)

    return compare(left, right)
