"""Seeded pseudo-random draws that depend only on the seed and the data.

``F.rand`` depends on how rows are split into partitions, so jobs that must give
the same answer on any cluster draw from a hash of the seed and the row's key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns (xxHash64)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
