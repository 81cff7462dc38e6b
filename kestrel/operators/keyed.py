"""Primary-key semantics on DataFrames: one row per key, and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keeps one row per key; for the other columns the least value is kept.

    This is a hash aggregation (partial before the shuffle), so repeated keys
    are collapsed map-side; the choice is deterministic.
    """
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.select(*key).distinct()
    picked = df.groupBy(*key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert_by_key(current: DataFrame | None, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """The table after appending ``incoming`` where a row replaces any row with the same key.

    ``incoming`` is first reduced to one row per key; loading the same rows
    twice therefore gives the same table.
    """
    fresh = one_row_per_key(incoming, key)
    if current is None:
        return fresh
    kept = current.join(fresh.select(*key), list(key), "left_anti")
    return kept.unionByName(fresh.select(*current.columns))
