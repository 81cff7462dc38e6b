"""Counting, top-k and joined counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows, 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first k rows in ``order`` (a global top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence, k: int, rank: str | None = None
) -> DataFrame:
    """The first k rows of each group in ``order``; ties never extend k.

    Filtering on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")


def ranked_top_k(df: DataFrame, order: Sequence, k: int, rank: str = "rank") -> DataFrame:
    """Global top-k with its rank 1..k as the first column."""
    top = top_k(df, order, k)
    w = Window.orderBy(*_cols(order))
    return top.select(F.row_number().over(w).alias(rank), *df.columns)


def joined_counts(
    facts: DataFrame,
    dims: DataFrame,
    on: str,
    group: Sequence[str],
    measures=None,
    carry: Sequence[str] = (),
    fact_group: Sequence[str] = (),
) -> DataFrame:
    """Counts of the inner join ``facts ⋈ dims`` grouped by dimension columns, without joining rows.

    Both sides are first reduced to one row per join key (facts: hits per key;
    dims: copies per key and group), so a hot key is pre-aggregated map-side
    and the join itself sees each key once per side. A joined group's count is
    the sum of hits × copies, which equals counting the joined rows.
    ``measures`` maps output names to boolean conditions on the dimension
    columns (listed in ``carry`` when they are not grouping columns); each is
    a count of the joined rows meeting it. ``fact_group`` adds grouping
    columns taken from the fact side (kept through its pre-aggregation).
    """
    hits = facts.where(F.col(on).isNotNull()).groupBy(on, *fact_group).agg(F.count(F.lit(1)).alias("_hits"))
    copies = dims.where(F.col(on).isNotNull()).groupBy(on, *group, *carry).agg(F.count(F.lit(1)).alias("_copies"))
    joined = hits.join(copies, on, "inner").withColumn("_n", F.col("_hits") * F.col("_copies"))
    keys = [*fact_group, *group]
    if measures is None:
        return joined.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("hits"))
    aggs = [
        F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias(name)
        for name, cond in measures.items()
    ]
    return joined.groupBy(*keys).agg(*aggs)


# Sketch size for estimated distinct counts: 2^12 buckets give a relative
# standard error of about 1.6%.
SKETCH_LG_K = 12


def distinct_sketch(col, lg_k: int = SKETCH_LG_K) -> Column:
    """A fixed-size HyperLogLog sketch of the distinct non-NULL values, to be merged or estimated."""
    col = F.col(col) if isinstance(col, str) else col
    # The sketch skips empty strings; a fixed prefix keeps values distinct and
    # makes the empty value count like any other. NULL stays NULL.
    return F.hll_sketch_agg(F.concat(F.lit("#"), col.cast("string")), lg_k)


def estimated_distinct(col, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, from a fixed-size HyperLogLog sketch.

    The sketch keeps exact hash coupons while a group is small, so small
    counts (0, 1, a few hundred) come out exact, and its size never grows
    beyond 2^lg_k buckets however many values a group holds.
    """
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k))


def traffic_stats(
    df: DataFrame, keys: Sequence, visitor: str = "uid", exact: bool = False, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """``view`` (rows) and ``unique`` (distinct non-NULL visitors) per key.

    ``exact=False`` estimates ``unique`` with a sketch of 2^lg_k buckets (one
    fixed-size state per key); ``exact=True`` counts distinct values (Spark
    expands this into a per-(key, visitor) pre-aggregation, so hot keys stay
    split).
    """
    unique = F.count_distinct(F.col(visitor)) if exact else estimated_distinct(visitor, lg_k)
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("view"), unique.alias("unique"))
