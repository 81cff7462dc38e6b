"""Seeded random permutations and random packing of identifiers.

Every draw is a hash of the seed and the row (never ``rand()``), so results
depend only on the seed and the data, not on partitioning or cluster size.
Copies of one identifier are told apart by an occurrence number, so they are
spread over the permutation like any other rows.

The data is split into random buckets by hash, each bucket at most about
``rows_per_bucket`` rows; positions and groups are computed per bucket with
window functions, so no task ever holds more than a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import seeded_hash

ROWS_PER_BUCKET = 1_000_000
# Groups of copies larger than this are expanded in chunks spread over tasks.
COPIES_PER_CHUNK = 100_000


def expand_copies(counts: DataFrame, key: str, n: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Rows (key, n) to n rows (key, occ) with occ = 1..n.

    Small counts are exploded where they are. Counts above ``chunk`` are first
    cut into chunks that are redistributed, so a key holding a large share of
    all rows is generated by many tasks.
    """
    small = counts.where(F.col(n) <= chunk).select(
        key, F.explode(F.sequence(F.lit(1).cast("long"), F.col(n).cast("long"))).alias("occ")
    )
    big = counts.where(F.col(n) > chunk).select(
        key, n, F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(n) - 1) / chunk).cast("long"))).alias("_c")
    )
    big = big.repartition(F.col(key), F.col("_c")).select(
        key,
        F.explode(
            F.sequence(F.col("_c") * chunk + 1, F.least(F.col(n).cast("long"), (F.col("_c") + 1) * chunk))
        ).alias("occ"),
    )
    return small.unionByName(big)


def bucket_count(ids: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of random buckets for ``ids``: one per ``rows_per_bucket`` rows, at least one.

    It depends only on the number of rows, so results do not change with the
    cluster; counting needs no shuffle.
    """
    return max(1, math.ceil(ids.count() / rows_per_bucket))


def _keyed_rows(ids: DataFrame, id_col: str, seed: int, buckets: int | None, rows_per_bucket: int):
    if buckets is None:
        buckets = bucket_count(ids, rows_per_bucket)
    counts = ids.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    rows = expand_copies(counts, id_col, "_n")
    rows = rows.select(
        id_col,
        "occ",
        F.pmod(seeded_hash(seed, F.lit("bucket"), F.col(id_col), F.col("occ")), F.lit(buckets)).alias("bucket"),
        seeded_hash(seed, F.col(id_col), F.col("occ")).alias("_key"),
    )
    return rows, buckets


def _bucket_order(id_col: str):
    return Window.partitionBy("bucket").orderBy("_key", id_col, "occ")


def shuffle_rows(
    ids: DataFrame,
    seed: int,
    id_col: str = "id",
    buckets: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """A random permutation of the rows as (pos, id) with pos = 1..n, no gaps or repeats.

    Global positions are the bucket's offset (a running sum over the small
    table of bucket sizes, joined back) plus the rank within the bucket.
    """
    rows, buckets = _keyed_rows(ids, id_col, seed, buckets, rows_per_bucket)
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the size of this table is bounded by ``buckets``.
    offsets = sizes.select(
        "bucket",
        (F.sum("_size").over(Window.orderBy("bucket")) - F.col("_size")).alias("_offset"),
    )
    ranked = rows.withColumn("_rank", F.row_number().over(_bucket_order(id_col)))
    placed = ranked.join(offsets, "bucket")
    return placed.select((F.col("_offset") + F.col("_rank")).cast("bigint").alias("pos"), F.col(id_col).alias("id"))


def pack_random_groups(
    ids: DataFrame,
    seed: int,
    max_size: int = 5,
    id_col: str = "id",
    buckets: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Shuffles the ids and cuts each random bucket into consecutive groups of random size 1..max_size.

    Returns (bucket, group, ids) with ``ids`` the group's identifiers in shuffled
    order. The size of the g-th group of a bucket is drawn from (seed, bucket, g);
    the last group of a bucket may be cut short.

    Group boundaries come from running sums of the sizes. Each boundary is a
    marker row sorted among the positions, and a running count of markers gives
    every position its group; all of it happens inside the bucket's window
    partition, so there is no join and no further shuffle.
    """
    rows, _ = _keyed_rows(ids, id_col, seed, buckets, rows_per_bucket)
    order = _bucket_order(id_col)
    ranked = rows.withColumn("pos", F.row_number().over(order))
    size = F.lit(1) + F.pmod(seeded_hash(seed, F.lit("size"), F.col("bucket"), F.col("pos")), F.lit(max_size))
    ranked = ranked.withColumn(
        "_hi", F.sum(size).over(Window.partitionBy("bucket").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    )
    items = ranked.select("bucket", (F.col("pos") * 2).alias("_at"), F.col(id_col).alias("id"), F.lit(0).alias("_mark"))
    marks = ranked.select("bucket", (F.col("_hi") * 2 + 1).alias("_at"), F.lit(None).cast("string").alias("id"), F.lit(1).alias("_mark"))
    merged = items.unionByName(marks)
    running = Window.partitionBy("bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    grouped = merged.withColumn("group", F.sum("_mark").over(running) + 1).where(F.col("_mark") == 0)
    packed = grouped.groupBy("bucket", "group").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_at"), F.col("id")))).alias("_members")
    )
    return packed.select("bucket", "group", F.transform("_members", lambda m: m["id"]).alias("ids"))


def packed_lines(groups: DataFrame, sep: str = ",") -> DataFrame:
    """One text line per group: its ids joined by ``sep``."""
    return groups.select(F.array_join("ids", sep).alias("line"))
