"""Exact top-k search by inner product that skips blocks which cannot matter.

Vectors are stored in blocks of neighbouring ids, each a small forward index with the
highest and lowest value of every term (dimension). Their products with a query, summed
over the terms, bound every score in the block. Each query meets blocks in order of falling
bounds, a few more in every round, and stops when no bound left reaches its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table, stored
from kestrel.session import default_parallelism

BLOCK_ROWS = 2048
#: Queries scored against one block at a time.
QUERY_GROUP = 256
#: Each round goes this many times as far down a query's list of blocks as the one before.
ROUND_GROWTH = 8
SCALE = 1024
#: Sums below this are exact in double precision.
_EXACT = 2**53

_BLOCK_SCHEMA = "block bigint, ids binary, terms int, weights binary, high binary, low binary"


def quantise(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and each component times SCALE, rounded down; unusable vectors are left out."""
    bad = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )
    return vectors.where(F.col(vector).isNotNull() & ~bad).select(
        F.col(vec_id).cast("bigint").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("weights"),
    )


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of equal length; shorter ones end in zeros, which add nothing to a product."""
    sizes = np.diff(lists.offsets.to_numpy())
    wide = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    wide[np.arange(wide.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return wide


def build_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of neighbouring ids, named by their first id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids = part.column(0).to_numpy()
                rows = _matrix(part.column(1))
                data = (ids, rows, rows.max(0), rows.min(0))
                ids_, weights, high, low = (pa.array([x.tobytes()], pa.binary()) for x in data)
                block, terms = pa.array([int(ids[0])]), pa.array([rows.shape[1]], pa.int32())
                yield pa.record_batch(
                    [block, ids_, terms, weights, high, low],
                    ["block", "ids", "terms", "weights", "high", "low"],
                )

    width = default_parallelism(vectors.sparkSession)
    ordered = vectors.repartitionByRange(width, "vec_id").sortWithinPartitions("vec_id")
    return ordered.mapInArrow(pack, _BLOCK_SCHEMA)


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int64)


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    terms = min(queries.shape[1], rows.shape[1])
    a, b = queries[:, :terms], rows[:, :terms].T
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * terms
    return (a.astype(float) @ b).astype(np.int64) if most < _EXACT else a @ b


def block_bounds(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """query_id, block and the highest score that any row of the block can have."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, weights, block, high, low in zip(*batch.columns, strict=True):
                queries = _matrix(weights.values)
                high, low = _numbers(high)[None], _numbers(low)[None]
                most = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
                count = len(queries)
                yield pa.record_batch(
                    [ids.values, pa.array([block.as_py()] * count), pa.array(most[:, 0])],
                    ["query_id", "block", "bound"],
                )

    pairs = groups.select("ids", "weights").crossJoin(blocks.select("block", "high", "low"))
    return pairs.mapInArrow(bound, "query_id bigint, block bigint, bound bigint")


def score_blocks(pairs: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The best k rows of a block for each query paired with it, none below its ``least`` score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, weights, least, rows, terms, values in zip(*batch.columns, strict=True):
                found, block = ids.values.to_numpy(), _numbers(rows)
                table = _numbers(values).reshape(len(block), terms.as_py())
                scores = _product(_matrix(weights.values), table)
                floor = least.values.to_numpy(zero_copy_only=False)[:, None]
                keep = (scores >= floor) & (found[:, None] != block)
                for i, query in enumerate(found):
                    at = np.flatnonzero(keep[i])
                    at = at[np.lexsort((block[at], -scores[i, at]))[:k]]
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(at), query)),
                            pa.array(block[at]),
                            pa.array(scores[i, at]),
                        ],
                        ["query_id", "vec_id", "score"],
                    )

    joined = pairs.join(blocks.withColumnRenamed("weights", "rows"), "block")
    return joined.select("query_ids", "weights", "least", "ids", "terms", "rows").mapInArrow(
        score, "query_id bigint, vec_id bigint, score bigint"
    )


def search(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The k rows with the highest inner product for each row that ``is_query`` picks by vec_id.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id, a row is
    never its own result, and a query with fewer than k candidates gets them all. Vectors
    that are null or hold a null or non-finite component take no part. Of query rows that
    repeat an id, one is searched for; as candidates, repeated rows count each.
    """
    numbers = stored(quantise(vectors, vec_id, vector), "search-vectors")
    blocks = stored(build_blocks(numbers), "search-blocks")
    queries = numbers.where(is_query).withColumnRenamed("vec_id", "query_id").dropDuplicates(["query_id"])
    queries = stored(queries, "search-queries")
    parts = max(1, -(-queries.count() // QUERY_GROUP))
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")
    entry = F.struct("query_id", "weights")
    groups = queries.groupBy(part).agg(F.collect_list(entry).alias("q"))
    groups = groups.select(F.col("q.query_id").alias("ids"), F.col("q.weights").alias("weights"))
    turn = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("bound"), "block"))
    plan = stored(block_bounds(groups, blocks).withColumn("turn", turn), "search-plan")

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best, last, limit, total = None, 0, 1, plan.agg(F.max("turn")).first()[0] or 0
    while best is None or last < total:
        due = plan.where((F.col("turn") > last) & (F.col("turn") <= limit))
        if best is None:
            due = due.withColumn("least", F.lit(-(2**63)).cast("bigint"))
        else:
            reached = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
            due = due.join(reached, "query_id", "left").withColumn(
                "least", F.coalesce("kth", F.lit(-(2**63)).cast("bigint"))
            )
        due = due.where(F.col("bound") >= F.col("least")).join(queries, "query_id")
        entry = F.struct("query_id", "weights", "least")
        pairs = due.groupBy("block", part).agg(F.collect_list(entry).alias("q")).select(
            "block",
            F.col("q.query_id").alias("query_ids"),
            F.col("q.weights").alias("weights"),
            F.col("q.least").alias("least"),
        )
        found = score_blocks(pairs, blocks, k)
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", place).where(F.col("rank") <= k), "search-best")
        last, limit = limit, limit * ROUND_GROWTH
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(embeddings, F.col("vec_id") % 100 == 0)
