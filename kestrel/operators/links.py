"""What the links of a directed graph say about its vertices: importance and missing links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators.relational import top_k_per_group
from kestrel.session import stored


def distinct_links(edges: DataFrame) -> DataFrame:
    """(src, dst) once per link with both ends."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()


def rank_by_links(edges: DataFrame, follow: float = 0.85, tolerance: float = 2e-4, max_steps: int = 200) -> DataFrame:
    """(vertex, rank) where a vertex shares ``follow`` of its rank among the vertices it links to.

    The rest of all rank, and that of vertices without links, is spread evenly; ranks sum to 1.
    Steps repeat until no rank changes by more than the share ``tolerance``. Each step is one
    join to the links and one aggregation, stored in the shared folder, so a lost executor
    costs at most one step. Links and ranks meet in a merge join: a broadcast would gather all
    ranks on the driver at every step. An empty graph gives no rows.
    """
    edges = stored(distinct_links(edges), "links")
    ends = edges.select(F.col("src").alias("vertex"), F.lit(1).alias("links")).unionByName(
        edges.select(F.col("dst").alias("vertex"), F.lit(0).alias("links"))
    )
    vertices = stored(ends.groupBy("vertex").agg(F.sum("links").alias("links")), "vertices")
    size, without = vertices.agg(F.count("*"), F.count_if(F.col("links") == 0)).first()
    ranks = vertices.withColumn("rank", F.lit(1.0 / max(size, 1)))
    stuck = without / max(size, 1)
    for _ in range(max_steps if size else 0):
        shares = edges.join(ranks.hint("merge"), edges.src == ranks.vertex).select(
            F.col("dst").alias("vertex"), F.lit(0).alias("links"), F.lit(0.0).alias("rank"),
            (F.col("rank") / F.col("links")).alias("share"),
        )
        gathered = ranks.withColumn("share", F.lit(0.0)).unionByName(shares).groupBy("vertex").agg(
            F.sum("links").alias("links"), F.sum("rank").alias("before"), F.sum("share").alias("share")
        )
        rank = (1 - follow) / size + follow * (F.col("share") + stuck / size)
        seen = Observation()
        step = gathered.withColumn("rank", rank).observe(
            seen,
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("links") == 0, F.col("rank")).otherwise(0.0)).alias("stuck"),
        )
        ranks = stored(step.select("vertex", "links", "rank"), "ranks")
        stuck = seen.get["stuck"]
        if seen.get["change"] <= tolerance:
            break
    return ranks.select("vertex", "rank")


def suggest_by_common_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """(vertex, rank, suggested, common): the k vertices reached over most of a vertex's links.

    Paths of two links are counted per pair of ends. Links that exist already join the same
    aggregation as a mark, which saves a second shuffle of the pairs. The work grows with the
    number of such paths, which hubs make large; the join's partitions can be split.
    """
    links = stored(distinct_links(edges.where(F.col("src") != F.col("dst"))), "links")
    first = links.select(F.col("src").alias("vertex"), F.col("dst").alias("via"))
    second = links.select(F.col("src").alias("via"), F.col("dst").alias("suggested"))
    paths = first.join(second, "via").where(F.col("vertex") != F.col("suggested"))
    pairs = paths.select("vertex", "suggested", F.lit(1).alias("path")).unionByName(
        links.select(F.col("src").alias("vertex"), F.col("dst").alias("suggested"), F.lit(0).alias("path"))
    )
    counted = pairs.groupBy("vertex", "suggested").agg(F.sum("path").alias("common"), F.min("path").alias("missing"))
    top = top_k_per_group(
        counted.where(F.col("missing") == 1), ["vertex"], [F.desc("common"), F.asc("suggested")], k, rank="rank"
    )
    return top.select("vertex", F.col("rank").cast("int").alias("rank"), "suggested", "common")
