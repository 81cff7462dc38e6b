"""Breadth-first search over a directed edge list, one Spark job per hop.

The parsed edges are written once to the session's shared folder. Each hop joins the
frontier to them, keeps the destinations not seen before and writes these as the next
level of one table in the same folder. Reading it back cuts the lineage (the plan does
not grow with the number of hops), survives the loss of executors, and computes each
level exactly once. Spark chooses the joins by the sizes it finds; adaptive execution
splits the partitions of hub vertices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.session import run_folder

_LEVELS = "node string, distance int"


def usable_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(src, dst) with both ends present; self-loops removed (they never shorten a path)."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))


@dataclass
class SearchResult:
    """Vertices with their distances, and the distance of the target if it was reached."""

    reached: DataFrame
    found_at: int | None

    def distances(self) -> DataFrame:
        return self.reached


def breadth_first(
    edges: DataFrame, source: str, target: str | None = None, max_hops: int | None = None
) -> SearchResult:
    """Searches from ``source``; stops when ``target`` is reached, the frontier is empty or at ``max_hops``."""
    spark = edges.sparkSession
    folder = run_folder(spark, "bfs")

    def add_level(nodes: DataFrame, hop: int):
        """Writes a level; its size and whether it holds the target are observed meanwhile."""
        seen = Observation(f"bfs-level-{hop}")
        hit = F.lit(False) if target is None else F.col("node") == F.lit(target)
        observed = nodes.observe(seen, F.count(F.lit(1)).alias("n"), F.max(hit).alias("hit"))
        observed.write.parquet(f"{folder}/levels/distance={hop}")
        return seen.get

    def levels() -> DataFrame:
        return spark.read.schema(_LEVELS).parquet(f"{folder}/levels")

    stats = add_level(spark.range(1).select(F.lit(source).cast("string").alias("node")), 0)
    if stats["hit"] or max_hops == 0:
        return SearchResult(levels(), 0 if stats["hit"] else None)
    usable_edges(edges).write.parquet(f"{folder}/edges")
    graph = spark.read.schema("src string, dst string").parquet(f"{folder}/edges")
    hop = 0
    while stats["n"] and not stats["hit"] and (max_hops is None or hop < max_hops):
        visited = levels()
        front = visited.where(F.col("distance") == hop).select(F.col("node").alias("src"))
        reached = graph.join(front, "src", "left_semi").select(F.col("dst").alias("node")).distinct()
        hop += 1
        stats = add_level(reached.join(visited, "node", "left_anti"), hop)
    return SearchResult(levels(), hop if stats["hit"] else None)
