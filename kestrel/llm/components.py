"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (else its smaller) neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    side = both.where("b > a") if large else both.where("b < a")
    joined = side.join(least, "a")
    linked = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        linked = linked.unionByName(joined.select("a", F.col("low").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) but the smallest of each component, with that smallest node.

    Alternates large-star and small-star steps until nothing changes, which takes a number of
    rounds that grows with the logarithm of the component sizes. Returns (a, b), one row per a.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
        edges = stored(_star(_star(edges, large=True), large=False), "links")
