"""How deep a vertex sits in the densely linked part of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from kestrel.operators.links import distinct_links
from kestrel.session import stored


def core_numbers(edges: DataFrame) -> DataFrame:
    """(vertex, core): the largest k so that a vertex has k neighbours in a group where all have k.

    Links count whatever way they point; a vertex linked to itself alone has core 0. Every vertex
    starts with its number of neighbours, then takes the largest k for which k neighbours claim
    at least k, until no claim falls. A hub's neighbours are first counted per claim, so its
    links are never put in order. Each step is stored, so a lost executor costs at most one;
    a long chain of vertices takes as many steps as half its length.
    """
    links = distinct_links(edges)
    ways = links.where(F.col("src") != F.col("dst")).select(
        F.explode(F.array(F.struct(F.col("src").alias("vertex"), F.col("dst").alias("neighbour")),
                          F.struct(F.col("dst").alias("vertex"), F.col("src").alias("neighbour")))).alias("way")
    )
    ways = stored(ways.select("way.*").distinct(), "neighbours")
    step, before = ways.groupBy("vertex").agg(F.count("*").alias("core")), None
    falling = Window.partitionBy("vertex").orderBy(F.desc("core"))
    while True:
        seen = Observation()
        cores = stored(step.observe(seen, F.sum("core").alias("total")), "cores")
        total = seen.get["total"]
        if total == before:  # claims only fall, so none has changed
            break
        before = total
        claims = cores.select(F.col("vertex").alias("neighbour"), "core")
        heard = ways.join(claims, "neighbour").groupBy("vertex", "core").agg(F.count("*").alias("claims"))
        backed = F.least("core", F.sum("claims").over(falling))
        step = heard.select("vertex", backed.alias("core")).groupBy("vertex").agg(F.max("core").alias("core"))
    vertices = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return vertices.join(cores, "vertex", "left").fillna(0, ["core"])
