"""Groups of vertices that can reach each other, and triangles, in a graph of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators.links import distinct_links
from kestrel.session import stored


def _ends(links: DataFrame) -> DataFrame:
    """(vertex, links_out, links_in) of every end of a link."""
    out = links.select(F.col("src").alias("vertex"), F.lit(1).alias("links_out"), F.lit(0).alias("links_in"))
    into = links.select(F.col("dst").alias("vertex"), F.lit(0).alias("links_out"), F.lit(1).alias("links_in"))
    return out.unionByName(into).groupBy("vertex").agg(
        F.sum("links_out").alias("links_out"), F.sum("links_in").alias("links_in")
    )


def strongest_labels(links: DataFrame) -> DataFrame:
    """(vertex, before, after): the strongest label that reaches a vertex, and that it reaches.

    Every vertex is labelled with itself; one with many links in and out is strong. Labels spread
    along the links, and against them, until nothing changes; only vertices with a new label
    pass it on. Every step is stored, so a lost executor costs at most one step.
    """
    label = F.struct((F.col("links_out") * F.col("links_in")).alias("strength"), "vertex")
    labels = _ends(links).select("vertex", label.alias("before"), label.alias("after"), F.lit(True).alias("new"))
    labels, changed = stored(labels, "labels"), True
    while changed:
        news = labels.where("new")
        ahead = links.join(news, links.src == news.vertex).select(F.col("dst").alias("vertex"), "before")
        back = links.join(news, links.dst == news.vertex).select(F.col("src").alias("vertex"), "after")
        told = labels.withColumns({"old_before": F.col("before"), "old_after": F.col("after")}).drop("new")
        told = told.unionByName(ahead, allowMissingColumns=True).unionByName(back, allowMissingColumns=True)
        best = told.groupBy("vertex").agg(*(F.max(c).alias(c) for c in ("before", "after", "old_before", "old_after")))
        new = (F.col("before") != F.col("old_before")) | (F.col("after") != F.col("old_after"))
        seen = Observation()
        step = best.select("vertex", "before", "after", new.alias("new")).observe(seen, F.max("new").alias("new"))
        labels = stored(step, "labels")
        changed = seen.get["new"]
    return labels.select("vertex", "before", "after")


def reachable_groups(edges: DataFrame) -> DataFrame:
    """(vertex, group, size): vertices are in one group if each can be reached from the other.

    ``group`` is the first vertex of the group in code point order. If the strongest label
    that reaches a vertex is also the strongest that it reaches, the vertex and the label's owner reach
    each other. All others go on among themselves: vertices of a group share both labels, so
    links between different labels are dropped. A vertex without such a link left is alone.
    """
    every = stored(distinct_links(edges), "links")
    links, found = every.where(F.col("src") != F.col("dst")), []
    while not links.isEmpty():
        labels = strongest_labels(links)
        met = F.col("before") == F.col("after")
        found.append(labels.where(met).select("vertex", F.col("before.vertex").alias("owner")))
        rest = labels.where(~met)
        ends = [
            rest.select(F.col("vertex").alias(end), F.col("before").alias(f"{end}_before"), F.col("after").alias(f"{end}_after"))
            for end in ("src", "dst")
        ]
        both = links.join(ends[0], "src").join(ends[1], "dst")
        same = (F.col("src_before") == F.col("dst_before")) & (F.col("src_after") == F.col("dst_after"))
        links = stored(both.where(same).select("src", "dst"), "links")
    vertices = _ends(every).select("vertex")
    if not found:
        return vertices.select("vertex", F.col("vertex").alias("group"), F.lit(1).cast("bigint").alias("size"))
    owners = vertices.join(reduce(DataFrame.unionByName, found), "vertex", "left")
    owners = stored(owners.select("vertex", F.coalesce("owner", "vertex").alias("owner")), "group_owners")
    groups = owners.groupBy("owner").agg(F.min("vertex").alias("group"), F.count("*").alias("size"))
    return owners.join(groups, "owner").select("vertex", "group", "size")


def count_triangles(edges: DataFrame) -> DataFrame:
    """(vertex, neighbours, triangles) of every vertex, whatever way its links point.

    Each link is turned to the end with more neighbours, so even a hub has few links that lead
    on, and each triangle is found once, from the end that both other links leave.
    """
    links = distinct_links(edges)
    pairs = links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    pairs = stored(pairs.where(F.col("a") != F.col("b")), "neighbours")
    sides = pairs.select(F.explode(F.array("a", "b")).alias("vertex"))
    degrees = stored(sides.groupBy("vertex").agg(F.count("*").alias("neighbours")), "degrees")
    for end in ("a", "b"):
        rank = F.struct("neighbours", "vertex").alias(f"{end}_rank")
        pairs = pairs.join(degrees.select(F.col("vertex").alias(end), rank), end)
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    turned = stored(pairs.select(low["vertex"].alias("low"), high["vertex"].alias("high"), high.alias("rank")), "turned")
    one = turned.select("low", F.col("high").alias("middle"), F.col("rank").alias("middle_rank"))
    two = turned.select("low", F.col("high").alias("last"), F.col("rank").alias("last_rank"))
    open_ = one.join(two, "low").where(F.col("middle_rank") < F.col("last_rank")).select("low", "middle", "last")
    closing = turned.select(F.col("low").alias("middle"), F.col("high").alias("last"))
    corners = open_.join(closing, ["middle", "last"]).select(F.explode(F.array("low", "middle", "last")).alias("vertex"))
    counts = corners.groupBy("vertex").agg(F.count("*").alias("triangles"))
    vertices = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return (
        vertices.join(degrees, "vertex", "left")
        .join(counts, "vertex", "left")
        .fillna(0, ["neighbours", "triangles"])
        .select("vertex", "neighbours", "triangles")
    )
