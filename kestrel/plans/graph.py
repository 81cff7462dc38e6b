"""Reachability and hop distances on a directed link graph read from a tab-separated edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.connectivity import count_triangles, reachable_groups
from kestrel.operators.cores import core_numbers
from kestrel.operators.graph import breadth_first
from kestrel.operators.links import rank_by_links, suggest_by_common_links
from kestrel.sources.edges import parse_edges
from kestrel.sources.lines import read_lines, table_path


# ---------------------------------------------------------------- DataFrame jobs


def path_length(edges: DataFrame, source: str, target: str, max_hops: int | None = None) -> DataFrame:
    """One row: the fewest directed hops from source to target, NULL when unreachable."""
    spark = edges.sparkSession
    found = breadth_first(edges, source, target=target, max_hops=max_hops).found_at
    return spark.range(1).select(F.lit(found).cast("int").alias("distance"))


def distances_from(edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """(node, distance) for every vertex reachable from source, the source at 0."""
    return breadth_first(edges, source, max_hops=max_hops).distances()


def reachability(edges: DataFrame, source: str, target: str) -> DataFrame:
    """One row: whether target can be reached from source (always when they are equal)."""
    spark = edges.sparkSession
    found = breadth_first(edges, source, target=target).found_at
    return spark.range(1).select(F.lit(found is not None).alias("reachable"))


def degree_table(edges: DataFrame) -> DataFrame:
    """(vertex, out_degree, in_degree) over distinct edges; a self-loop adds one to both."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
    out_deg = e.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("in_degree"))
    joined = out_deg.join(in_deg, "vertex", "full_outer")
    return joined.select(
        "vertex",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
    )


# ---------------------------------------------------------------- entry points


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(read_lines(spark, table_path(data_dir, "link_lines")))


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge list as (src, dst) text columns."""
    return _edges(spark, data_dir)


def shortest_path_length(spark: SparkSession, data_dir: str, source: str = "34", target: str = "12") -> DataFrame:
    """Fewest directed hops from ``source`` to ``target``."""
    return path_length(_edges(spark, data_dir), source, target)


def hop_distances(spark: SparkSession, data_dir: str, source: str = "34") -> DataFrame:
    """Breadth-first distance of every vertex reachable from ``source``."""
    return distances_from(_edges(spark, data_dir), source)


def reach_profile(spark: SparkSession, data_dir: str, source: str = "34") -> DataFrame:
    """Number of vertices at each hop distance from ``source``."""
    dist = distances_from(_edges(spark, data_dir), source)
    return dist.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices")).orderBy("distance")


def is_reachable(spark: SparkSession, data_dir: str, source: str = "34", target: str = "12") -> DataFrame:
    """Whether ``target`` can be reached from ``source``."""
    return reachability(_edges(spark, data_dir), source, target)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degree of every vertex."""
    return degree_table(_edges(spark, data_dir))


def rank_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every vertex, by the importance of those that link to it."""
    return rank_by_links(_edges(spark, data_dir))


def suggest_links(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k vertices that most of a vertex's link targets link to, and it does not."""
    return suggest_by_common_links(_edges(spark, data_dir), k)


def strongly_connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the graph into groups of vertices that can all reach each other."""
    return reachable_groups(_edges(spark, data_dir))


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every vertex, and how many pairs of them are linked to each other."""
    return count_triangles(_edges(spark, data_dir))


def vertex_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How densely linked the surroundings of every vertex are: the deepest core that it belongs to."""
    return core_numbers(_edges(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw ``link_lines`` view. Distances come from a
# recursive walk bounded by the number of vertices, then the least per vertex.

EDGES_SQL = r"""
SELECT string_split(line, chr(9))[1] AS src, string_split(line, chr(9))[2] AS dst
FROM link_lines WHERE line <> ''
"""

_REACH_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL
),
n AS (SELECT count(*) AS v FROM (SELECT src FROM e UNION SELECT dst FROM e)),
reach(node, d) AS (
  SELECT '34', 0
  UNION
  SELECT e.dst, r.d + 1 FROM reach r JOIN e ON e.src = r.node WHERE r.d < (SELECT v FROM n)
),
dist AS (SELECT node, min(d)::INTEGER AS distance FROM reach GROUP BY node)
"""

HOP_DISTANCES_SQL = _REACH_SQL + "SELECT node, distance FROM dist"

SHORTEST_PATH_LENGTH_SQL = _REACH_SQL + "SELECT (SELECT distance FROM dist WHERE node = '12') AS distance"

IS_REACHABLE_SQL = _REACH_SQL + "SELECT EXISTS (SELECT 1 FROM dist WHERE node = '12') AS reachable"

REACH_PROFILE_SQL = _REACH_SQL + "SELECT distance, count(*)::BIGINT AS vertices FROM dist GROUP BY distance ORDER BY distance"

VERTEX_DEGREES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL),
o AS (SELECT src AS vertex, count(*) AS out_degree FROM e GROUP BY src),
i AS (SELECT dst AS vertex, count(*) AS in_degree FROM e GROUP BY dst)
SELECT coalesce(o.vertex, i.vertex) AS vertex, coalesce(out_degree, 0)::BIGINT AS out_degree,
       coalesce(in_degree, 0)::BIGINT AS in_degree
FROM o FULL OUTER JOIN i ON o.vertex = i.vertex
"""

STRONGLY_CONNECTED_GROUPS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e),
reach(a, b) AS (SELECT vertex, vertex FROM v UNION SELECT r.a, e.dst FROM reach r JOIN e ON e.src = r.b),
g AS (SELECT x.a AS vertex, min(x.b) AS "group", count(*)::BIGINT AS size FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a)
SELECT vertex, "group", size FROM g
"""

VERTEX_TRIANGLES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL),
n AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
t AS (SELECT x.a AS vertex, count(*) AS triangles FROM n x JOIN n y ON x.a = y.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
d AS (SELECT a AS vertex, count(*) AS neighbours FROM n GROUP BY a)
SELECT vertex, coalesce(neighbours, 0)::BIGINT AS neighbours, coalesce(triangles, 0)::BIGINT AS triangles
FROM (SELECT src AS vertex FROM e UNION SELECT dst FROM e) LEFT JOIN d USING (vertex) LEFT JOIN t USING (vertex)
"""

SUGGEST_LINKS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src <> dst),
c AS (
  SELECT a.src AS vertex, b.dst AS suggested, count(*) AS common FROM e a JOIN e b ON a.dst = b.src
  WHERE a.src <> b.dst GROUP BY 1, 2
), r AS (
  SELECT vertex, row_number() OVER (PARTITION BY vertex ORDER BY common DESC, suggested)::INTEGER AS rank, suggested, common
  FROM c ANTI JOIN e ON e.src = c.vertex AND e.dst = c.suggested
)
SELECT vertex, rank, suggested, common FROM r WHERE rank <= 10
"""
