"""Visits: page views of one visitor without a long pause between them.

Views are first reduced to short blocks of time per visitor. A block is no longer than the
pause that ends a visit, so all of its views belong to the same visit, and only blocks need
to be put in order. A visitor with very many views costs no more than one that is always active.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.clickstream import DECODED_VIEWS_SQL, decode_views
from kestrel.session import stored
from kestrel.sources.lines import table_path
from kestrel.sources.topic import read_topic_batch

GAP_SECONDS = 30 * 60
#: Moves are looked up inside blocks of this length, so that a busy visitor is split over tasks.
BLOCK_SECONDS = 60
#: Ends of the domains that visits are followed through.
FUNNEL_STEPS = ("www.zarnovik.ru", ".com", ".org")


def usable_views(views: DataFrame) -> DataFrame:
    """Views with a time and a visitor."""
    return views.where(F.col("event_time").isNotNull() & (F.col("uid") != ""))


def _block(seconds: int) -> Column:
    return F.floor(F.unix_seconds("event_time") / seconds).alias("block")


def number_visits(blocks: DataFrame, gap: int) -> DataFrame:
    """Adds ``visit``, which counts up within a visitor, to blocks with ``first`` and ``last`` view times.

    Several rows of one block share its visit: they are less than ``gap`` seconds apart.
    """
    earlier = Window.partitionBy("uid").orderBy("block", "first")
    before = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_seconds("first") - F.unix_seconds(before)
    new = F.when(pause >= gap, 1).otherwise(0)
    rows = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return blocks.withColumn("new", new).withColumn("visit", F.sum("new").over(rows)).drop("new")


def sessions(views: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """(uid, session_start, session_end, views, domains) of every visit."""
    blocks = usable_views(views).groupBy("uid", _block(gap), "domain").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("views")
    )
    visits = number_visits(blocks, gap).groupBy("uid", "visit").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("views").alias("views"),
        F.count_distinct("domain").alias("domains"),
    )
    return visits.drop("visit")


def transitions(views: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """(from_domain, to_domain, moves, visitors) between neighbouring views of a visit.

    Views without a domain hold a visit together but are no stop on the way. Moves inside a
    block are found there; the others lead from a block's last domain to the next one's first.
    """
    order = ["event_time", "timestamp", "partition", "offset"]
    views = usable_views(views).select("uid", _block(min(gap, BLOCK_SECONDS)), *order, "domain")
    inside = (
        views.where(F.col("domain").isNotNull())
        .withColumn("from_domain", F.lag("domain").over(Window.partitionBy("uid", "block").orderBy(*order)))
        .select("uid", "from_domain", F.col("domain").alias("to_domain"))
    )
    stop = F.when(F.col("domain").isNotNull(), F.struct(*order, "domain"))
    blocks = views.groupBy("uid", "block").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.min(stop).getField("domain").alias("to_domain"),
        F.max(stop).getField("domain").alias("leaving"),
    )
    earlier = Window.partitionBy("uid", "visit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    between = number_visits(blocks, gap).select(
        "uid", F.last("leaving", ignorenulls=True).over(earlier).alias("from_domain"), "to_domain"
    )
    moves = inside.unionByName(between).where(F.col("from_domain") != F.col("to_domain"))
    per_visitor = moves.groupBy("from_domain", "to_domain", "uid").agg(F.count("*").alias("moves"))
    return per_visitor.groupBy("from_domain", "to_domain").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("visitors")
    )


def funnel(views: DataFrame, steps: Sequence[str], gap: int = GAP_SECONDS) -> DataFrame:
    """(step, host, sessions, visitors): the visits that reach each of ``steps`` in order.

    A view fits a step if its domain ends with the step's text. A visit reaches a step with its
    first fitting view after the one that reached the step before; others may lie between. Each
    step is one aggregation, so a visit of any length is never put in order as a whole.
    """
    order = ["event_time", "timestamp", "partition", "offset"]
    views = usable_views(views).select("uid", _block(min(gap, BLOCK_SECONDS)), *order, "domain")
    blocks = views.groupBy("uid", "block").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    visits = number_visits(blocks, gap).select("uid", "block", "visit")
    fitting = reduce(or_, (F.col("domain").endswith(step) for step in steps))
    stops = views.where(fitting).join(visits, ["uid", "block"])
    stops = stored(stops.select("uid", "visit", F.struct(*order).alias("at"), "domain"), "funnel_stops")
    counts, reached = [], None
    for number, host in enumerate(steps, 1):
        fits = stops.where(F.col("domain").endswith(host))
        if reached is not None:
            fits = fits.join(reached, ["uid", "visit"]).where(F.col("at") > F.col("reached"))
        reached = stored(fits.groupBy("uid", "visit").agg(F.min("at").alias("reached")), "funnel_step")
        total = reached.agg(F.count("*").alias("sessions"), F.count_distinct("uid").alias("visitors"))
        counts.append(total.select(F.lit(number).alias("step"), F.lit(host).alias("host"), "sessions", "visitors"))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- entry points


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_topic_batch(spark, table_path(data_dir, "view_messages"))
    return decode_views(messages, carry=("partition", "offset", "timestamp"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor's page views grouped into visits separated by half an hour without a view."""
    return sessions(_views(spark, data_dir))


def domain_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which host to which host visitors move within a visit."""
    return transitions(_views(spark, data_dir))


def visit_funnels(spark: SparkSession, data_dir: str, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """How many visits get through a series of hosts in order, and where the others drop out."""
    return funnel(_views(spark, data_dir), steps)


# ---------------------------------------------------------------- reference SQL

_VISITS_SQL = f"""
WITH v AS (
  SELECT d.*, m.timestamp FROM ({DECODED_VIEWS_SQL}) d JOIN view_messages m USING ("partition", "offset")
  WHERE event_time IS NOT NULL AND uid <> ''
), b AS (
  SELECT *, lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) AS before FROM v
), s AS (
  SELECT *, count(*) FILTER (WHERE event_time - before >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY uid ORDER BY event_time) AS visit FROM b
)
"""

VISITOR_SESSIONS_SQL = _VISITS_SQL + """
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS views,
       count(DISTINCT domain)::BIGINT AS domains
FROM s GROUP BY uid, visit
"""

DOMAIN_TRANSITIONS_SQL = _VISITS_SQL + """
, n AS (
  SELECT uid, domain AS to_domain,
         lag(domain) OVER (PARTITION BY uid, visit ORDER BY event_time, timestamp, "partition", "offset") AS from_domain
  FROM s WHERE domain IS NOT NULL
)
SELECT from_domain, to_domain, count(*)::BIGINT AS moves, count(DISTINCT uid)::BIGINT AS visitors
FROM n WHERE from_domain <> to_domain GROUP BY 1, 2
"""

VISIT_FUNNELS_SQL = _VISITS_SQL + """
, n AS (
  SELECT uid, visit, domain,
         row_number() OVER (PARTITION BY uid, visit ORDER BY event_time, timestamp, "partition", "offset") AS place FROM s
), step1 AS (SELECT uid, visit, min(place) AS place FROM n WHERE ends_with(domain, 'www.zarnovik.ru') GROUP BY ALL),
step2 AS (SELECT uid, visit, min(n.place) AS place FROM n JOIN step1 USING (uid, visit) WHERE n.place > step1.place AND ends_with(domain, '.com') GROUP BY ALL),
step3 AS (SELECT uid, visit, min(n.place) AS place FROM n JOIN step2 USING (uid, visit) WHERE n.place > step2.place AND ends_with(domain, '.org') GROUP BY ALL)
SELECT 1 AS step, 'www.zarnovik.ru' AS host, count(*)::BIGINT AS sessions, count(DISTINCT uid)::BIGINT AS visitors FROM step1
UNION ALL SELECT 2, '.com', count(*), count(DISTINCT uid) FROM step2
UNION ALL SELECT 3, '.org', count(*), count(DISTINCT uid) FROM step3
"""
