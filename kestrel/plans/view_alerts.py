"""What is worth noticing in the page-view stream while it runs: surging hosts and quick returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.clickstream import DECODED_VIEWS_SQL, ONCE, StreamJob, run_job, stream_views

#: Minutes before a surge that say how many views a host usually gets.
USUAL_MINUTES = 10
#: How soon after an earlier view another one of the same host is a quick return.
RETURN_SECONDS = 10 * 60


def minute_counts(views: DataFrame, minutes: int = USUAL_MINUTES) -> DataFrame:
    """(domain, minute, view, before): a host's views in a minute and in those just before it.

    Every view counts in its own minute and, as an earlier one, in the minutes that follow. So
    both figures come from one aggregation, which late views correct and which a stream can
    keep without looking back. ``minute`` counts from 1970, UTC; some minutes have no view.
    """
    usable = views.where(F.col("event_time").isNotNull() & F.col("domain").isNotNull())
    own = F.floor(F.unix_seconds("event_time") / 60)
    spread = usable.select("domain", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(minutes))).alias("later"))
    return spread.groupBy("domain", (F.col("own") + F.col("later")).alias("minute")).agg(
        F.count_if(F.col("later") == 0).alias("view"), F.count_if(F.col("later") > 0).alias("before")
    )


def judge_minutes(counts: DataFrame, factor: float, minimum: int, minutes: int = USUAL_MINUTES) -> DataFrame:
    """(domain, window_start, view, usual, surge) of the minutes with at least ``minimum`` views.

    Views never become fewer, so a minute below ``minimum`` has never been reported as a surge.
    """
    return counts.where(F.col("view") >= max(minimum, 1)).select(
        "domain",
        F.timestamp_seconds(F.col("minute") * 60).alias("window_start"),
        "view",
        (F.col("before") / minutes).alias("usual"),
        (F.col("view") * minutes >= F.col("before") * factor).alias("surge"),
    )


def stream_host_surges(
    spark: SparkSession, data_dir: str, factor: float = 2, minimum: int = 10, job: StreamJob = ONCE
) -> DataFrame:
    """Minutes in which a host gets at least ``factor`` times its mean of the ten minutes before.

    After each micro-batch the job writes the minutes that it has changed, with ``surge`` false
    where late views take a report back. The result holds the surges by the newest word on
    each minute. Late views always count, so no state is dropped.
    """
    counts = minute_counts(stream_views(spark, data_dir, job))
    judged = run_job(
        counts,
        "stream_host_surges",
        lambda changed: judge_minutes(changed, factor, minimum),
        job,
        output_mode="update",
        keys=["domain", "window_start"],
    )
    return judged.where("surge").drop("surge")


def quick_returns(views: DataFrame, within: int = RETURN_SECONDS, delay: str = "10 minutes") -> DataFrame:
    """Views of a host by a visitor who also viewed it at most ``within`` seconds earlier.

    A view in the same second is not an earlier one. In a stream, views that come ``delay``
    after newer ones may be left out, and older state is dropped. Views meet
    in blocks of ``within`` seconds, an earlier one in its own block and the next, and count there once a
    second; so one very busy visitor costs no more a view than any other.
    """
    usable = views.where(F.col("event_time").isNotNull() & F.col("domain").isNotNull() & (F.col("uid") != ""))
    usable = usable.select("partition", "offset", "uid", "domain", "event_time").withWatermark("event_time", delay)
    block = F.floor(F.unix_seconds("event_time") / within)
    seen = usable.dropDuplicates(["uid", "domain", "event_time"]).select(
        F.col("uid").alias("seen_uid"),
        F.col("domain").alias("seen_domain"),
        F.col("event_time").alias("seen_time"),
        F.explode(F.array(block, block + 1)).alias("seen_block"),
    )
    back = usable.withColumn("block", block)
    same = (F.col("uid") == F.col("seen_uid")) & (F.col("domain") == F.col("seen_domain"))
    soon = (F.col("seen_time") < F.col("event_time")) & (
        F.col("seen_time") >= F.col("event_time") - F.expr(f"INTERVAL {within} SECONDS")
    )
    return back.join(seen, same & (F.col("block") == F.col("seen_block")) & soon, "left_semi").drop("block")


def stream_quick_returns(spark: SparkSession, data_dir: str, job: StreamJob = ONCE) -> DataFrame:
    """Every view that brings a visitor back to a host within ten minutes, reported as it happens."""
    returns = quick_returns(stream_views(spark, data_dir, job))
    return run_job(returns, "stream_quick_returns", lambda batch: batch, job, output_mode="append")


# ---------------------------------------------------------------- reference SQL

HOST_SURGES_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL}),
c AS (SELECT domain, date_trunc('minute', event_time) AS window_start, count(*)::BIGINT AS view
      FROM v WHERE event_time IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2),
u AS (SELECT a.domain, a.window_start, a.view, coalesce(sum(b.view), 0) / 10.0 AS usual
      FROM c a LEFT JOIN c b ON a.domain = b.domain AND b.window_start < a.window_start
       AND b.window_start >= a.window_start - INTERVAL 10 MINUTE GROUP BY 1, 2, 3)
SELECT domain, window_start, view, usual::DOUBLE AS usual FROM u WHERE view >= 10 AND view >= 2 * usual
"""

QUICK_RETURNS_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL})
SELECT "partition", "offset", uid, domain, event_time FROM v WHERE uid <> '' AND EXISTS (
  SELECT 1 FROM v b WHERE b.uid = v.uid AND b.domain = v.domain
   AND b.event_time < v.event_time AND b.event_time >= v.event_time - INTERVAL 10 MINUTE)
"""
