"""Page-view analytics over a message topic, in batch and as streams.

Messages carry ``ts \\t uid \\t url \\t title \\t ua`` as UTF-8 bytes. Decoding
is one projection shared by batch and stream jobs, so a stream's final
snapshot equals the batch result over the same messages.

Exact distinct visitors in a stream are kept as one state row per
(group, visitor), never as one growing set per group. Only a visitor's first
view of a group leaves that state, so a micro-batch costs as much as its new
messages. Estimated visitors use HyperLogLog++ state, which has a fixed size
per group.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import field
from kestrel.functions.time import epoch_seconds_to_timestamp
from kestrel.functions.url import label_zone, url_host
from kestrel.operators.relational import estimated_distinct, top_k, top_k_per_group, traffic_stats
from kestrel.session import run_folder
from kestrel.sinks.files import write_side_output
from kestrel.sources.lines import table_path
from kestrel.sources.topic import read_topic, read_topic_batch
from kestrel.streaming.runner import run_stream

log = logging.getLogger(__name__)

VIEW_FIELDS = ("ts", "uid", "url", "title", "ua")
MESSAGE_KEY = ("partition", "offset")


# ---------------------------------------------------------------- decoding


def _fields(messages: DataFrame, carry: Sequence[str]) -> DataFrame:
    parts = F.split(F.col("value").cast("string"), "\t")
    return messages.select(
        *carry,
        F.col("value").isNull().alias("_no_value"),
        F.size(parts).alias("_n_fields"),
        *[field(parts, i).alias(name) for i, name in enumerate(VIEW_FIELDS)],
    )


def decode_views(messages: DataFrame, carry: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """(ts, uid, url, title, ua, event_time, domain, zone) per message, after the columns to carry over."""
    f = _fields(messages, carry)
    domain = url_host(F.col("url"))
    return f.select(
        *carry,
        *VIEW_FIELDS,
        epoch_seconds_to_timestamp(F.col("ts")).alias("event_time"),
        domain.alias("domain"),
        label_zone(domain).alias("zone"),
    )


def message_fault() -> Column:
    """Why a message cannot be used (no value, fields, usable time or URL), NULL for good ones."""
    return (
        F.when(F.col("_no_value"), F.lit("no value"))
        .when(F.col("_n_fields") < 5, F.lit("short"))
        .when(epoch_seconds_to_timestamp(F.col("ts")).isNull(), F.lit("bad time"))
        .when(url_host(F.col("url")).isNull(), F.lit("bad url"))
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """(partition, offset, reason) of the messages that cannot be used."""
    faults = _fields(messages, MESSAGE_KEY).select(*MESSAGE_KEY, message_fault().alias("reason"))
    return faults.where(F.col("reason").isNotNull())


def good_messages(messages: DataFrame) -> DataFrame:
    """The messages that can be used, unchanged."""
    faults = _fields(messages, messages.columns).withColumn("_fault", message_fault())
    return faults.where(F.col("_fault").isNull()).select(messages.columns)


# ---------------------------------------------------------------- traffic measures


def exact_traffic(views: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """(keys, view, unique) with exact distinct visitors; NULL uids count as views only.

    Views and first views of a visitor are counted as two kinds of rows in one aggregation.
    """
    keyed = views.select(*keys, F.col("uid"))
    firsts = keyed.where(F.col("uid").isNotNull()).dropDuplicates()
    every = keyed.withColumn("_view", F.lit(1)).withColumn("_first", F.lit(0))
    rows = every.unionByName(firsts.withColumn("_view", F.lit(0)).withColumn("_first", F.lit(1)))
    return rows.groupBy(*keyed.columns[:-1]).agg(F.sum("_view").alias("view"), F.sum("_first").alias("unique"))


def first_windows(df: DataFrame, n: int | None = 20) -> DataFrame:
    """Orders by window start, views descending, zone; keeps the first n rows."""
    if n is None:
        return df
    return top_k(df, [F.col("window.start"), F.desc("view"), F.asc("zone")], n)


def top_domains(df: DataFrame, k: int = 10) -> DataFrame:
    """The k domains with most views; ties by domain ascending with NULL last."""
    return top_k(df, [F.desc("view"), F.asc_nulls_last("domain")], k)


# ---------------------------------------------------------------- batch entry points


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_batch(spark, table_path(data_dir, "view_messages"))


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_views(_messages(spark, data_dir))


def decode_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page-view message decoded into fields, event time, host and zone."""
    return _views(spark, data_dir)


def quarantine_bad_view_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the bad messages with their reason to their own folder and returns them."""
    path = target or run_folder(spark, "bad_view_messages")
    rejected = write_side_output(bad_messages(_messages(spark, data_dir)), path)
    log.info("quarantined %d page-view messages into %s", rejected, path)
    return spark.read.parquet(path)


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and exact unique visitors per host."""
    return traffic_stats(_views(spark, data_dir), ["domain"], exact=True)


def approx_visitors_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and estimated unique visitors per host."""
    return traffic_stats(_views(spark, data_dir), ["domain"])


def top_domains_per_minute(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most viewed hosts of every one-minute event-time window."""
    views = _views(spark, data_dir).where(F.col("event_time").isNotNull() & F.col("domain").isNotNull())
    per_minute = views.groupBy(F.window("event_time", "1 minute").start.alias("window_start"), "domain").agg(
        F.count(F.lit(1)).alias("view")
    )
    top = top_k_per_group(per_minute, ["window_start"], [F.desc("view"), F.asc("domain")], k, rank="rank")
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "domain", "view")


# ---------------------------------------------------------------- stream entry points


@dataclass(frozen=True)
class StreamJob:
    """Where a stream job reads, and where and how long it runs.

    With ``folder`` the job keeps its snapshots and checkpoint there, and a later call with
    the same folder goes on where this one stopped. Messages come from ``brokers`` if given,
    else from the stored topic. Without an ``interval`` the job handles what is available
    and stops; with one it runs until ``timeout`` seconds pass, or for ever.
    ``files_per_batch`` cuts a stored topic into several micro-batches.
    """

    folder: str | None = None
    brokers: str | None = None
    topic: str = "page_views"
    starting_offsets: str = "earliest"
    interval: str | None = None
    timeout: float | None = None
    console: bool = False
    files_per_batch: int | None = None


ONCE = StreamJob()


def stream_messages(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    """The topic as a stream, from the job's brokers or the stored topic."""
    # as a pattern, the path may be one file or a folder of files
    return read_topic(
        spark,
        folder=f"{data_dir.rstrip('/')}/{{view_messages.parquet}}",
        brokers=job.brokers,
        topic=job.topic,
        starting_offsets=job.starting_offsets,
        max_files_per_trigger=job.files_per_batch,
    )


def stream_views(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    """The topic as a stream of decoded page views."""
    return decode_views(stream_messages(spark, data_dir, job))


def run_job(
    stream: DataFrame, name: str, finish, job: StreamJob, output_mode: str = "complete", keys: Sequence[str] = ()
) -> DataFrame:
    """Runs a stream where and as long as ``job`` says, and returns its result."""
    base = (job.folder or run_folder(stream.sparkSession, name)).rstrip("/")
    run = run_stream(
        stream,
        f"{base}/snapshots",
        f"{base}/checkpoint",
        finish,
        output_mode=output_mode,
        keys=keys,
        once=job.interval is None,
        interval=job.interval or "0 seconds",
        timeout=job.timeout,
        console=job.console,
    )
    return run.result()


def stream_top_domains_from(views: DataFrame, k: int = 10, exact: bool = False):
    """The stateful part and the per-batch finish of the running top-domains job."""
    if exact:
        return exact_traffic(views, [F.col("domain")]), lambda b: top_domains(b, k)
    return traffic_stats(views, ["domain"]), lambda b: top_domains(b, k)


def stream_zone_windows_from(
    views: DataFrame, n: int | None = 20, exact: bool = False, size: str = "2 seconds", slide: str = "1 second"
):
    """The stateful part and finish of the sliding-window zone job."""
    timed = views.where(F.col("event_time").isNotNull())
    window = F.window(F.col("event_time"), size, slide).alias("window")
    if exact:
        return exact_traffic(timed, [window, F.col("zone")]), lambda b: first_windows(b, n)
    return traffic_stats(timed, [window, F.col("zone")]), lambda b: first_windows(b, n)


def stream_top_domains(spark: SparkSession, data_dir: str, k: int = 10, job: StreamJob = ONCE) -> DataFrame:
    """Final snapshot of the running top-k hosts with estimated unique visitors."""
    state, finish = stream_top_domains_from(stream_views(spark, data_dir, job), k)
    return run_job(state, "stream_top_domains", finish, job)


def stream_top_domains_exact(spark: SparkSession, data_dir: str, k: int = 10, job: StreamJob = ONCE) -> DataFrame:
    """Final snapshot of the running top-k hosts with exact unique visitors."""
    state, finish = stream_top_domains_from(stream_views(spark, data_dir, job), k, exact=True)
    return run_job(state, "stream_top_domains_exact", finish, job)


def stream_zone_windows(spark: SparkSession, data_dir: str, n: int = 20, job: StreamJob = ONCE) -> DataFrame:
    """Final snapshot of the first n sliding-window zone rows, estimated visitors."""
    state, finish = stream_zone_windows_from(stream_views(spark, data_dir, job), n)
    return run_job(state, "stream_zone_windows", finish, job)


def stream_zone_windows_full(spark: SparkSession, data_dir: str, job: StreamJob = ONCE) -> DataFrame:
    """Final snapshot of every sliding-window zone row with exact visitors."""
    state, finish = stream_zone_windows_from(stream_views(spark, data_dir, job), None, exact=True)
    return run_job(state, "stream_zone_windows_full", finish, job)


def stream_running_zone_totals(spark: SparkSession, data_dir: str, job: StreamJob = ONCE) -> DataFrame:
    """Final snapshot of running views and exact visitors per zone."""
    views = stream_views(spark, data_dir, job)
    totals = exact_traffic(views, [F.col("zone")])
    return run_job(totals, "stream_running_zone_totals", lambda b: b.orderBy("zone"), job)


def zone_minute_traffic(spark: SparkSession, data_dir: str, job: StreamJob = ONCE) -> DataFrame:
    """Views and exact visitors per zone in tumbling one-minute windows, from a stream."""
    views = stream_views(spark, data_dir, job).where(F.col("event_time").isNotNull())
    traffic = exact_traffic(views, [F.window("event_time", "1 minute").start.alias("window_start"), F.col("zone")])
    return run_job(traffic, "zone_minute_traffic", lambda b: b.orderBy("window_start", "zone"), job)


def stream_zone_windows_watermarked(
    spark: SparkSession,
    data_dir: str,
    delay: str = "10 minutes",
    size: str = "2 seconds",
    slide: str = "1 second",
    job: StreamJob = ONCE,
) -> DataFrame:
    """Sliding-window zone traffic with bounded state.

    An event-time watermark ``delay`` behind the latest event closes windows:
    a window is emitted once, when the watermark passes its end, and its state
    is dropped; messages older than the watermark are dropped. Windows still
    open when the stream stops are not in the result. The watermark moves between
    micro-batches, so a run of a single one drops nothing.
    """
    views = stream_views(spark, data_dir, job).where(F.col("event_time").isNotNull())
    windowed = views.withWatermark("event_time", delay).groupBy(
        F.window(F.col("event_time"), size, slide).alias("window"), F.col("zone")
    )
    state = windowed.agg(F.count(F.lit(1)).alias("view"), estimated_distinct("uid").alias("unique"))
    return run_job(state, "stream_zone_windows_watermarked", lambda b: b, job, output_mode="append")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw ``view_messages`` view. The host is taken with
# a pattern for absolute URLs with an ASCII host name (user info and port
# dropped); URLs with white space or characters a URI may not hold give NULL.

_HOST_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@\s]*@)?"
    r"([A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?)(?::[0-9]*)?(?:[/?#][^\s\"<>\\^`{|}]*)?$"
)

DECODED_VIEWS_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", string_split(decode(value), chr(9)) AS f FROM view_messages
), d AS (
  SELECT "partition", "offset", f[1] AS ts, f[2] AS uid, f[3] AS url, f[4] AS title, f[5] AS ua FROM m
)
SELECT "partition", "offset", ts, uid, url, title, ua,
  CASE WHEN regexp_full_match(ts, '[0-9]+(\\.[0-9]+)?')
        AND TRY_CAST(split_part(ts, '.', 1) AS BIGINT) <= 9223372036853
       THEN make_timestamp(CAST(split_part(ts, '.', 1) AS BIGINT) * 1000000) END AS event_time,
  CASE WHEN regexp_matches(url, '{_HOST_PATTERN}') THEN regexp_extract(url, '{_HOST_PATTERN}', 1) END AS domain,
  CASE WHEN regexp_matches(url, '{_HOST_PATTERN}') AND ends_with(regexp_extract(url, '{_HOST_PATTERN}', 1), '.ru')
       THEN 'ru' ELSE 'not ru' END AS zone
FROM d
"""

DOMAIN_TRAFFIC_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL})
SELECT domain, count(*)::BIGINT AS view, count(DISTINCT uid)::BIGINT AS "unique" FROM v GROUP BY domain
"""

STREAM_TOP_DOMAINS_EXACT_SQL = DOMAIN_TRAFFIC_SQL.replace("GROUP BY domain", "GROUP BY domain ORDER BY view DESC, domain ASC NULLS LAST LIMIT 10")

STREAM_RUNNING_ZONE_TOTALS_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL})
SELECT zone, count(*)::BIGINT AS view, count(DISTINCT uid)::BIGINT AS "unique" FROM v GROUP BY zone
"""

ZONE_MINUTE_TRAFFIC_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL})
SELECT date_trunc('minute', event_time) AS window_start, zone, count(*)::BIGINT AS view,
       count(DISTINCT uid)::BIGINT AS "unique"
FROM v WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

TOP_DOMAINS_PER_MINUTE_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL}),
c AS (SELECT date_trunc('minute', event_time) AS window_start, domain, count(*)::BIGINT AS view
      FROM v WHERE event_time IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2),
r AS (SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY view DESC, domain ASC)::INTEGER AS rank,
             domain, view FROM c)
SELECT window_start, rank, domain, view FROM r WHERE rank <= 3
"""

STREAM_ZONE_WINDOWS_FULL_SQL = f"""
WITH v AS ({DECODED_VIEWS_SQL}),
w AS (SELECT unnest([event_time - INTERVAL 1 SECOND, event_time]) AS start, zone, uid FROM v WHERE event_time IS NOT NULL)
SELECT {{'start': start, 'end': start + INTERVAL 2 SECOND}} AS "window", zone, count(*)::BIGINT AS view,
       count(DISTINCT uid)::BIGINT AS "unique"
FROM w GROUP BY start, zone
"""

BAD_VIEW_MESSAGES_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", value, string_split(decode(value), chr(9)) AS f FROM view_messages
)
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
    CASE WHEN value IS NULL THEN 'no value'
         WHEN len(f) < 5 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]+(\\.[0-9]+)?')
                  AND TRY_CAST(split_part(f[1], '.', 1) AS BIGINT) <= 9223372036853, false) THEN 'bad time'
         WHEN NOT regexp_matches(f[3], '{_HOST_PATTERN}') THEN 'bad url' END AS reason
  FROM m
) WHERE reason IS NOT NULL
"""
