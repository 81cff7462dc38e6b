"""Lands the page-view stream in a stored table by local hour.

Two stream queries read the topic: one appends usable views to the table, the other appends
unusable messages to the quarantine. Spark's file sink adds each micro-batch exactly once, and
the checkpoints beside the tables let a stopped job go on where it was.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import local_hour
from kestrel.plans.clickstream import (
    BAD_VIEW_MESSAGES_SQL,
    DECODED_VIEWS_SQL,
    ONCE,
    StreamJob,
    bad_messages,
    decode_views,
    good_messages,
    stream_messages,
)
from kestrel.session import run_folder

VIEW_TABLE = (
    "local_hour string, event_time timestamp, uid string, url string, title string, ua string, domain string, zone string"
)
_COLUMNS = [column.split()[0] for column in VIEW_TABLE.split(", ")]


def landed_views(messages: DataFrame, zone: str = "Europe/Moscow") -> DataFrame:
    """One decoded row per distinct usable message, with the hour of the view on the clock of ``zone``.

    On a stream, a digest of every message seen stays in the state, so that a message sent
    again is recognised however late it comes. For state beyond the executors' memory, set
    the session's state store to RocksDB.
    """
    digest = F.sha2("value", 256).alias("digest")
    views = decode_views(good_messages(messages).select("value", digest), carry=["digest"])
    return views.dropDuplicates(["digest"]).select(local_hour("event_time", zone).alias("local_hour"), *_COLUMNS[1:])


def ingest_page_views(spark: SparkSession, data_dir: str, job: StreamJob = ONCE) -> DataFrame:
    """Appends new page views to the table in the job's folder and returns the stored table.

    The folder gets ``views`` (partitioned by local_hour), ``quarantine`` (partition, offset and
    reason of unusable messages) and a checkpoint for each.
    """
    base = (job.folder or run_folder(spark, "page_views")).rstrip("/")
    messages = stream_messages(spark, data_dir, job)
    outputs = {"views": landed_views(messages), "quarantine": bad_messages(messages)}
    running = []
    for name, rows in outputs.items():
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoints/{name}")
        if name == "views":
            writer = writer.partitionBy("local_hour")
        trigger = {"processingTime": job.interval} if job.interval else {"availableNow": True}
        running.append(writer.trigger(**trigger).start(f"{base}/{name}"))
    end = time.monotonic() + job.timeout if job.interval and job.timeout else None
    try:
        for query in running:
            query.awaitTermination(None if end is None else max(end - time.monotonic(), 0.1))
    finally:
        for query in running:
            query.stop()
    return spark.read.schema(VIEW_TABLE).parquet(f"{base}/views").select(_COLUMNS)


# ---------------------------------------------------------------- reference SQL

LANDED_VIEWS_SQL = f"""
WITH d AS ({DECODED_VIEWS_SQL}), bad AS ({BAD_VIEW_MESSAGES_SQL}),
good AS (
  SELECT d.*, m.value FROM d JOIN view_messages m USING ("partition", "offset")
  ANTI JOIN bad USING ("partition", "offset")
), once AS (SELECT DISTINCT ON (value) * FROM good)
SELECT strftime(event_time + INTERVAL 3 HOUR, '%Y-%m-%d %H') AS local_hour, event_time, uid, url, title, ua, domain, zone
FROM once
"""
