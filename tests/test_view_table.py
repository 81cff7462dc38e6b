"""Landing the page-view stream: restarts, resent messages and local hours. All messages are made up."""

import datetime as dt

from kestrel.plans.clickstream import StreamJob
from kestrel.plans.view_table import ingest_page_views
from kestrel.sources.topic import VIEW_MESSAGE_SCHEMA

FIRST = ["1709240399\tu\thttp://a.ru/\tt\tua", "1709240400\tu\thttp://a.ru/\tt\tua", "oops\tu", None]
LATER = [FIRST[0], "1709240400.5\tu\thttp://a.ru/\tt\tua", "1709240400\t\thttp://b.com/\t\tua", FIRST[2]]


def send(spark, folder, values, start):
    now = dt.datetime(2024, 3, 1)
    rows = [("page_views", 0, start + i, now, v and v.encode()) for i, v in enumerate(values)]
    spark.createDataFrame(rows, VIEW_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/view_messages.parquet")


def test_restart_adds_each_message_once(spark, tmp_path):
    topic, job = str(tmp_path / "in"), StreamJob(folder=str(tmp_path / "out"))
    send(spark, topic, FIRST, 0)
    assert ingest_page_views(spark, topic, job=job).count() == 2
    send(spark, topic, LATER, 4)
    for zone in ("UTC", "America/New_York"):  # the second run finds nothing new
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            table = ingest_page_views(spark, topic, job=job)
            got = sorted((r.local_hour, r.uid, r.domain, r.title) for r in table.collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [
            ("2024-02-29 23", "u", "a.ru", "t"),
            ("2024-03-01 00", "", "b.com", ""),
            ("2024-03-01 00", "u", "a.ru", "t"),
            ("2024-03-01 00", "u", "a.ru", "t"),
        ]
    bad = spark.read.parquet(f"{job.folder}/quarantine").collect()
    assert sorted((r.offset, r.reason) for r in bad) == [(2, "short"), (3, "no value"), (7, "short")]
