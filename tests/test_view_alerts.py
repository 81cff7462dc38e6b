"""Surges and quick returns over made-up views that arrive in several micro-batches, out of order."""

import random

from kestrel.plans.clickstream import StreamJob, decode_views
from kestrel.plans.view_alerts import quick_returns, stream_host_surges
from kestrel.sources.topic import VIEW_MESSAGE_SCHEMA


def add_views(spark, folder, seconds):
    rows = [("page_views", 0, i, None, f"{s}\tu\thttp://a.ru/\tT\tUA".encode()) for i, s in enumerate(seconds)]
    messages = spark.createDataFrame(rows, VIEW_MESSAGE_SCHEMA)
    messages.coalesce(1).write.mode("append").parquet(f"{folder}/view_messages.parquet")


def surges(spark, folder, job):
    return sorted((r.window_start.minute, r.view, r.usual) for r in stream_host_surges(spark, folder, job=job).collect())


def test_late_views_take_a_surge_back(spark, tmp_path):
    job, folder = StreamJob(folder=str(tmp_path / "job")), str(tmp_path / "in")
    at = 1_700_000_400  # 22:20:00
    add_views(spark, folder, [at + 60] * 9 + [at + 1200 + i for i in range(12)])
    assert surges(spark, folder, job) == [(40, 12, 0.0)]
    # a tenth view makes minute 21 a surge; 61 views in minute 30 make minute 40 an ordinary one
    add_views(spark, folder, [at + 119] + [at + 600] * 61)
    assert surges(spark, folder, job) == [(21, 10, 0.0), (30, 61, 1.0)]


def test_quick_returns_match_a_plain_search(spark):
    draw = random.Random(4)
    rows = [
        (draw.choice([*range(0, 4000, 7), 600, 1200, 1201]), draw.choice(["busy"] * 4 + ["a", "b", ""]), draw.choice("xyz"))
        for _ in range(300)
    ] + [(10_000, "edge", "x"), (10_600, "edge", "x"), (11_201, "edge", "x"), (11_201, "edge", "x")]
    values = [("t", 0, i, None, f"{s}\t{u}\thttp://{h}.ru/\tT\tUA".encode()) for i, (s, u, h) in enumerate(rows)]
    found = quick_returns(decode_views(spark.createDataFrame([*values, ("t", 0, 999, None, None)], VIEW_MESSAGE_SCHEMA)))
    want = [
        i for i, (s, u, h) in enumerate(rows)
        if u and any(u == v and h == g and 0 < s - r <= 600 for r, v, g in rows)
    ]
    assert sorted(r.offset for r in found.collect()) == want
    assert len(rows) - 3 in want and len(rows) - 1 not in want
