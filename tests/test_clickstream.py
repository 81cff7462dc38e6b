"""Page-view decoding and traffic measures, in batch and as restartable streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import clickstream as c
from kestrel.sources.topic import VIEW_MESSAGE_SCHEMA, read_topic
from kestrel.streaming.runner import run_stream

# Made-up page views; the fourth arrives late and the fifth has no usable time.
VIEWS = [
    "100\tu1\thttp://a.ru/x\tT\tUA",
    "100.9\tu1\thttp://a.ru/y\tT\tUA",
    "101\tu2\thttps://b.com/a.ru\tT\tUA",
    "100\tu3\tnot a url\tT\tUA",
    "oops\tu4",
]


def messages(spark, values, start=0):
    base = dt.datetime(2024, 3, 1, 9, 0, 0)
    rows = [
        ("page_views", 0, start + i, base + dt.timedelta(seconds=start + i), None if v is None else v.encode())
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, VIEW_MESSAGE_SCHEMA)


def exact_domains(df):
    return {(r.domain, r.view, r.unique) for r in df.collect()}


def test_decode_and_quarantine(spark):
    df = messages(spark, VIEWS + [None, "1709287158\t\thttp://X.RU:8080/p\tt\tua\textra"])
    views = {r.offset: r for r in c.decode_views(df).collect()}
    assert views[1].event_time == dt.datetime(1970, 1, 1, 0, 1, 40)
    assert views[3].domain is None and views[3].zone == "not ru"
    assert views[6].domain == "X.RU" and views[6].zone == "not ru" and views[6].uid == ""
    assert views[5].ts is None
    bad = {(r.offset, r.reason) for r in c.bad_messages(df).collect()}
    assert bad == {(3, "bad url"), (4, "short"), (5, "no value")}


def test_batch_measures(spark):
    views = c.decode_views(messages(spark, VIEWS))
    assert exact_domains(c.traffic_stats(views, ["domain"], exact=True)) == {
        ("a.ru", 2, 1),
        (None, 2, 2),
        ("b.com", 1, 1),
    }


def _write_batches(spark, folder, batches):
    offset = 0
    for i, values in enumerate(batches):
        messages(spark, values, start=offset).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        offset += len(values)


def _stream_views(spark, folder):
    return c.decode_views(read_topic(spark, folder=folder, max_files_per_trigger=1, options={"recursiveFileLookup": "true"}))


def test_stream_equals_batch_with_restart(spark, tmp_path):
    folder = str(tmp_path / "topic")
    # One message per micro-batch; the late one arrives after later seconds.
    _write_batches(spark, folder, [[v] for v in VIEWS[:3]])
    state, finish = c.stream_zone_windows_from(_stream_views(spark, folder), n=None, exact=True)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = run_stream(state, sink, ckpt, finish)
    assert first.last_epoch is not None and first.last_epoch >= 2

    messages(spark, VIEWS[3:], start=3).coalesce(1).write.parquet(f"{folder}/part-003")
    state, finish = c.stream_zone_windows_from(_stream_views(spark, folder), n=None, exact=True)
    resumed = run_stream(state, sink, ckpt, finish)
    got = {(r.window.start.second, r.zone, r.view, r.unique) for r in resumed.result().collect()}
    assert got == {
        (39, "ru", 2, 1),
        (39, "not ru", 1, 1),
        (40, "not ru", 2, 2),
        (40, "ru", 2, 1),
        (41, "not ru", 1, 1),
    }
    batch_state, batch_finish = c.stream_zone_windows_from(c.decode_views(messages(spark, VIEWS)), n=None, exact=True)
    batch = {(r.window.start.second, r.zone, r.view, r.unique) for r in batch_finish(batch_state).collect()}
    assert got == batch


def test_running_top_domains_stream(spark, tmp_path):
    folder = str(tmp_path / "topic")
    _write_batches(spark, folder, [VIEWS[:2], VIEWS[2:4], VIEWS[4:]])
    for exact in (True, False):
        state, finish = c.stream_top_domains_from(_stream_views(spark, folder), k=10, exact=exact)
        run = run_stream(state, str(tmp_path / f"sink{exact}"), str(tmp_path / f"ckpt{exact}"), finish)
        rows = [tuple(r) for r in run.result().collect()]
        assert [r[0] for r in rows] == ["a.ru", None, "b.com"]
        assert [r[1] for r in rows] == [2, 2, 1]
        if exact:
            assert [r[2] for r in rows] == [1, 2, 1]


def test_approximate_visitors_within_bound(spark, sf001):
    views = c.decode_views(c.read_topic_batch(spark, f"{sf001}/view_messages.parquet"))
    exact = {r.domain: r.unique for r in c.traffic_stats(views, ["domain"], exact=True).collect()}
    approx = {r.domain: r.unique for r in c.traffic_stats(views, ["domain"]).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        if n <= 1:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.15 * n


def test_window_view_sum_is_twice_the_timed_messages(spark, sf001):
    views = c.decode_views(c.read_topic_batch(spark, f"{sf001}/view_messages.parquet"))
    state, finish = c.stream_zone_windows_from(views, n=None, exact=True)
    total = finish(state).agg(F.sum("view")).first()[0]
    assert total == 2 * views.where(F.col("event_time").isNotNull()).count()


def test_real_topic_in_micro_batches_with_restart(spark, sf001, tmp_path):
    messages_table = c.read_topic_batch(spark, f"{sf001}/view_messages.parquet")
    folder = str(tmp_path / "topic")
    # Replay the topic as four files, delivered one per micro-batch, in offset order.
    slices = messages_table.withColumn("_slice", F.pmod(F.col("offset"), F.lit(4)))
    for i in range(4):
        slices.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        if i == 1:
            state, finish = c.stream_top_domains_from(_stream_views(spark, folder), k=10, exact=True)
            run_stream(state, str(tmp_path / "sink"), str(tmp_path / "ckpt"), finish)
    state, finish = c.stream_top_domains_from(_stream_views(spark, folder), k=10, exact=True)
    resumed = run_stream(state, str(tmp_path / "sink"), str(tmp_path / "ckpt"), finish)
    streamed = [tuple(r) for r in resumed.result().collect()]
    batch_state, batch_finish = c.stream_top_domains_from(c.decode_views(messages_table), k=10, exact=True)
    batch = [tuple(r) for r in batch_finish(batch_state).collect()]
    # The order is fixed (views descending, ties by domain), so the lists must be equal.
    assert streamed == batch
    assert [r[1] for r in streamed] == sorted((r[1] for r in streamed), reverse=True)


def test_only_groups_leave_the_state(spark, tmp_path):
    # many visitors of one host, in two micro-batches; the second brings one new visitor
    folder = str(tmp_path / "topic")
    batches = [[f"100\tu{i}\thttp://a.ru/\tT\tUA" for i in ids] for ids in (range(50), range(45, 51))]
    _write_batches(spark, folder, batches)
    state, _ = c.stream_top_domains_from(_stream_views(spark, folder), exact=True)
    run = run_stream(state, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert [tuple(r) for r in run.epochs().orderBy("epoch").collect()] == [("a.ru", 50, 50, 0), ("a.ru", 56, 51, 1)]


def test_snapshots_are_printed_row_by_row(spark, tmp_path, capsys):
    folder = str(tmp_path / "topic")
    _write_batches(spark, folder, [VIEWS])
    state, finish = c.stream_top_domains_from(_stream_views(spark, folder), exact=True)
    run_stream(state, str(tmp_path / "sink"), str(tmp_path / "ckpt"), finish, console=True)
    assert capsys.readouterr().out.splitlines() == ["epoch 0\tdomain\tview\tunique", "a.ru\t2\t1", "None\t2\t2", "b.com\t1\t1"]


def test_brokers_are_read_from_the_start():
    calls = []

    class Reader:
        """Stands in for Spark's stream reader, as no broker runs here."""

        def __getattr__(self, name):
            return lambda *args: calls.append((name, *args)) or self

    class Session:
        readStream = Reader()

    read_topic(Session(), brokers="one:9092,two:9092", topic="views", options={"maxOffsetsPerTrigger": 10})
    assert calls == [
        ("format", "kafka"),
        ("option", "kafka.bootstrap.servers", "one:9092,two:9092"),
        ("option", "subscribe", "views"),
        ("option", "startingOffsets", "earliest"),
        ("option", "maxOffsetsPerTrigger", 10),
        ("load",),
        ("select", "topic", "partition", "offset", "timestamp", "value"),
    ]
