"""Inputs at the edges of the formats. All records are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kestrel.functions.text import decimal_int
from kestrel.functions.time import epoch_seconds_to_timestamp
from kestrel.functions.url import url_host
from kestrel.plans import clickstream, ids, movies, weblogs
from kestrel.plans.clickstream import StreamJob
from kestrel.sources.delimited import read_delimited


def store_lines(spark, folder, name, lines):
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_line_ends_are_not_part_of_numbers(spark):
    df = spark.createDataFrame([("100\r",), ("100\n",), ("100",)], "x string")
    assert [r[0] for r in df.select(decimal_int("x")).collect()] == [None, None, 100]
    assert [r[0] is None for r in df.select(epoch_seconds_to_timestamp("x")).collect()] == [True, True, False]


def test_hosts_need_a_scheme(spark):
    df = spark.createDataFrame([("//a.ru/x",), ("http://a.ru/x",)], "u string")
    assert [r[0] for r in df.select(url_host("u")).collect()] == [None, "a.ru"]


def test_quotation_marks_are_text(spark, tmp_path):
    (tmp_path / "t.tsv").write_text('"a\tb\nc\t"d"\n')
    assert rows(read_delimited(spark, str(tmp_path / "t.tsv"), "x string, y string")) == [('"a', "b"), ("c", '"d"')]


def test_ids_keep_inner_carriage_returns(spark, tmp_path):
    store_lines(spark, tmp_path, "id_lines", ["a\rb", "c"])
    packed = ids.shuffle_and_pack_ids(spark, str(tmp_path)).collect()
    assert sorted(i for row in packed for i in row.line.split(",")) == ["a\rb", "c"]


def test_keyed_loads_merge_into_the_table(spark, tmp_path):
    store_lines(spark, tmp_path, "movie_lines", ["movieId,title,genres", "1,A (2001),Horror|", "2,B (2002),Drama"])
    header = "userId,movieId,rating,timestamp"
    store_lines(spark, tmp_path, "rating_lines", [header, "1,1,4.0,1", "1,2,3.0,1"])
    data, jobs = str(tmp_path), [
        movies.build_movies_table,
        movies.build_movies_with_genre_index,
        movies.build_movies_by_genre,
        movies.build_movies_by_genre_rating,
    ]
    for job in jobs:
        target = str(tmp_path / job.__name__)
        first = rows(job(spark, data, target=target))
        assert first and rows(job(spark, data, target=target)) == first
    assert {r[0] for r in first} == {"Horror", "", "Drama"}
    store_lines(spark, tmp_path / "new", "movie_lines", ["movieId,title,genres", "1,A (2001),Horror|"])
    store_lines(spark, tmp_path / "new", "rating_lines", [header, "1,1,2.0,9"])
    later = rows(jobs[-1](spark, str(tmp_path / "new"), target=target))
    assert {(r[0], r[3]) for r in later} == {("Horror", 2.0), ("", 2.0), ("Drama", 3.0)}


def split_topic(spark, data_dir, folder, parts):
    table = clickstream.read_topic_batch(spark, f"{data_dir}/view_messages.parquet")
    for part in parts:
        some = table.where(F.pmod(F.col("offset"), F.lit(3)) == part).coalesce(1)
        some.write.mode("append").parquet(f"{folder}/view_messages.parquet")


def test_streams_read_topics_of_several_files_and_resume(spark, sf001, tmp_path):
    job = StreamJob(folder=str(tmp_path / "job"))
    whole = clickstream.stream_top_domains_exact(spark, sf001).collect()
    split_topic(spark, sf001, tmp_path, [0, 1])
    clickstream.stream_top_domains_exact(spark, str(tmp_path), job=job)
    split_topic(spark, sf001, tmp_path, [2])
    assert clickstream.stream_top_domains_exact(spark, str(tmp_path), job=job).collect() == whole
    assert clickstream.stream_top_domains_exact(spark, str(tmp_path), job=job).collect() == whole
    for stream in (clickstream.stream_running_zone_totals, clickstream.zone_minute_traffic):
        assert stream(spark, str(tmp_path)).collect() == stream(spark, sf001).collect()


def test_unreadable_snapshots_raise(spark, sf001, tmp_path):
    folder = tmp_path / "job" / "snapshots"
    folder.mkdir(parents=True)
    run = clickstream.run_stream
    (folder / "broken.parquet").write_text("made up: not a table")
    state, finish = clickstream.stream_top_domains_from(clickstream.stream_views(spark, sf001, StreamJob()))
    done = run(state, str(tmp_path / "sink"), str(tmp_path / "checkpoint"), finish)
    done.sink = str(folder)
    with pytest.raises(Exception, match="(?i)parquet|schema"):
        done.result().collect()
    done.sink = str(tmp_path / "absent")
    assert done.result().collect() == []
    with pytest.raises(AnalysisException):
        done.epochs() or spark.read.parquet(done.sink)


def test_messages_behind_the_watermark_are_dropped(spark, tmp_path):
    base = 1709287200
    late = [base, base + 3601]  # the watermark takes effect a batch after it has moved
    times = [[base], [base + 3600], [base + 3601], late, [base + 9000], [base + 9001], [base + 9002]]
    for n, batch in enumerate(times):
        values = [("page_views", 0, 10 * n + i, f"{t}\tu{n}\thttp://a.ru/\tt\tua".encode()) for i, t in enumerate(batch)]
        frame = spark.createDataFrame(values, "topic string, partition int, offset bigint, value binary")
        frame = frame.withColumn("timestamp", F.current_timestamp()).coalesce(1)
        frame.write.mode("append").parquet(f"{tmp_path}/view_messages.parquet")
    found = clickstream.stream_zone_windows_watermarked(spark, str(tmp_path), job=StreamJob(files_per_batch=1))
    views = {(r.window.start.timestamp(), r["view"]) for r in found.collect()}
    utc = {(t - base, n) for t, n in views}
    first = min(t for t, _ in utc)
    assert {(t - first, n) for t, n in utc} == {(0, 1), (1, 1), (3600, 1), (3601, 3), (3602, 2)}


def test_estimates_stay_near_exact_counts(spark, sf001):
    logs = weblogs.read_access_log(spark, sf001).where("date is not null")
    exact = {r.date: r.n for r in logs.groupBy("date").agg(F.count_distinct("ip").alias("n")).collect()}
    found = {r.date: r.unique_ips for r in weblogs.approx_unique_ips_per_day(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - n) <= 0.15 * n for d, n in exact.items())
    windows = {(r.window, r.zone): r for r in clickstream.stream_zone_windows_full(spark, sf001).collect()}
    shown = clickstream.stream_zone_windows(spark, sf001).collect()
    assert len(shown) == 20
    for row in shown:
        whole = windows[row.window, row.zone]
        assert row["view"] == whole["view"] and abs(row.unique - whole.unique) <= 0.15 * whole.unique


def test_no_scan_is_dealt_round_robin(spark, sf001):
    plan = weblogs.busiest_days(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan
