"""Readers: line patterns, XML records, CSV records, identifiers and edge lists."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.sources.csv_records import parse_csv_records
from kestrel.sources.edges import parse_edges
from kestrel.sources.ids import parse_ids
from kestrel.sources.weblog import (
    parse_access_log,
    parse_access_log_by_pattern,
    parse_ip_regions,
    parse_users,
)


def lines_df(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


# Small alphabet rich in the characters the log pattern cares about.
_CHARS = st.sampled_from(["a", "Z", "1", "9", "-", " ", "\t", "\t", "\r", "\n", "é", "/", "("])
_TAIL = st.text(_CHARS, max_size=24)
_HEAD = st.sampled_from(["1.2.3.4\t\t\t20240101120000\t", "ip\t\t\t12345678\t", "x\t\t\t20240101x\t", "\t\t\t00000000\t", "a\t\t20240101\t", ""])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_HEAD, _TAIL), min_size=1, max_size=40))
def test_linear_log_parser_equals_pattern(spark, parts):
    rows = [h + t for h, t in parts]
    df = lines_df(spark, rows)
    fast = sorted(map(tuple, parse_access_log(df).collect()), key=repr)
    slow = sorted(map(tuple, parse_access_log_by_pattern(df).collect()), key=repr)
    assert fast == slow


def test_log_pattern_cases(spark):
    # Log lines made up for the test, some deliberately off the pattern.
    rows = [
        "1.1.1.1\t\t\t20140101093000\t/a\t100\t200\tOpera/12.0 (X11)",
        "1.1.1.1\t\t\t20140101093000\t/a\tb\t-\t404\tOpera/12.0 (X11)",
        "1.1.1.1\t\t\t20140101093000\t/a\t1\t2\tOneToken",
        "1.1.1.1\t\t20140101093000\t/a\t1\t2\tA b",
        "1.1.1.1\t\t\t2014010\t/a\t1\t2\tA b",
        "",
    ]
    got = [tuple(r) for r in parse_access_log(lines_df(spark, rows)).collect()]
    assert got[0] == ("1.1.1.1", "20140101", "/a", 100, 200, "Opera/12.0")
    # Greedy request: an extra tab stays inside the request.
    assert got[1] == ("1.1.1.1", "20140101", "/a\tb", None, 404, "Opera/12.0")
    assert all(v is None for r in got[2:] for v in r)


def test_users_and_regions(spark):
    users = parse_users(lines_df(spark, ["1.1.1.1\tChrome/35.0\tmale\t30", "2.2.2.2\tOpera\tMale\tx", "3.3.3.3\tOpera\tmale", "4.4.4.4\t\tmale\t3", "5\tA\tfemale\t-1"]))
    assert [tuple(r) for r in users.collect()] == [
        ("1.1.1.1", "Chrome/35.0", "male", 30),
        ("2.2.2.2", "Opera", "Male", None),
        (None, None, None, None),
        (None, None, None, None),
        ("5", "A", "female", -1),
    ]
    regions = parse_ip_regions(lines_df(spark, ["1.1.1.1\tNorth West", "2.2.2.2\t", "3.3.3.3 Volga", "4.4.4.4\tVOLGA  "]))
    assert [tuple(r) for r in regions.collect()] == [
        ("1.1.1.1", "North West"),
        ("2.2.2.2", ""),
        (None, None),
        ("4.4.4.4", "VOLGA  "),
    ]


def test_csv_records(spark):
    rows = [
        "movieId,title,genres",
        '2,"Fog, ""The, Last"" (1990)",Horror|Sci-Fi|Horror',
        "3,,x",
        '4,"",x',
        "5",
        " 6, a ,b,extra",
        "movieId,title,genres",
    ]
    got = [tuple(r) for r in parse_csv_records(lines_df(spark, rows), ("movieId", "title", "genres")).collect()]
    assert got == [
        ("2", 'Fog, "The, Last" (1990)', "Horror|Sci-Fi|Horror"),
        ("3", None, "x"),
        ("4", "", "x"),
        ("5", None, None),
        (" 6", " a ", "b"),
    ]


def test_ids_and_edges(spark):
    ids = parse_ids(lines_df(spark, ["a", " b\t", "b", "", "  ", "\rC\r", "d e"]))
    assert [r.id for r in ids.collect()] == ["a", "b", "b", "C", "d e"]
    edges = parse_edges(lines_df(spark, ["1\t2", "3", "", "4\t5\t6", " 7\t8 "]))
    assert [tuple(r) for r in edges.collect()] == [("1", "2"), ("3", None), ("4", "5"), (" 7", "8 ")]
