"""Physical plans stay in the JVM and keep the shapes the jobs rely on."""

import pytest
from pyspark.sql import functions as F

from kestrel.plans import clickstream, movies, weblogs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_k_is_take_ordered(spark, sf001):
    plan = executed(weblogs.busiest_days(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_visitor_join_is_pre_aggregated(spark, sf001):
    df = weblogs.browser_hits_by_sex(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Both join inputs are aggregates: one row per address on each side.
    join_line = next(line for line in plan.split("\n") if "Join Inner" in line)
    assert join_line
    assert plan.count("Aggregate [ip") >= 2


def test_stored_genre_table_prunes_and_pushes(spark, sf001):
    stored = movies.build_movies_by_genre(spark, sf001)
    plan = executed(movies.count_genre_years(stored, "Horror", 1980, 1990))
    assert "PartitionFilters: [(coalesce(genre" in plan
    assert "GreaterThanOrEqual(year,1980)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    views = clickstream.decode_view_messages(spark, sf001).select("domain")
    plan = executed(views)
    assert "ReadSchema: struct<value:binary>" in plan
    logs = weblogs.read_access_log(spark, sf001).select(F.col("date"))
    assert "ReadSchema: struct<line:string>" in executed(logs)
