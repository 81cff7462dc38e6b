"""Estimated visitors over ranges of days. The small log is made up."""

from kestrel.plans.audience import EXACT_VISITORS_SQL, add_days, visitors_in_ranges, visitors_over_any_days
from kestrel.session import run_folder
from tests.oracle import duckdb_rows


def test_estimates_are_near_exact_counts(spark, data_root):
    for folder in ("sf0.01", "odd"):
        found = visitors_over_any_days(spark, f"{data_root}/{folder}").collect()
        exact = {row[:2]: row[2] for row in duckdb_rows(f"{data_root}/{folder}", EXACT_VISITORS_SQL)}
        assert len(found) == len(exact) and {(r.first_date, r.last_date) for r in found} == set(exact)
        for r in found:
            count = exact[r.first_date, r.last_date]
            assert abs(r.visitors - count) <= max(1, 0.05 * count)


def test_days_arrive_in_any_order_and_in_parts(spark):
    rows = [("20240103", "a"), ("20240101", "a"), ("20240101", "b"), ("20240103", "c"), ("20240101", ""), ("20240101", "b")]
    rows += [("20240199", "d"), (None, "e"), ("20240102", None)]
    path = run_folder(spark, "test-days")
    for row in rows:
        add_days(spark.createDataFrame([row], "date string, ip string"), path)
    assert {tuple(r) for r in visitors_in_ranges(spark, path).collect()} == {
        ("20240101", "20240101", 3), ("20240103", "20240103", 2), ("20240101", "20240103", 4),
    }
