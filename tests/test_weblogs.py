import pytest
from pyspark.sql import functions as F

from kestrel.plans import weblogs
from kestrel.sources.weblog import parse_access_log, parse_users
from tests.oracle import assert_same_rows

CASES = [
    (weblogs.busiest_days, weblogs.BUSIEST_DAYS_SQL, True),
    (weblogs.browser_hits_by_sex, weblogs.BROWSER_HITS_BY_SEX_SQL, False),
    (weblogs.hits_by_region, weblogs.HITS_BY_REGION_SQL, False),
    (weblogs.hits_by_browser_per_day, weblogs.HITS_BY_BROWSER_PER_DAY_SQL, False),
    (weblogs.requests_per_day, weblogs.REQUESTS_PER_DAY_SQL, False),
    (weblogs.hits_by_status_per_day, weblogs.HITS_BY_STATUS_PER_DAY_SQL, False),
    (weblogs.bytes_per_day, weblogs.BYTES_PER_DAY_SQL, False),
    (weblogs.top_requests, weblogs.TOP_REQUESTS_SQL, True),
    (weblogs.hits_by_agent, weblogs.HITS_BY_AGENT_SQL, False),
    (weblogs.duplicate_user_ips, weblogs.DUPLICATE_USER_IPS_SQL, False),
    (weblogs.read_access_log, weblogs.ACCESS_LOG_SQL, False),
    (weblogs.read_users, weblogs.USERS_SQL, False),
    (weblogs.read_ip_regions, weblogs.IP_REGIONS_SQL, False),
    (weblogs.quarantine_bad_log_lines, weblogs.BAD_LOG_LINES_SQL, False),
    (weblogs.load_daily_logs, weblogs.DAILY_LOGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_hand_written_log_and_users(spark):
    # Log and visitor lines made up for the test.
    logs = spark.createDataFrame(
        [
            ("1.1.1.1\t\t\t20140101093000\t/a\t100\t200\tOpera/12.0 (X11)",),
            ("1.1.1.1\t\t\t20140101094500\t/b\t-\t404\tOpera/12.0 (X11)",),
            ("2.2.2.2\t\t\t20140102000000\t/a\t300\t200\tChrome/5.0 like Gecko",),
            ("9.9.9.9\t\t\t20140102000001\t/c\t50\t500\tSafari/7.0 (Mac)",),
            ("3.3.3.3\t\t\t20140103000000\t/a\t10\t200\tOneToken",),
        ],
        "line string",
    )
    users = spark.createDataFrame(
        [
            ("1.1.1.1\tChrome\tmale\t30",),
            ("1.1.1.1\tChrome\tfemale\t41",),
            ("2.2.2.2\tOpera/12.0\tunknown\tx",),
            ("4.4.4.4\tSafari/7.0\tmale\t22",),
        ],
        "line string",
    )
    parsed = parse_access_log(logs)
    assert parsed.where(F.col("page_size").isNull()).count() == 2
    days = {tuple(r) for r in weblogs.count_busiest_days(parsed).collect()}
    assert days == {("20140101", 2), ("20140102", 2), (None, 1)}
    hits = {tuple(r) for r in weblogs.count_browser_hits_by_sex(parsed, parse_users(users)).collect()}
    assert hits == {("Chrome", 2, 2), ("Opera/12.0", 0, 0)}


def test_daily_load_replaces_only_its_days(spark, tmp_path):
    def lines(*rows):
        return parse_access_log(spark.createDataFrame([(r,) for r in rows], "line string"))

    target = str(tmp_path / "logs")
    weblogs.store_daily_logs(
        lines("a\t\t\t20240101000000\t/x\t1\t200\tA b", "b\t\t\t20240102000000\t/y\t2\t200\tB c", "junk"),
        target,
    )
    stored = weblogs.store_daily_logs(lines("c\t\t\t20240102000000\t/z\t3\t200\tC d"), target)
    rows = {(r.ip, r.date) for r in stored.collect()}
    assert rows == {("a", "20240101"), ("c", "20240102"), (None, None)}
    assert dict(stored.dtypes)["date"] == "string"
