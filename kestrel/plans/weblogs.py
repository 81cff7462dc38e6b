"""Web-server log analytics: a day-partitioned log table, busy days, hits by visitor attributes.

Raw inputs are text lines: the access log (``access_lines``), the visitor
list (``user_lines``) and the ip-to-region list (``ip_region_lines``). Each is
read through its line pattern (schema on read). Jobs that join the log to a
visitor list first reduce the log to hits per address, so the join never
carries a hot address's rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.percentiles import exact_percentiles
from kestrel.operators.relational import (
    count_by,
    joined_counts,
    top_k,
    traffic_stats,
)
from kestrel.session import run_folder
from kestrel.sinks.catalog import register_table
from kestrel.sinks.files import read_partitioned, write_partitioned, write_side_output
from kestrel.sources.lines import read_lines, table_path
from kestrel.sources.weblog import (
    DAILY_LOG_COLUMNS,
    DAILY_LOG_SCHEMA,
    bad_log_lines,
    parse_access_log,
    parse_ip_regions,
    parse_users,
)

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- DataFrame jobs


def store_daily_logs(logs: DataFrame, path: str, view: str | None = "logs") -> DataFrame:
    """Stores parsed log rows partitioned by day and returns the stored table.

    Only the days present in ``logs`` are replaced; rows with a NULL date go to
    the default partition. The table is read back with an explicit schema (the
    day stays text) and, when ``view`` is given, registered under that name.
    """
    write_partitioned(logs.select(*DAILY_LOG_COLUMNS), path, by="date")
    if view:
        return register_table(logs.sparkSession, view, path, DAILY_LOG_SCHEMA)
    return read_partitioned(logs.sparkSession, path, DAILY_LOG_SCHEMA)


def count_busiest_days(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k days with most rows: traffic descending, then date ascending with NULL last."""
    per_day = count_by(logs, ["date"], "traffic")
    return top_k(per_day, [F.desc("traffic"), F.asc_nulls_last("date")], k)


def count_browser_hits_by_sex(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Joined log rows per visitor browser, split into male and female hits (exact text)."""
    return joined_counts(
        logs,
        users,
        on="ip",
        group=["browser"],
        measures={"male": F.col("sex") == "male", "female": F.col("sex") == "female"},
        carry=["sex"],
    )


def count_hits_by_region(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Joined log rows per region exactly as stored; addresses listed twice count twice."""
    return joined_counts(logs, regions, on="ip", group=["region"])


def count_browser_hits_per_day(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Joined log rows per day and visitor browser (log rows without a day are left out)."""
    dated = logs.where(F.col("date").isNotNull())
    return joined_counts(dated, users, on="ip", group=["browser"], fact_group=["date"])


def count_requests_per_day(logs: DataFrame) -> DataFrame:
    return count_by(logs, ["date"], "requests")


def count_hits_by_status_per_day(logs: DataFrame) -> DataFrame:
    return count_by(logs, ["date", "http_status"], "hits")


def sum_bytes_per_day(logs: DataFrame) -> DataFrame:
    """Requests, sized requests and bytes served per non-NULL day."""
    return (
        logs.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("page_size").alias("sized"),
            F.sum(F.col("page_size").cast("bigint")).alias("bytes"),
        )
    )


def count_top_requests(logs: DataFrame, k: int = 10) -> DataFrame:
    hits = count_by(logs.where(F.col("request").isNotNull()), ["request"], "hits")
    return top_k(hits, [F.desc("hits"), F.asc("request")], k)


def count_hits_by_agent(logs: DataFrame) -> DataFrame:
    return count_by(logs, ["user_agent"], "hits")


def estimate_unique_ips_per_day(logs: DataFrame) -> DataFrame:
    """Exact requests and estimated distinct addresses per non-NULL day."""
    stats = traffic_stats(logs.where(F.col("date").isNotNull()), ["date"], visitor="ip")
    return stats.select("date", F.col("view").alias("requests"), F.col("unique").alias("unique_ips"))


def count_returning_visitors(logs: DataFrame) -> DataFrame:
    """(first_date, days_later, visitors): addresses by first day, and by days until they come back.

    Rows without an address or a real calendar day are left out. The log is reduced to one row
    per address and day before the first day is looked up.
    """
    day = F.try_to_date("date", "yyyyMMdd")
    days = logs.select("ip", day.alias("day")).where(F.col("ip").isNotNull() & F.col("day").isNotNull()).distinct()
    since = days.withColumn("first", F.min("day").over(Window.partitionBy("ip")))
    return since.groupBy(
        F.date_format("first", "yyyyMMdd").alias("first_date"), F.date_diff("day", "first").alias("days_later")
    ).agg(F.count("*").alias("visitors"))


SIZE_SHARES = {"median": 0.5, "p90": 0.9, "p99": 0.99}


def size_percentiles(logs: DataFrame) -> DataFrame:
    """(date, sized, median, p90, p99): exact percentiles of the page sizes of every non-NULL day."""
    sized = logs.where(F.col("date").isNotNull())
    found = exact_percentiles(sized, ["date"], "page_size", list(SIZE_SHARES.values()))
    columns = [F.get("percentiles", F.lit(i)).alias(name) for i, name in enumerate(SIZE_SHARES)]
    return found.select("date", F.col("rows").alias("sized"), *columns)


def find_duplicate_user_ips(users: DataFrame) -> DataFrame:
    """Addresses on two or more visitor rows, with their distinct browsers and sexes."""
    return (
        users.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("browser").alias("browsers"),
            F.count_distinct("sex").alias("sexes"),
        )
        .where(F.col("rows") >= 2)
    )


# ---------------------------------------------------------------- entry points


def _access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_lines(spark, table_path(data_dir, "access_lines")))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_users(read_lines(spark, table_path(data_dir, "user_lines")))


def _ip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ip_regions(read_lines(spark, table_path(data_dir, "ip_region_lines")))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log as six typed columns, one row per line."""
    return _access_log(spark, data_dir)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor list as (ip, browser, sex, age)."""
    return _users(spark, data_dir)


def read_ip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ip-to-region list as (ip, region)."""
    return _ip_regions(spark, data_dir)


def load_daily_logs(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parses the whole access log and stores it by day; returns the stored table."""
    path = target or run_folder(spark, "daily_logs")
    return store_daily_logs(_access_log(spark, data_dir), path)


def busiest_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest days of the log."""
    return count_busiest_days(_access_log(spark, data_dir), k)


def browser_hits_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests per visitor browser, split by sex."""
    return count_browser_hits_by_sex(_access_log(spark, data_dir), _users(spark, data_dir))


def hits_by_browser_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests per day and visitor browser, to follow browser shares over time."""
    return count_browser_hits_per_day(_access_log(spark, data_dir), _users(spark, data_dir))


def hits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests per visitor region."""
    return count_hits_by_region(_access_log(spark, data_dir), _ip_regions(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day come back each number of days later."""
    return count_returning_visitors(_access_log(spark, data_dir))


def requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests on every day, the NULL day of unparsed lines included."""
    return count_requests_per_day(_access_log(spark, data_dir))


def hits_by_status_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and HTTP status."""
    return count_hits_by_status_per_day(_access_log(spark, data_dir))


def bytes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes served and requests per day."""
    return sum_bytes_per_day(_access_log(spark, data_dir))


def size_percentiles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of the sizes of the pages served each day."""
    return size_percentiles(_access_log(spark, data_dir))


def top_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most requested paths."""
    return count_top_requests(_access_log(spark, data_dir), k)


def hits_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per user-agent first token."""
    return count_hits_by_agent(_access_log(spark, data_dir))


def approx_unique_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitor addresses per day."""
    return estimate_unique_ips_per_day(_access_log(spark, data_dir))


def duplicate_user_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses listed on more than one visitor line."""
    return find_duplicate_user_ips(_users(spark, data_dir))


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the lines that do not fit the log format to their own folder and returns them."""
    path = target or run_folder(spark, "bad_log_lines")
    rejected = write_side_output(bad_log_lines(read_lines(spark, table_path(data_dir, "access_lines"))), path)
    log.info("quarantined %d access log lines into %s", rejected, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw line tables (access_lines, user_lines,
# ip_region_lines registered as views) that state what the jobs above return.

ACCESS_LOG_SQL = r"""
WITH raw AS (
  SELECT line, regexp_full_match(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*') AS ok
  FROM access_lines
)
SELECT
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 1) END AS ip,
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 2) END AS date,
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 3) END AS request,
  CASE WHEN ok AND regexp_full_match(regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 4), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 4) AS INTEGER) END AS page_size,
  CASE WHEN ok AND regexp_full_match(regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 5), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 5) AS INTEGER) END AS http_status,
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*', 6) END AS user_agent
FROM raw
"""

USERS_SQL = r"""
SELECT
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)', 1) END AS ip,
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)', 2) END AS browser,
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)', 3) END AS sex,
  CASE WHEN ok AND regexp_full_match(regexp_extract(line, '(?s)^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)', 4), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_extract(line, '(?s)^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)', 4) AS INTEGER) END AS age
FROM (SELECT line, regexp_full_match(line, '(?s)^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)') AS ok FROM user_lines)
"""

IP_REGIONS_SQL = r"""
SELECT
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t(.*)', 1) END AS ip,
  CASE WHEN ok THEN regexp_extract(line, '(?s)^(\S*)\t(.*)', 2) END AS region
FROM (SELECT line, regexp_full_match(line, '(?s)^(\S*)\t(.*)') AS ok FROM ip_region_lines)
"""

BUSIEST_DAYS_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT date, count(*)::BIGINT AS traffic FROM logs GROUP BY date
ORDER BY traffic DESC, date ASC NULLS LAST LIMIT 10
"""

BROWSER_HITS_BY_SEX_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL}), users AS ({USERS_SQL})
SELECT u.browser,
       count(*) FILTER (WHERE u.sex = 'male')::BIGINT AS male,
       count(*) FILTER (WHERE u.sex = 'female')::BIGINT AS female
FROM logs l JOIN users u ON l.ip = u.ip
GROUP BY u.browser
"""

HITS_BY_BROWSER_PER_DAY_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL}), users AS ({USERS_SQL})
SELECT l.date, u.browser, count(*)::BIGINT AS hits
FROM logs l JOIN users u ON l.ip = u.ip WHERE l.date IS NOT NULL
GROUP BY l.date, u.browser
"""

HITS_BY_REGION_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL}), regions AS ({IP_REGIONS_SQL})
SELECT r.region, count(*)::BIGINT AS hits FROM logs l JOIN regions r ON l.ip = r.ip GROUP BY r.region
"""

REQUESTS_PER_DAY_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT date, count(*)::BIGINT AS requests FROM logs GROUP BY date
"""

HITS_BY_STATUS_PER_DAY_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT date, http_status, count(*)::BIGINT AS hits FROM logs GROUP BY date, http_status
"""

BYTES_PER_DAY_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT date, count(*)::BIGINT AS requests, count(page_size)::BIGINT AS sized,
       sum(page_size::BIGINT)::BIGINT AS bytes
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

SIZE_PERCENTILES_PER_DAY_SQL = f"""
SELECT date, count(page_size)::BIGINT AS sized, quantile_cont(page_size, 0.5)::DOUBLE AS median,
       quantile_cont(page_size, 0.9)::DOUBLE AS p90, quantile_cont(page_size, 0.99)::DOUBLE AS p99
FROM ({ACCESS_LOG_SQL}) WHERE date IS NOT NULL AND page_size IS NOT NULL GROUP BY date
"""

TOP_REQUESTS_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT request, count(*)::BIGINT AS hits FROM logs WHERE request IS NOT NULL
GROUP BY request ORDER BY hits DESC, request ASC LIMIT 10
"""

HITS_BY_AGENT_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT user_agent, count(*)::BIGINT AS hits FROM logs GROUP BY user_agent
"""

DUPLICATE_USER_IPS_SQL = f"""
WITH users AS ({USERS_SQL})
SELECT ip, count(*)::BIGINT AS rows, count(DISTINCT browser)::BIGINT AS browsers,
       count(DISTINCT sex)::BIGINT AS sexes
FROM users WHERE ip IS NOT NULL GROUP BY ip HAVING count(*) >= 2
"""

BAD_LOG_LINES_SQL = r"""
SELECT line FROM access_lines
WHERE NOT regexp_full_match(line, '(?s)^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*')
"""

DAILY_LOGS_SQL = f"""
WITH logs AS ({ACCESS_LOG_SQL})
SELECT ip, request, page_size, http_status, user_agent, date FROM logs
"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT ip, try_strptime(date, '%Y%m%d')::DATE AS day FROM ({ACCESS_LOG_SQL}) WHERE ip IS NOT NULL),
f AS (SELECT ip, day, min(day) OVER (PARTITION BY ip) AS first FROM d WHERE day IS NOT NULL)
SELECT strftime(first, '%Y%m%d') AS first_date, (day - first)::INTEGER AS days_later, count(*)::BIGINT AS visitors
FROM f GROUP BY 1, 2
"""
