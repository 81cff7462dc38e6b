"""Who visits the site: visitors over any range of days, and by region, browser and sex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import strip_whitespace
from kestrel.operators.relational import distinct_sketch
from kestrel.plans.weblogs import ACCESS_LOG_SQL, IP_REGIONS_SQL, USERS_SQL, read_access_log, read_ip_regions, read_users
from kestrel.session import run_folder

#: Sketches of 2^14 buckets are off by less than 1% in two of three cases.
DAY_SKETCH_LG_K = 14
UNKNOWN = "unknown"


# ---------------------------------------------------------------- visitors over days


def add_days(logs: DataFrame, path: str) -> None:
    """Add a sketch of each day's visitors in ``logs`` to the summaries under ``path``.

    Days may arrive in any order and in parts, and loading a line twice changes nothing: all
    sketches of a day are merged when they are read. Rows without an address or a real day
    are left out.
    """
    usable = logs.where(F.col("ip").isNotNull() & F.try_to_date("date", "yyyyMMdd").isNotNull())
    days = usable.groupBy("date").agg(distinct_sketch("ip", DAY_SKETCH_LG_K).alias("visitors"))
    days.write.mode("append").parquet(path)


def visitors_in_ranges(spark: SparkSession, path: str) -> DataFrame:
    """(first_date, last_date, visitors) for every two stored days, by merging their sketches.

    For each first day the later ones are merged one after another, so a range costs one merge.
    """
    parts = spark.read.schema("date string, visitors binary").parquet(path)
    days = parts.groupBy("date").agg(F.hll_union_agg("visitors").alias("visitors"))
    firsts = days.select(F.col("date").alias("first_date"))
    later = firsts.join(days, F.col("first_date") <= F.col("date"))  # as many rows as there are ranges
    upto = Window.partitionBy("first_date").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return later.select(
        "first_date",
        F.col("date").alias("last_date"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(upto)).alias("visitors"),
    )


def visitors_over_any_days(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Estimated distinct visitors over any range of days.

    The log's days are added to those already stored under ``summaries``, if given.
    """
    path = summaries or run_folder(spark, "day_visitors")
    add_days(read_access_log(spark, data_dir), path)
    return visitors_in_ranges(spark, path)


# ---------------------------------------------------------------- audience by attribute


def agreed(value: Column) -> Column:
    """The only value of a group, nulls aside; null if there is none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def count_audience(logs: DataFrame, users: DataFrame, regions: DataFrame) -> DataFrame:
    """(region, browser, sex, requests, visitors) for each subset of the three columns.

    The log is reduced to requests per address and the lists to one row per address before they
    meet, so each request counts once, however often an address is listed. An address whose list
    rows disagree, or say nothing usable, is 'unknown'. Columns outside a subset are null.
    """
    region = F.nullif(F.lower(strip_whitespace("region")), F.lit(""))
    sex = F.lower(strip_whitespace("sex"))
    places = regions.groupBy("ip").agg(agreed(region).alias("region"))
    people = users.groupBy("ip").agg(
        agreed(F.nullif("browser", F.lit(""))).alias("browser"),
        agreed(F.when(sex.isin("male", "female"), sex)).alias("sex"),
    )
    hits = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count("*").alias("requests"))
    known = hits.join(places, "ip", "left").join(people, "ip", "left").fillna(UNKNOWN, ["region", "browser", "sex"])
    return known.cube("region", "browser", "sex").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("visitors")
    )


def audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and visitors by region, browser and sex, with totals at every level."""
    return count_audience(read_access_log(spark, data_dir), read_users(spark, data_dir), read_ip_regions(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

#: Exact counts, which the estimates of ``visitors_over_any_days`` come near.
EXACT_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT ip, date FROM ({ACCESS_LOG_SQL}) WHERE ip IS NOT NULL AND try_strptime(date, '%Y%m%d') IS NOT NULL),
d AS (SELECT DISTINCT date FROM v)
SELECT a.date AS first_date, b.date AS last_date, count(DISTINCT ip)::BIGINT AS visitors
FROM d a JOIN d b ON a.date <= b.date JOIN v ON v.date BETWEEN a.date AND b.date GROUP BY 1, 2
"""

_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

AUDIENCE_REPORT_SQL = f"""
WITH r AS (
  SELECT ip, nullif(lower(trim(region, {_SPACE})), '') AS region FROM ({IP_REGIONS_SQL})
), p AS (
  SELECT ip, CASE WHEN min(region) = max(region) THEN min(region) END AS region FROM r GROUP BY ip
), u AS (
  SELECT ip, nullif(browser, '') AS browser,
         CASE WHEN lower(trim(sex, {_SPACE})) IN ('male', 'female') THEN lower(trim(sex, {_SPACE})) END AS sex
  FROM ({USERS_SQL})
), q AS (
  SELECT ip, CASE WHEN min(browser) = max(browser) THEN min(browser) END AS browser,
         CASE WHEN min(sex) = max(sex) THEN min(sex) END AS sex
  FROM u GROUP BY ip
), h AS (
  SELECT l.ip, coalesce(region, 'unknown') AS region, coalesce(browser, 'unknown') AS browser, coalesce(sex, 'unknown') AS sex
  FROM ({ACCESS_LOG_SQL}) l LEFT JOIN p USING (ip) LEFT JOIN q USING (ip) WHERE l.ip IS NOT NULL
)
SELECT region, browser, sex, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS visitors
FROM h GROUP BY CUBE (region, browser, sex)
"""
