"""Web-server logs, visitor lists and ip-to-region lists, read through their line patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import decimal_int
from kestrel.sources.regex_table import parse_regex_fields

# Access log: the ip, three tabs, a 14-digit time of which the first 8 digits
# (the day) are kept, then request, page size, HTTP status and the user agent's
# first token, which must be followed by white space.
ACCESS_LOG_PATTERN = r"^(\S*)\t\t\t(\d{8})\S*\t(.*)\t(.*)\t(.*)\t(.\S*)\s.*"

# Visitors: ip, browser, sex and age, tab-separated.
USER_PATTERN = r"^(\S*)\t(.\S*)\t(.\S*)\t(.\S*)"

# ip-to-region: the ip, one tab, then the region with any spaces it holds.
IP_REGION_PATTERN = r"^(\S*)\t(.*)"

ACCESS_LOG_FIELDS = [
    ("ip", "string"),
    ("date", "string"),
    ("request", "string"),
    ("page_size", "int"),
    ("http_status", "int"),
    ("user_agent", "string"),
]
USER_FIELDS = [("ip", "string"), ("browser", "string"), ("sex", "string"), ("age", "int")]
IP_REGION_FIELDS = [("ip", "string"), ("region", "string")]

# Column order of the stored daily table: the partition column comes last.
DAILY_LOG_COLUMNS = ["ip", "request", "page_size", "http_status", "user_agent", "date"]
DAILY_LOG_SCHEMA = (
    "ip string, request string, page_size int, http_status int, user_agent string, date string"
)


def parse_access_log_by_pattern(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """The access log read through ``ACCESS_LOG_PATTERN`` with the regular-expression engine.

    The greedy groups make the engine backtrack over the tail of every line
    several times, once per extracted group; ``parse_access_log`` gives the
    same rows in one linear pass and is what the jobs use.
    """
    return parse_regex_fields(lines, ACCESS_LOG_PATTERN, ACCESS_LOG_FIELDS, keep_line=keep_line)


def parse_access_log(lines: DataFrame, keep_line: bool = False, line_col: str = "line") -> DataFrame:
    """(ip, date, request, page_size, http_status, user_agent); all NULL for lines off the pattern.

    Same result as matching ``ACCESS_LOG_PATTERN`` against the whole line, by
    string functions instead of backtracking:

    * the head ``ip \t\t\t yyyyMMdd... \t`` has a single way to match;
    * in the rest R, the greedy groups put the last three separating tabs at
      the last three tabs that lie at least two characters before R's last
      white-space character (the agent needs one character, its non-space
      run, then white space);
    * the agent is the character after the last of those tabs followed by
      its run of non-space characters.
    """
    # Each step is its own projection, so every intermediate value is computed
    # once per line (Spark does not merge projections that would repeat a
    # regular expression).
    steps = lines.select(
        F.col(line_col).alias("_line"),
        F.regexp_extract(F.col(line_col), r"^\S*\t\t\t\d{8}\S*\t", 0).alias("_head"),
    )
    steps = steps.select("_line", "_head", F.substr("_line", F.length("_head") + 1).alias("_rest"))
    # Position (1-based) of the rest's last white-space character, 0 when there is none.
    steps = steps.select(
        "_line", "_head", "_rest", F.length(F.regexp_extract("_rest", r"(?s)^(.*\s)", 1)).alias("_ws")
    )
    steps = steps.select(
        "_line", "_head", "_rest", "_ws", F.substr("_rest", F.lit(1), F.greatest(F.col("_ws") - 2, F.lit(0))).alias("_body")
    )
    body = F.col("_body")
    steps = steps.select(
        "_line",
        "_rest",
        "_ws",
        "_body",
        ((F.col("_head") != "") & (F.col("_ws") >= 2)
         & (F.length(body) - F.length(F.replace(body, F.lit("\t"), F.lit(""))) >= 3)).alias("_ok"),
        F.substring_index(F.substring_index(body, "\t", -2), "\t", 1).alias("_status"),
        F.substring_index(F.substring_index(body, "\t", -3), "\t", 1).alias("_size"),
        F.substring_index(body, "\t", -1).alias("_after"),
    )
    request = F.substr(
        "_body", F.lit(1), F.length("_body") - F.length("_size") - F.length("_status") - F.length("_after") - 3
    )
    agent_start = F.concat("_after", F.substr("_rest", F.greatest(F.col("_ws") - 1, F.lit(1))))
    ip = F.substring_index("_line", "\t", 1)
    ok = F.col("_ok")
    cols = [
        F.when(ok, ip).alias("ip"),
        F.when(ok, F.substr("_line", F.length(ip) + 4, F.lit(8))).alias("date"),
        F.when(ok, request).alias("request"),
        F.when(ok, decimal_int(F.col("_size"))).alias("page_size"),
        F.when(ok, decimal_int(F.col("_status"))).alias("http_status"),
        F.when(ok, F.regexp_extract(agent_start, r"(?s)^(.\S*)", 1)).alias("user_agent"),
    ]
    if keep_line:
        cols = [F.col("_line").alias(line_col), ok.alias("matched"), *cols]
    # One row per line, emitted through a generator: filters that callers put
    # on the parsed columns then run on them instead of being pushed back into
    # the parse, which would evaluate it twice.
    return steps.select(F.inline(F.array(F.struct(*cols))))


def parse_users(lines: DataFrame) -> DataFrame:
    """(ip, browser, sex, age); age NULL when not a decimal integer."""
    return parse_regex_fields(lines, USER_PATTERN, USER_FIELDS)


def parse_ip_regions(lines: DataFrame) -> DataFrame:
    """(ip, region); the region keeps inner and trailing spaces and case."""
    return parse_regex_fields(lines, IP_REGION_PATTERN, IP_REGION_FIELDS)


def bad_log_lines(lines: DataFrame) -> DataFrame:
    """The lines that do not fit the access-log pattern, unchanged."""
    parsed = parse_access_log(lines, keep_line=True)
    return parsed.where(~F.col("matched")).select("line")
