"""Readers: raw lines, schema-on-read regex tables, XML rows, CSV records, edge lists, topics."""

from kestrel.sources.lines import read_lines, table_path
from kestrel.sources.regex_table import parse_regex_fields
from kestrel.sources.weblog import (
    ACCESS_LOG_PATTERN,
    IP_REGION_PATTERN,
    USER_PATTERN,
    parse_access_log,
    parse_ip_regions,
    parse_users,
)
from kestrel.sources.csv_records import parse_csv_records
from kestrel.sources.delimited import read_delimited
from kestrel.sources.edges import parse_edges
from kestrel.sources.ids import parse_ids
from kestrel.sources.topic import VIEW_MESSAGE_SCHEMA, read_topic, read_topic_batch

__all__ = [
    "ACCESS_LOG_PATTERN",
    "IP_REGION_PATTERN",
    "USER_PATTERN",
    "VIEW_MESSAGE_SCHEMA",
    "parse_access_log",
    "parse_csv_records",
    "parse_edges",
    "parse_ids",
    "parse_ip_regions",
    "parse_regex_fields",
    "parse_users",
    "read_delimited",
    "read_lines",
    "read_topic",
    "read_topic_batch",
    "table_path",
]
