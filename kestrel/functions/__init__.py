"""Column functions shared by the jobs; all are compositions of Spark built-ins."""

from kestrel.functions.text import (
    WHITESPACE,
    decimal_int,
    field,
    lenient_int,
    numeric_double,
    parse_tags,
    strip_whitespace,
    title_year,
)
from kestrel.functions.time import epoch_seconds_to_timestamp, local_hour
from kestrel.functions.url import label_zone, url_host
from kestrel.functions.hashing import seeded_hash

__all__ = [
    "WHITESPACE",
    "decimal_int",
    "epoch_seconds_to_timestamp",
    "field",
    "label_zone",
    "lenient_int",
    "local_hour",
    "numeric_double",
    "parse_tags",
    "seeded_hash",
    "strip_whitespace",
    "title_year",
    "url_host",
]
