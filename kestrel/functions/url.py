"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def url_host(url) -> Column:
    """Host of an absolute URL, case kept, port and user info dropped.

    Invalid URLs (a space, no scheme, plain text, a non-ASCII host) give NULL.
    """
    url = F.col(url) if isinstance(url, str) else url
    return F.when(url.rlike(_SCHEME), F.try_parse_url(url, F.lit("HOST")))


def label_zone(host, suffix: str = ".ru", inside: str = "ru", outside: str = "not ru") -> Column:
    """'ru' for hosts ending in the suffix (case-sensitive), else 'not ru'; NULL hosts are outside."""
    host = F.col(host) if isinstance(host, str) else host
    return F.when(host.endswith(suffix), F.lit(inside)).otherwise(F.lit(outside))
