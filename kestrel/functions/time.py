"""Event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a fraction.
_EPOCH = r"^([0-9]+)(\.[0-9]+)?\z"
# Largest whole second whose instant fits a microsecond timestamp.
_MAX_SECONDS = 9_223_372_036_853


def epoch_seconds_to_timestamp(c) -> Column:
    """Epoch seconds as text ('1709287158' or '1709287158.28') to a timestamp of the whole second.

    Anything else ('', '-', '1.7e9', 'oops') gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    seconds = F.regexp_extract(c, _EPOCH, 1).try_cast("long")
    return F.when(c.rlike(_EPOCH) & (seconds <= F.lit(_MAX_SECONDS)), F.timestamp_seconds(seconds))


def local_hour(c, zone: str = "Europe/Moscow") -> Column:
    """The hour of an instant on the clock of ``zone``, as text 'yyyy-MM-dd HH'.

    The instant is taken as seconds since 1970, so the session's time zone plays no part.
    """
    c = F.col(c) if isinstance(c, str) else c
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.unix_seconds(c) * F.expr("interval '1' second")
    wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.substring_index(wall.cast("string"), ":", 1)
