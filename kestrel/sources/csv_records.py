"""CSV files read line by line.

Each line is one record. Fields are separated by commas; a field that starts
with a double quote runs to the closing quote, with doubled quotes standing for
one. A missing or empty unquoted field is NULL, a quoted empty field is the
empty string. Lines equal to the header are headers (files may repeat it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands in for "no null marker": with it, only a missing or bare empty field is NULL.
_NO_NULL_TOKEN = "\u0000"


def parse_csv_records(lines: DataFrame, header: Sequence[str], line_col: str = "line") -> DataFrame:
    """One row per non-header line with text columns named by ``header``; extra fields are ignored."""
    schema = ", ".join(f"`{name}` string" for name in header)
    options = {"sep": ",", "quote": '"', "escape": '"', "nullValue": _NO_NULL_TOKEN, "mode": "PERMISSIVE"}
    line = F.col(line_col)
    record = F.from_csv(line, schema, options)
    return (
        lines.where(line != F.lit(",".join(header)))
        .select(record.alias("r"))
        .select(*[F.col(f"r.`{name}`").alias(name) for name in header])
    )
