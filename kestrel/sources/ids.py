"""Identifier files: one identifier per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import strip_whitespace


def parse_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``id`` per line with surrounding white space removed; blank lines give nothing; case kept."""
    ids = lines.select(strip_whitespace(F.col(line_col)).alias("id"))
    return ids.where(F.col("id") != "")
