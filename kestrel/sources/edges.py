"""Tab-separated edge lists of directed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import field


def parse_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(src, dst) per non-empty line: text before the first tab and between the first and second.

    dst is NULL when the line has no tab; further fields are ignored; nothing is trimmed.
    """
    parts = F.split(F.col(line_col), "\t", 3)
    return lines.where(F.col(line_col) != "").select(
        field(parts, 0).alias("src"), field(parts, 1).alias("dst")
    )
