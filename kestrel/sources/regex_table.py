"""Schema-on-read tables: one regular expression maps a line to typed fields.

A line is parsed only when the whole line matches; a line that does not match
gives a row whose fields are all NULL (rows are never dropped). Integer fields
that are not decimal integers in range are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import decimal_int


def whole_line(pattern: str) -> str:
    """Anchors a pattern to the whole line; '.' also matches line breaks."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    return f"(?s)^{body}\\z"


def parse_regex_fields(
    lines: DataFrame,
    pattern: str,
    fields: Sequence[tuple[str, str]],
    line_col: str = "line",
    keep_line: bool = False,
) -> DataFrame:
    """Applies ``pattern`` to every line; ``fields`` names group i+1 and its type ('string' or 'int').

    Adds a boolean column ``matched`` only when ``keep_line`` is set, together
    with the original line, so callers can route rejected lines elsewhere.
    """
    regex = whole_line(pattern)
    line = F.col(line_col)
    matched = line.rlike(regex)
    cols: list[Column] = []
    for i, (name, kind) in enumerate(fields, start=1):
        raw = F.regexp_extract(line, regex, i)
        value = decimal_int(raw) if kind == "int" else raw
        cols.append(F.when(matched, value).alias(name))
    if keep_line:
        cols = [line.alias(line_col), matched.alias("matched"), *cols]
    # One row per line through a generator, so filters on the fields are not
    # pushed back into the pattern match and evaluated twice.
    return lines.select(F.inline(F.array(F.struct(*cols))))
