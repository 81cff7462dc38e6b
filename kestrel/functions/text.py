"""Text cleaning and lenient parsing, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from identifier lines: space, tab,
# line feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

_DECIMAL_INT = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Removes leading and trailing white space (not only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def decimal_int(c, dtype: str = "int") -> Column:
    """An integer when the text is exactly a signed decimal integer in the type's range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_INT), c.try_cast(dtype))


def lenient_int(c, dtype: str = "int") -> Column:
    """An integer from text with surrounding white space ignored, else NULL."""
    return decimal_int(strip_whitespace(c), dtype)


def numeric_double(c) -> Column:
    """A double from text holding a plain decimal number (white space ignored), else NULL.

    Words such as 'NA', 'NaN' or 'Infinity' are not numbers here.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def field(arr, i: int) -> Column:
    """Zero-based element of an array, NULL when it is missing."""
    return F.get(_col(arr), F.lit(i))


def title_year(title) -> Column:
    """The digits of the last '(digits)' group of a title as an int; NULL if none or out of range."""
    digits = F.regexp_extract(_col(title), r"(?s).*\(([0-9]+)\)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_tags(tags) -> Column:
    """'<a><b>' to ['a', 'b']: strip outer angle brackets, split at '><', drop empty pieces."""
    core = F.btrim(_col(tags), F.lit("<>"))
    return F.array_remove(F.split(core, "><"), "")
