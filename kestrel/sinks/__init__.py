"""Writers: delimited text, day-partitioned tables, keyed tables, side outputs."""

from kestrel.sinks.files import (
    read_partitioned,
    write_delimited,
    write_lines,
    write_partitioned,
    write_side_output,
)
from kestrel.sinks.catalog import register_table
from kestrel.sinks.keyed import KeyedLayout, read_keyed, write_keyed

__all__ = [
    "KeyedLayout",
    "read_keyed",
    "read_partitioned",
    "register_table",
    "write_delimited",
    "write_keyed",
    "write_lines",
    "write_partitioned",
    "write_side_output",
]
