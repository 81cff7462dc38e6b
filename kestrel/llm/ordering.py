"""Places of rows in a total order, found without bringing all rows together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.session import default_parallelism

#: Row numbers given by Spark hold the partition above this many bits and the row below them.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str | Column], name: str = "place") -> DataFrame:
    """``rows`` with their places from 0 in ``order``, in a column ``name``.

    Rows are dealt into sorted ranges and stored; a row's place is the number of rows in the
    ranges before its own plus its place there. Equal rows get neighbouring places.
    """
    width = default_parallelism(rows.sparkSession)
    ranges = rows.repartitionByRange(width, *order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("__row", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("__row", _ROW_BITS)
    sizes = ranges.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    # one row for each range, so this window and its broadcast stay small
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    placed = ranges.withColumn("__part", part).join(F.broadcast(starts), "__part")
    inside = F.col("__row").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn(name, F.col("__start") + inside).drop("__row", "__part", "__start")
