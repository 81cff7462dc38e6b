"""What was known before each event: running totals that split a busy key over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Times are put in order inside blocks of this length.
BLOCK = 24 * 60 * 60


def totals_before(events: DataFrame, key: str, time: str, value: str, block: int = BLOCK) -> DataFrame:
    """``events`` with ``earlier``, the rows of the same key with a strictly smaller time, and ``earlier_total``.

    Events are reduced to one row for each key and time, and these to one for each block of
    ``block`` time units. A running sum over blocks and one inside each block give the totals,
    so no task orders more than a block's distinct times or a key's blocks. Keys, whole-numbered
    times and values are not null. ``earlier_total`` is null if there is nothing earlier.
    """
    times = events.groupBy(key, time).agg(F.count("*").alias("rows"), F.sum(value).alias("total"))
    times = times.withColumn("block", F.expr(f"`{time}` div {block}"))
    blocks = times.groupBy(key, "block").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        key, "block", F.sum("rows").over(before).alias("rows_before"), F.sum("total").over(before).alias("total_before")
    )
    inside = Window.partitionBy(key, "block").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    rows = F.coalesce(F.sum("rows").over(inside), none)
    total = F.sum("total").over(inside)
    known = times.select(key, time, "block", rows.alias("rows"), total.alias("total")).join(blocks, [key, "block"])
    both = F.when(
        F.col("total").isNotNull() | F.col("total_before").isNotNull(),
        F.coalesce("total", none) + F.coalesce("total_before", none),
    )
    known = known.select(
        key, time, (F.col("rows") + F.coalesce("rows_before", none)).alias("earlier"), both.alias("earlier_total")
    )
    return events.join(known, [key, time])
