"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch's percentile is off by at most one in this many rows.
ACCURACY = 10_000


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], accuracy: int = ACCURACY
) -> DataFrame:
    """(keys, rows, percentiles): the exact percentile of ``value`` for each of ``shares``, as doubles.

    Between two values a percentile lies on the line that connects them. One pass keeps a small
    sketch for each group, which gives a bracket around every percentile. A second pass counts
    the rows below each bracket and the values inside it, so only these few are put in order.
    Keys are not null; rows without a value do not count, and a group without any is left out.
    """
    given = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"))
    margin = 2 / accuracy
    ends = [min(max(share + side * margin, 0.0), 1.0) for share in shares for side in (-1, 1)]
    sketched = given.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("value", ends, accuracy).alias("ends"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    # in a small group the margin is less than one row, so all of its values are put in order
    small = F.col("rows") <= accuracy
    brackets = sketched.select(
        *keys,
        "rows",
        F.array(
            *(
                F.struct(
                    F.lit(i).alias("i"),
                    F.lit(share).alias("share"),
                    F.when(small, F.col("least")).otherwise(F.get("ends", F.lit(2 * i))).alias("low"),
                    F.when(small, F.col("most")).otherwise(F.get("ends", F.lit(2 * i + 1))).alias("high"),
                )
                for i, share in enumerate(shares)
            )
        ).alias("brackets"),
    )
    placed = given.join(brackets, list(keys)).select(*keys, "rows", "value", F.explode("brackets").alias("b"))
    inside = F.when(F.col("value") >= F.col("b.low"), F.col("value"))  # null below the bracket
    counted = (
        placed.where(F.col("value") <= F.col("b.high"))
        .groupBy(*keys, "rows", "b.i", "b.share", inside.alias("value"))
        .agg(F.count("*").alias("times"))
    )
    order = Window.partitionBy(*keys, "i").orderBy(F.asc_nulls_first("value"))
    upto = F.sum("times").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.col("share") * (F.col("rows") - 1)
    ranked = counted.withColumn("upto", upto).withColumn("place", place)
    found = ranked.groupBy(*keys, "rows", "i", "place").agg(
        F.min(F.when(F.col("upto") > F.floor("place"), F.col("value"))).cast("double").alias("lower"),
        F.min(F.when(F.col("upto") > F.ceil("place"), F.col("value"))).cast("double").alias("upper"),
    )
    between = F.col("lower") + (F.col("upper") - F.col("lower")) * (F.col("place") - F.floor("place"))
    return found.groupBy(*keys, "rows").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", between.alias("value")))), lambda x: x["value"]).alias(
            "percentiles"
        )
    )
