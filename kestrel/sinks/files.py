"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F



def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Replaces ``path`` with a text folder, one line per row of ``column``."""
    df.select(F.col(column)).write.mode("overwrite").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Replaces ``path`` with headerless delimited text, columns in their order.

    Values are written as they are (no quoting), so a row is ``concat_ws`` of
    its fields; NULL fields become empty.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    write_lines(df.select(line.alias("line")), path)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Writes Parquet partitioned by ``by``, overwriting only the partitions present in ``df``.

    Rows are rebalanced on ``by`` before the write: one hash shuffle sends
    each value to its own tasks, and adaptive execution splits any value
    larger than the advisory partition size (a hot day) over several tasks
    and merges small ones, so every task writes one folder with files of
    similar size, in a single pass over the input. Rows whose ``by`` is NULL
    go to the default partition.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a partitioned table back with an explicit schema, so partition values stay text."""
    return spark.read.schema(schema).parquet(path)


def write_side_output(df: DataFrame, path: str) -> int:
    """Writes rejected rows to their own folder and returns how many were written.

    The count is observed while writing, so it costs no second pass.
    """
    written = Observation("side-output")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return written.get["rows"]
