"""Raw line datasets.

A job's raw input is a bag of text lines. It arrives either as text files
(``spark.read.text``) or as a Parquet table with a single string column ``line``
holding one line per row. Both come out as a DataFrame with one column ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """One row per line: column ``line``.

    ``fmt`` is 'parquet' (a one-column line table) or 'text'; by default it is
    taken from the path's suffix. Only the ``line`` column is read.
    """
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        lines = spark.read.parquet(path).select(F.col("line"))
    elif fmt == "text":
        lines = spark.read.text(path).select(F.col("value").alias("line"))
    else:
        raise ValueError(f"unknown line format: {fmt}")
    return lines

