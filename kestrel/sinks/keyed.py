"""Keyed tables: one row per primary key, laid out for key lookups and range scans.

A table is a folder of versions. A load merges its rows into the current version
(``kestrel.operators.keyed.upsert_by_key``) and writes the result as the next one, so it
never overwrites what it reads, and a failed load leaves the current version intact.
Older versions stay until someone removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedLayout:
    """How a keyed table is stored.

    ``partition_by`` names a column that becomes folders (pruned by equality
    filters); ``order`` is the clustering order of rows within the table, as
    (column, ascending) pairs.
    """

    key: Sequence[str]
    order: Sequence[tuple[str, bool]] = field(default_factory=tuple)
    partition_by: str | None = None

    def order_columns(self) -> list[Column]:
        return [F.asc(c) if ascending else F.desc(c) for c, ascending in self.order]


def write_keyed(df: DataFrame, path: str, layout: KeyedLayout) -> str:
    """Writes ``df`` as a keyed table at the new folder ``path`` and returns the path.

    Rows are range-partitioned on the partition column and the key, then sorted
    in clustering order, so each file holds a narrow key range (tight min/max
    statistics for pushed-down filters) and a hot partition value is spread
    over several tasks instead of one.
    """
    range_cols = ([layout.partition_by] if layout.partition_by else []) + list(layout.key)
    laid_out = df.repartitionByRange(*[F.col(c) for c in range_cols])
    sort_cols = ([F.col(layout.partition_by)] if layout.partition_by else []) + layout.order_columns()
    if sort_cols:
        laid_out = laid_out.sortWithinPartitions(*sort_cols)
    writer = laid_out.write.mode("errorifexists")
    if layout.partition_by:
        writer = writer.partitionBy(layout.partition_by)
    writer.parquet(path)
    return path


def read_keyed(spark: SparkSession, path: str, schema: str, partition_by: str | None = None) -> DataFrame:
    """Reads one version of a keyed table with its declared schema.

    Folder names cannot hold an empty text, so in the partition column a missing value is one.
    """
    stored = spark.read.schema(schema).parquet(path)
    if partition_by is None:
        return stored
    return stored.withColumn(partition_by, F.coalesce(partition_by, F.lit("")))


def current_version(spark: SparkSession, table: str) -> int:
    """Number of the newest completely written version of a table; 0 if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [str(found.getPath().getParent().getName()) for found in files.globStatus(pattern) or []]
    return max((int(name.removeprefix("version=")) for name in done), default=0)
