"""Tables and files that several steps share, kept in the session's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from kestrel.session import stored

__all__ = ["file_system", "read_table", "stored"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder or file, and the path inside it."""
    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            uri = "s3://" + uri[len(scheme) :]
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)
