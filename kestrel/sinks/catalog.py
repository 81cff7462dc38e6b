"""Names stored datasets for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, name: str, path: str, schema: str, replace: bool = True) -> DataFrame:
    """Makes the Parquet data at ``path`` queryable as ``name`` and returns it.

    With ``replace`` an existing name is dropped and defined again; otherwise
    an existing name is kept as it is. The schema is applied on read, so
    partition values keep their declared types.
    """
    if not replace and spark.catalog.tableExists(name):
        return spark.table(name)
    table = spark.read.schema(schema).parquet(path)
    table.createOrReplaceTempView(name)
    return table
