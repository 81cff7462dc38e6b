"""Headerless delimited text read with a declared schema (columns bound by position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Reads delimited text files without a header; fields map to ``schema`` by position.

    Missing fields are NULL and extra fields are ignored; no type is inferred.
    Quotation marks are ordinary characters.
    """
    return spark.read.options(sep=sep, quote="", header="false", mode="PERMISSIVE").schema(schema).csv(path)
