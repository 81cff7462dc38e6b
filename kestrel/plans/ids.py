"""Identifier files: cleaning, seeded shuffling and random packing into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.sampling import pack_random_groups, packed_lines, shuffle_rows
from kestrel.session import run_folder
from kestrel.sinks.files import write_lines
from kestrel.sources.ids import parse_ids
from kestrel.sources.lines import read_lines, table_path

DEFAULT_SEED = 42


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ids(read_lines(spark, table_path(data_dir, "id_lines")))


def read_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned identifiers, one row per non-blank line."""
    return _ids(spark, data_dir)


def shuffle_ids(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded random permutation of all identifiers as (pos, id)."""
    return shuffle_rows(_ids(spark, data_dir), seed)


def shuffle_and_pack_ids(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_size: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Shuffles the identifiers, packs them into lines of 1..max_size, writes the lines as text.

    Returns the written lines read back.
    """
    lines = packed_lines(pack_random_groups(_ids(spark, data_dir), seed, max_size=max_size))
    path = target or run_folder(spark, "packed_ids")
    write_lines(lines, path)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the raw ``id_lines`` view.

IDS_SQL = r"""
SELECT id FROM (SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS id FROM id_lines)
WHERE id <> ''
"""
