"""Cut documents into shards along a Hilbert curve through their metadata.

Every metadata column is a dimension, quantised to a few bits. Documents are ordered by their
place on a Hilbert curve through all cells, which keeps neighbours in every dimension close
together, and the order is cut into runs of equal length. So a shard covers a small range of
every column at once, and a reader that filters on any of them can skip most files by the
smallest and largest values in their footers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kestrel.llm.ordering import numbered
from kestrel.llm.storage import read_table
from kestrel.session import default_parallelism, run_folder

SHARDS = 24
#: Every dimension has 2^BITS cells.
BITS = 6
DIMENSIONS = ("source", "lang", "n_chars")


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each cell; ``cells`` has a row for each dimension.

    Turns the coordinates step by step, from the coarsest bit on, into those of the curve's
    own frame; their bits, taken in turn from all dimensions, are the place.
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            upper = axes[i] >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axes[i] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    places = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | axis >> bit & 1
    return places


def cell_starts(rows: DataFrame, column: str, bits: int = BITS) -> list:
    """At most 2^bits - 1 values at which a new cell begins, ascending.

    Numbers are cut into cells with about equally many rows; other values into cells with
    equally many distinct values.
    """
    most = (1 << bits) - 1
    if isinstance(rows.schema[column].dataType, NumericType):
        shares = [i / (most + 1) for i in range(1, most + 1)]
        return sorted(set(rows.agg(F.percentile_approx(column, shares)).first()[0] or []))
    values = numbered(rows.where(F.col(column).isNotNull()).select(column).distinct(), [column])
    size = values.count()
    part = F.floor(F.col("place") * most / max(size, 1))
    first = values.groupBy(part.alias("part")).agg(F.min(column).alias("start"))
    return sorted(row.start for row in first.collect())


def cell(column: str, starts: list, bits: int) -> F.Column:
    """The cell that a value lies in, 0 for null; few cells spread over the whole range."""
    number = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col(column)))
    return F.floor(F.shiftleft(number, bits) / (len(starts) + 1))


def curve_place(rows: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> F.Column:
    """The place of a row of ``rows`` on the curve; a null lies before all other values."""
    packed = F.lit(0).cast("bigint")
    for column in dimensions:
        packed = F.shiftleft(packed, bits) + cell(column, cell_starts(rows, column, bits), bits)
    count = len(dimensions)

    @F.arrow_udf("bigint")
    def place(values: pa.Array) -> pa.Array:
        codes = values.to_numpy()
        cells = np.stack([codes >> bits * i & (1 << bits) - 1 for i in reversed(range(count))])
        return pa.array(hilbert_places(cells, bits))

    return place(packed)


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int = SHARDS,
    dimensions: Sequence[str] = DIMENSIONS,
    doc_id: str = "doc_id",
) -> None:
    """Write ``documents`` to ``path``, a folder for each shard, along the curve through ``dimensions``.

    Numbers of rows in two shards differ by one at most; if there are fewer rows than shards,
    some stay empty. Documents in the same cell are ordered by id, so a cell of any size can be
    cut; only rows that repeat an id and lie on a cut stay together. All columns are kept, but
    one named ``shard`` is replaced. An empty table gives one empty file.
    """
    curve = curve_place(documents, dimensions)
    keys = numbered(documents.select(curve.alias("curve"), F.col(doc_id).alias("id")), ["curve", "id"])
    total = keys.count()
    starts = [-(-shard * total // shards) for shard in range(1, shards)]
    found = {r.place: r for r in keys.where(F.col("place").isin(starts)).collect()}
    key = F.struct(F.col("__curve").alias("curve"), F.col(doc_id).alias("id"))
    id_type = documents.schema[doc_id].dataType
    cuts = [
        F.struct(F.lit(r.curve).cast("bigint").alias("curve"), F.lit(r.id).cast(id_type).alias("id"))
        for r in (found[start] for start in starts if start in found)
    ]
    shard = reduce(lambda a, b: a + b, ((cut <= key).cast("int") for cut in cuts), F.lit(0))
    order = ["shard", "__curve", doc_id]
    placed = documents.drop("shard").withColumn("__curve", curve).withColumn("shard", shard)
    width = max(shards, default_parallelism(documents.sparkSession))
    dealt = placed.repartitionByRange(width, *order).sortWithinPartitions(*order).drop("__curve")
    dealt.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Columns of written shards with ``shard``, and ``slot``, the row's place from 0 in its shard."""
    rows = spark.read.schema(f"{schema}, shard int").parquet(path)
    rows = rows.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    sizes = rows.groupBy("shard", "__file").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "__file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    placed = rows.join(F.broadcast(starts), ["shard", "__file"])
    return placed.withColumn("slot", F.col("__start") + F.col("__row")).drop("__file", "__row", "__start")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as 24 shards, and tell where each one lies, with its size and checksum."""
    path = run_folder(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), path)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path, "doc_id bigint, text string").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
