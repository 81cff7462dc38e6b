"""Runs a streaming aggregation and keeps what it emits after each micro-batch.

The stateful part (a streaming aggregation with its state store) runs in
Spark; after every micro-batch the emitted rows go through ``finish`` (a batch
transformation such as a sort and a limit) and are written to ``<sink>/epoch=<batch id>``. The write is an
overwrite of that batch's own folder, so a batch replayed after a failure
replaces its earlier output, and the checkpoint makes a restarted query resume
where it stopped without losing or double counting messages.

In complete mode the latest epoch is the current result; in append mode the
result is the union of all epochs; in update mode it is the newest row of every key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass
class SnapshotRun:
    """Where a stream's emitted snapshots live and how to read its result."""

    spark: SparkSession
    sink: str
    checkpoint: str
    output_mode: str
    empty: DataFrame
    last_epoch: int | None = None
    keys: Sequence[str] = ()

    def epochs(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.sink)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing was emitted yet
                return None
            raise

    def result(self) -> DataFrame:
        """The latest snapshot (complete), everything emitted (append) or each key's newest row (update)."""
        written = self.epochs()
        if written is None:
            return self.empty
        columns = [c for c in written.columns if c != "epoch"]
        if self.output_mode == "append":
            return written.select(*columns)
        if self.output_mode == "update":
            newest = written.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "epoch").alias("row"))
            return newest.select("row.*")
        last = self.last_epoch
        if last is None:
            last = written.agg(F.max("epoch")).first()[0]
        return written.where(F.col("epoch") == F.lit(last)).select(*columns)


def run_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "complete",
    once: bool = True,
    interval: str = "0 seconds",
    timeout: float | None = None,
    console: bool = False,
    keys: Sequence[str] = (),
) -> SnapshotRun:
    """Starts ``stream`` with a snapshot sink and waits for it.

    ``once`` drains what is available and stops (``availableNow``); otherwise
    the query runs on a processing-time ``interval`` until ``timeout`` seconds
    pass (or forever when ``timeout`` is None). With ``console`` each snapshot
    is also printed, untruncated. ``keys`` name the columns that tell rows apart in update mode.
    """
    spark = stream.sparkSession
    finish = finish or (lambda df: df)
    empty = finish(spark.createDataFrame([], stream.schema))
    run = SnapshotRun(spark, sink.rstrip("/"), checkpoint, output_mode, empty, keys=keys)

    def emit(batch: DataFrame, epoch: int) -> None:
        snapshot = finish(batch)
        snapshot.write.mode("overwrite").parquet(f"{run.sink}/epoch={epoch}")
        run.last_epoch = epoch
        if console:
            written = spark.read.schema(snapshot.schema).parquet(f"{run.sink}/epoch={epoch}")
            print(f"epoch {epoch}", *written.columns, sep="\t")
            for row in written.toLocalIterator():  # holds one part of the snapshot at a time
                print(*row, sep="\t")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once or timeout is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return run
