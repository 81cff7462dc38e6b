"""Message topics (page views) as batch tables and as streams.

A topic row carries ``topic, partition, offset, timestamp, value`` as a Kafka
source presents it. On a cluster with the Kafka connector the stream is read
from the brokers; otherwise a folder of Parquet files with these columns
(a replay of the topic) is read as a file stream, one or more files per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW_MESSAGE_SCHEMA = (
    "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, value binary"
)


def read_topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """A replayed topic as a batch DataFrame."""
    return spark.read.schema(VIEW_MESSAGE_SCHEMA).parquet(path)


def read_topic(
    spark: SparkSession,
    folder: str | None = None,
    brokers: str | None = None,
    topic: str = "page_views",
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribes to a topic from ``starting_offsets``.

    With ``brokers`` the Kafka source is used (its connector must be on the
    classpath). Otherwise ``folder`` holds a replay of the topic as Parquet
    files, or is a pattern that matches such a file or folder; it is read as a file
    stream in order of modification time.
    """
    if brokers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select("topic", "partition", "offset", "timestamp", "value")
    if folder is None:
        raise ValueError("give either brokers or a replay folder")
    reader = spark.readStream.schema(VIEW_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.parquet(folder)
