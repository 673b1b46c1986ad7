"""Message topics: the congestion feed as a batch table or a stream.

On a cluster the topic is a message bus read with Spark's Kafka source.  The same
envelope (``key, value, topic, partition, offset, timestamp, timestamp_type``)
can also be landed as Parquet files, which is how the feed is replayed offline;
both paths give the same columns, so every job downstream is unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadmart.schemas import MESSAGE


def _split(path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for a file path; a folder is read whole."""
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over landed files with a fixed schema (a single file or a folder of files)."""
    folder, name = _split(path)
    reader = spark.readStream.format(fmt).schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic messages as a stream, from the earliest file."""
    return file_stream(spark, path, MESSAGE, "parquet", max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic on a message bus as a stream (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().selectExpr(
        "key", "value", "topic", "partition", "offset", "CAST(timestamp AS TIMESTAMP_NTZ) AS timestamp",
        "timestampType AS timestamp_type")

