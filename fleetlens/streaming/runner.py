"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import COST_FILES_SCHEMA, FEED_SCHEMA


def read_message_log(spark: SparkSession, folder: str, schema=FEED_SCHEMA,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A landed message log (Parquet files in ``folder``) as a stream; each file is read once.

    ``file_glob`` restricts the stream to matching file names in the folder. A micro-batch takes files up
    to a number or up to a size in bytes; only one of the two can be set.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def read_kafka_log(spark: SparkSession, servers: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same message-log shape from a Kafka topic (needs the Kafka connector on the cluster)."""
    from fleetlens.sources.feed import from_kafka
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "latest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka(reader.load())


def read_cost_drops(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Cost drops as a stream: Parquet files of (file_name, dropped_at, body) in ``folder``."""
    reader = spark.readStream.schema(COST_FILES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_cost_file_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON cost files landing in a folder, as (file_name, dropped_at, body) rows."""
    raw = (spark.readStream.option("wholetext", True).option("pathGlobFilter", "costs_day_*.json")
           .text(path))
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("dropped_at"),
                      F.col("value").alias("body"))


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an availableNow query to finish; raise if it failed or, with a limit, did not finish in time.

    There is no limit by default: a longer log takes longer.
    """
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 600) -> None:
    """Stop a running query once it has completed ``batches`` micro-batches (or ended)."""
    deadline = time.time() + timeout_s
    while query.isActive and time.time() < deadline:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= batches:
            break
        time.sleep(0.2)
    query.stop()


def checkpoint_of(base: str, name: str) -> str:
    return os.path.join(base, "_checkpoints", name)
