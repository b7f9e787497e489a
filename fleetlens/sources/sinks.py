"""Sinks: partitioned table writes that replace only the partitions they touch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("fleetlens")


def replace_partitions(df: DataFrame, location: str, partition_by: str | list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only partitions present in ``df``.

    Dynamic partition overwrite makes reruns idempotent: writing a day twice leaves one copy,
    and days absent from ``df`` are untouched. Rows are gathered by partition first, large ones over
    several tasks, so that a partition gets few files of a good size.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(location))


def append_partitions(df: DataFrame, location: str, partition_by: str | list[str]) -> None:
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df.write.mode("append").partitionBy(*cols).parquet(location)


def read_stored(spark: SparkSession, location: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def write_text_messages(messages: DataFrame, location: str) -> None:
    """Write the ``value`` column as UTF-8 text to a new folder, one message per line."""
    messages.select("value").write.text(location)
