"""Keyed result tables fed by update-mode streams.

Each micro-batch's updated rows are written to ``<table>/batch_id=<n>`` with overwrite, so a
replayed batch replaces its own folder. The current table is the newest version of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))
    return write


def current_rows(spark: SparkSession, table_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest row per key across all batch folders (a partially aggregated max)."""
    versions = spark.read.parquet(table_path)
    values = [c for c in columns if c not in keys]
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]) \
        .select(*columns)
