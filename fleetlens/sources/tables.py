"""Reading stored tables and choosing where jobs keep their own output and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Scan a table over JDBC, split into ``num_partitions`` range reads when a column is given.

    Without partition options Spark reads the whole table in one task, so large tables
    should always pass a numeric ``partition_column`` with its bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode session
    with no setting gets a fresh folder of its own, set as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs keep stored tables and "
                "streaming checkpoints there")
        root = tempfile.mkdtemp(prefix="fleetlens-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Jobs that store tables or keep streaming checkpoints write only below this folder.
    """
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
