"""Dropping redelivered messages from the stream by broker position.

Each micro-batch keeps its first copy of every (broker_partition, broker_offset) and leaves out
those that an earlier batch stored. Copies carry the arrival time of their message, so only
positions from the last hour of ``broker_ts`` are looked up; a first copy counts however late it
lands. Messages without a vehicle are stored too and left out on reading: a later copy must not
take the place of a first one that names no vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import MICROS
from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of
from fleetlens.streaming.upserts import batch_writer

POSITION = ["broker_partition", "broker_offset"]
DEDUP_COLUMNS = ["ingest_id", "broker_partition", "broker_offset", "broker_ts", "vehicle_id", "trip_id",
                 "driver_id", "lat", "lon", "speed", "status", "fare", "zone", "timestamp", "sim_day"]


def first_copies(decoded: DataFrame) -> DataFrame:
    """The copy with the lowest ingest_id at each broker position (a partially aggregated min)."""
    values = [c for c in DEDUP_COLUMNS if c not in POSITION]
    return (decoded.groupBy(*POSITION).agg(F.min(F.struct(*values)).alias("_k"))
            .select(*[F.col(c) if c in POSITION else F.col(f"_k.{c}").alias(c) for c in DEDUP_COLUMNS]))


def new_copies_writer(table_path: str, lateness_s: int = 3600):
    """foreachBatch function: stores the messages of a batch that no earlier batch has stored."""
    store = batch_writer(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch)
        if batch_id > 0:
            stored = (batch.sparkSession.read.parquet(table_path).where(F.col("batch_id") < batch_id)
                      .select(*POSITION, "broker_ts"))
            newest = stored.agg(F.max(F.unix_micros("broker_ts"))).first()[0]
            if newest is not None:
                recent = stored.where(F.col("broker_ts") >= F.timestamp_micros(F.lit(newest - lateness_s * MICROS)))
                firsts = firsts.join(recent.select(*POSITION), POSITION, "left_anti")
        store(firsts.select(*DEDUP_COLUMNS), batch_id)
    return write


def deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    """What the stream has stored so far, one row per archivable message."""
    return fd.archivable(spark.read.parquet(table_path).select(*DEDUP_COLUMNS))


def start_feed_dedup(messages: DataFrame, table_path: str, base: str, available_now: bool = False,
                     trigger: str = "15 seconds") -> StreamingQuery:
    writer = (fd.decode_telemetry(messages).writeStream
              .option("checkpointLocation", checkpoint_of(base, "feed_dedup"))
              .foreachBatch(new_copies_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
