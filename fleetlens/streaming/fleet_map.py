"""A live map of the fleet: where each vehicle is, what it does and how long it has been silent.

The stream's state is one small row for each vehicle, so late and repeated messages need no
watermark: they lose against the newer state, however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import seconds_between
from fleetlens.operators.ledger import plain_vehicle_id
from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of
from fleetlens.streaming.upserts import batch_writer, current_rows

STATE_COLUMNS = ["vehicle_id", "latest", "located", "arrival_us"]


def newest_states(decoded: DataFrame) -> DataFrame:
    """Per vehicle its ``latest`` event, the latest that was ``located`` and the last arrival.

    Equal times go to the lowest ingest_id. A position of exactly (0, 0) is a fault of the
    receiver. Messages without vehicle or time share a row without vehicle_id, which only tells
    when the last of them arrived.
    """
    known = F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull()
    when = [F.unix_micros("event_time").alias("us"), (-F.col("ingest_id")).alias("first")]
    located = known & F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    return (decoded.groupBy(F.when(known, plain_vehicle_id(F.col("vehicle_id"))).alias("vehicle_id"))
            .agg(F.max(F.when(known, F.struct(*when, "status", "zone", "driver_id", "trip_id"))).alias("latest"),
                 F.max(F.when(located, F.struct(*when, "lat", "lon"))).alias("located"),
                 F.max(F.unix_micros("broker_ts")).alias("arrival_us")))


def start_fleet_map(messages: DataFrame, table_path: str, base: str,
                    available_now: bool = False, trigger: str = "10 seconds") -> StreamingQuery:
    writer = (newest_states(fd.decode_telemetry(messages)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_of(base, "fleet_map"))
              .foreachBatch(batch_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def fleet_map(spark: SparkSession, table_path: str) -> DataFrame:
    """The map as it stands: one row per vehicle. ``silent_s`` runs up to the last arrival of any message."""
    states = current_rows(spark, table_path, ["vehicle_id"], STATE_COLUMNS)
    now_us = spark.read.parquet(table_path).agg(F.max("arrival_us")).first()[0]
    return states.where("vehicle_id is not null").select(
        "vehicle_id", F.timestamp_micros("latest.us").alias("last_seen"),
        "latest.status", "latest.zone", "latest.driver_id", "latest.trip_id",
        F.timestamp_micros("located.us").alias("position_time"), "located.lat", "located.lon",
        seconds_between(F.lit(now_us).cast("long"), F.col("latest.us")).alias("silent_s"))
