"""Live utilization metrics from the telemetry stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.operators.utilization import is_idle, trip_of_on_trip, zone_utilization
from fleetlens.schemas import METRIC_COLUMNS
from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of
from fleetlens.streaming.upserts import batch_writer, current_rows

METRICS_TRIGGER = "10 seconds"


METRICS_SCHEMA = ("window_start timestamp, window_end timestamp, zone string, active_vehicles long, idle_ratio double, "
                  "trips_in_window long, total_fare double, batch_id long")
PART_KEYS = ["window_start", "window_end", "zone", "vehicle_id", "trip"]


def windowed_parts_stream(decoded: DataFrame, width: str = "1 minute", lateness: str = "3 hours") -> DataFrame:
    """What each vehicle and trip adds to a window of event time in a zone (update mode).

    State has one small row for each of them and no row for a whole zone, so a busy zone is spread
    over all tasks. It is dropped once the watermark passes the window.
    """
    rows = decoded.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    return (rows.groupBy(F.window("event_time", width).alias("w"), "zone", "vehicle_id", trip_of_on_trip().alias("trip"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_idle()).alias("idle"),
                 F.sum(to_money(F.col("fare"))).alias("fare"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "zone", "vehicle_id", "trip",
                    "events", "idle", "fare"))


def windowed_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """Zone metrics per window, put together from what the stream has stored."""
    parts = current_rows(spark, table_path, PART_KEYS, [*PART_KEYS, "events", "idle", "fare"])
    return (parts.groupBy("window_start", "window_end", "zone")
            .agg(F.count_distinct("vehicle_id").alias("active_vehicles"), (F.sum("idle") / F.sum("events")).alias("idle_ratio"),
                 F.count_distinct("trip").alias("trips_in_window"), money_to_double(F.sum("fare")).alias("total_fare"))
            .select(*METRIC_COLUMNS))


def start_windowed_metrics(messages: DataFrame, table_path: str, base: str, available_now: bool = False,
                           trigger: str = METRICS_TRIGGER, lateness: str = "3 hours") -> StreamingQuery:
    """Keeps the table that :func:`windowed_metrics` reads."""
    parts = windowed_parts_stream(fd.decode_telemetry(messages), lateness=lateness)
    writer = (parts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_of(base, "windowed_metrics"))
              .foreachBatch(batch_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def microbatch_metrics_writer(table_path: str, label_s: int = 15, clock: Callable[[], dt.datetime] = utc_now,
                              approx: bool = True):
    """foreachBatch function: zone metrics of each micro-batch alone, labelled by the clock.

    The batch is labelled ``[now - label_s, now]``; no state is carried between batches and
    an empty batch writes nothing. Output goes to ``batch_id=<n>`` so replays replace it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = clock()
        start = now - dt.timedelta(seconds=label_s)
        metrics = (zone_utilization(batch, approx=approx)
                   .select(F.lit(start).cast("timestamp").alias("window_start"),
                           F.lit(now).cast("timestamp").alias("window_end"), "zone",
                           F.col("active_vehicles").cast("long"), "idle_ratio",
                           F.col("trips_in_window").cast("long"), "total_fare"))
        metrics.select(*METRIC_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def start_speed_layer(messages: DataFrame, table_path: str, base: str, available_now: bool = False,
                      trigger: str = METRICS_TRIGGER, label_s: int = 15,
                      clock: Callable[[], dt.datetime] = utc_now, approx: bool = True) -> StreamingQuery:
    decoded = fd.decode_telemetry(messages)
    writer = (decoded.writeStream.option("checkpointLocation", checkpoint_of(base, "speed_layer"))
              .foreachBatch(microbatch_metrics_writer(table_path, label_s, clock, approx)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
