"""How vehicles and drivers spend their time, from the intervals between their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.functions.time import MICROS, epoch_micros, micros_day_index
from fleetlens.operators.sequences import with_next_time
from fleetlens.schemas import DAY_SECONDS, ORIGIN_EPOCH_S, STATUSES

BREAK_S = 3600  # longer intervals are silence or a break


def utilization_share(archive: DataFrame, break_s: int = BREAK_S) -> DataFrame:
    """Per (event day, vehicle): reporting time in seconds and the parts of it that are idle, enroute and on trip.

    The time up to the next event belongs to the earlier event's status. Intervals longer than
    ``break_s`` are left out; those over midnight are split between both days.
    """
    rows = (archive.where(F.col("timestamp").isNotNull())
            .select("vehicle_id", "status", "ingested_at", epoch_micros(F.col("timestamp")).alias("_us")))
    order = [F.col("ingested_at").asc_nulls_first(), F.col("status").asc_nulls_first()]
    start, end = F.col("_us"), F.col("_next_us")
    day = micros_day_index(start)
    midnight = (F.lit(ORIGIN_EPOCH_S) + (day + 1) * F.lit(DAY_SECONDS)) * F.lit(MICROS)
    part = lambda number, length: F.struct(number.cast("int").alias("event_day"), length.alias("us"))
    spent = (with_next_time(rows, ["vehicle_id"], order).where((end > start) & (end - start <= break_s * MICROS))
             .select("vehicle_id", "status", F.explode(F.when(end <= midnight, F.array(part(day, end - start))).otherwise(
                 F.array(part(day, midnight - start), part(day + 1, end - midnight)))).alias("_p"))
             .select("vehicle_id", "status", "_p.*"))
    total = F.sum("us")
    return (spent.groupBy("event_day", "vehicle_id")
            .agg((total / F.lit(float(MICROS))).alias("reporting_s"), *[
                (F.coalesce(F.sum(F.when(F.col("status") == status, F.col("us"))), F.lit(0)) / total).alias(f"{status}_share")
                for status in STATUSES]))


def driver_shifts(events: DataFrame, break_s: int = BREAK_S) -> DataFrame:
    """Per (event day, driver), whatever was driven: first and last event, active hours and fares.

    ``events`` holds each event once. Breaks longer than ``break_s`` are not active time.
    """
    us = epoch_micros(F.col("timestamp"))
    rows = (events.where(F.col("driver_id").isNotNull() & F.col("timestamp").isNotNull())
            .select(micros_day_index(us).cast("int").alias("event_day"), "driver_id", us.alias("_us"), to_money(F.col("fare")).alias("fare")))
    length = F.col("_next_us") - F.col("_us")
    return (with_next_time(rows, ["event_day", "driver_id"]).groupBy("event_day", "driver_id")
            .agg(F.timestamp_micros(F.min("_us")).alias("first_event"), F.timestamp_micros(F.max("_us")).alias("last_event"),
                 (F.coalesce(F.sum(F.when(length <= break_s * MICROS, length)), F.lit(0)) / F.lit(3600.0 * MICROS)).alias("active_hours"),
                 money_to_double(F.sum("fare")).alias("total_fare")))
