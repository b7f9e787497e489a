"""How busy each zone is and what it earns, per zone, event-time window, hour or day.

The metrics, shared by every variant:

* ``active_vehicles``  distinct non-null vehicle ids that reported, idle ones included;
* ``idle_ratio``       rows with status exactly ``idle`` over all rows of the group
                       (null and other statuses count only in the denominator);
* ``trips_in_window``  distinct non-null trip ids among rows with status exactly ``on_trip``;
* ``total_fare``       exact (decimal) sum of the fare increments, null if all are null.

Distinct counts are exact by default; ``approx=True`` uses HyperLogLog++ sketches, which keep
the aggregation buffer fixed-size however many vehicles or trips a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.functions.time import MICROS, epoch_micros

# Relative standard error of the sketches used by approx=True (the promised bound is 5%).
APPROX_RSD = 0.02


def is_idle() -> Column:
    return F.col("status") == F.lit("idle")


def trip_of_on_trip() -> Column:
    """trip_id of an ``on_trip`` row, null otherwise."""
    return F.when(F.col("status") == F.lit("on_trip"), F.col("trip_id"))


def exact_fare_sum(col: str = "fare") -> Column:
    return money_to_double(F.sum(to_money(F.col(col))))


def distinct_count(col: Column, approx: bool) -> Column:
    if approx:
        return F.approx_count_distinct(col, APPROX_RSD)
    return F.count_distinct(col)


def utilization_aggs(approx: bool = False) -> list[Column]:
    return [
        distinct_count(F.col("vehicle_id"), approx).alias("active_vehicles"),
        (F.count_if(is_idle()) / F.count(F.lit(1))).alias("idle_ratio"),
        distinct_count(trip_of_on_trip(), approx).alias("trips_in_window"),
        exact_fare_sum().alias("total_fare"),
    ]


def zone_utilization(events: DataFrame, approx: bool = False) -> DataFrame:
    """One row per zone value (null zone is its own group) over all given rows."""
    return events.groupBy("zone").agg(*utilization_aggs(approx))


def with_event_micros(events: DataFrame) -> DataFrame:
    if "event_time" in events.columns:
        return events.withColumn("_us", F.unix_micros(F.col("event_time")))
    return events.withColumn("_us", epoch_micros(F.col("timestamp")))


def windowed_utilization(events: DataFrame, width_s: int = 60) -> DataFrame:
    """Tumbling event-time windows of ``width_s`` seconds aligned to the epoch, per zone.

    Window bounds are computed from epoch microseconds, so they are whole UTC minutes or
    hours whatever the session time zone.
    """
    width = width_s * MICROS
    rows = with_event_micros(events).filter(F.col("_us").isNotNull())
    rows = rows.withColumn("_w", F.col("_us") - F.pmod(F.col("_us"), F.lit(width)))
    return (rows.groupBy("_w", "zone").agg(*utilization_aggs())
            .select(F.timestamp_micros(F.col("_w")).alias("window_start"),
                    F.timestamp_micros(F.col("_w") + F.lit(width)).alias("window_end"),
                    "zone", "active_vehicles", "idle_ratio", "trips_in_window", "total_fare"))


def sliding_utilization(events: DataFrame, width_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Windows of ``width_s`` seconds starting at every multiple of ``slide_s``.

    Rows are first reduced to one row per (slide bucket, zone, vehicle, trip) with partial
    counts and exact fare sums, and only those compact rows are copied into the
    ``width_s / slide_s`` windows that cover them. The copy factor therefore applies to
    distinct combinations, not to raw events.
    """
    if width_s % slide_s:
        raise ValueError("width_s must be a multiple of slide_s")
    copies = width_s // slide_s
    slide = slide_s * MICROS
    rows = with_event_micros(events).filter(F.col("_us").isNotNull())
    partial = (rows.groupBy((F.col("_us") - F.pmod(F.col("_us"), F.lit(slide))).alias("_b"),
                            "zone", "vehicle_id", trip_of_on_trip().alias("_trip"))
               .agg(F.count(F.lit(1)).alias("_n"), F.count_if(is_idle()).alias("_idle"),
                    F.sum(to_money(F.col("fare"))).alias("_fare")))
    expanded = partial.withColumn(
        "_w", F.explode(F.sequence(F.col("_b") - F.lit((copies - 1) * slide), F.col("_b"),
                                   F.lit(slide))))
    width = width_s * MICROS
    return (expanded.groupBy("_w", "zone")
            .agg(F.count_distinct("vehicle_id").alias("active_vehicles"),
                 (F.sum("_idle") / F.sum("_n")).alias("idle_ratio"),
                 F.count_distinct("_trip").alias("trips_in_window"),
                 money_to_double(F.sum("_fare")).alias("total_fare"))
            .select(F.timestamp_micros(F.col("_w")).alias("window_start"),
                    F.timestamp_micros(F.col("_w") + F.lit(width)).alias("window_end"),
                    "zone", "active_vehicles", "idle_ratio", "trips_in_window", "total_fare"))


def flag_high_idle(metrics: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Adds ``high_idle``: idle_ratio strictly above ``cutoff``."""
    return metrics.withColumn("high_idle", F.col("idle_ratio") > F.lit(cutoff))


def hourly_profile(archive: DataFrame) -> DataFrame:
    """Per zone and UTC hour of day: events, idle share, fares, trips and trips per day seen."""
    rows = archive.filter(F.col("timestamp").isNotNull()).withColumn(
        "_us", epoch_micros(F.col("timestamp")))
    day_us = 86400 * MICROS
    rows = rows.withColumns({
        "hour": (F.pmod(F.col("_us"), F.lit(day_us)) / F.lit(3600 * MICROS)).cast("int"),
        "_day": ((F.col("_us") - F.pmod(F.col("_us"), F.lit(day_us))) / F.lit(day_us)).cast("long"),
    })
    return (rows.groupBy("zone", "hour")
            .agg(F.count(F.lit(1)).alias("events"),
                 (F.count_if(is_idle()) / F.count(F.lit(1))).alias("idle_ratio"),
                 exact_fare_sum().alias("total_fare"),
                 F.count_distinct(trip_of_on_trip()).alias("trips"),
                 F.count_distinct("_day").alias("days_observed"))
            .withColumn("trips_per_day", F.col("trips") / F.col("days_observed")))


def zone_daily_earnings(archive: DataFrame) -> DataFrame:
    """Per stored sim_day and zone: active vehicles, trips, exact fares and events."""
    return (archive.filter(F.col("sim_day").isNotNull())
            .groupBy("sim_day", "zone")
            .agg(F.count_distinct("vehicle_id").alias("active_vehicles"),
                 F.count_distinct(trip_of_on_trip()).alias("trips"),
                 exact_fare_sum().alias("total_fare"),
                 F.count(F.lit(1)).alias("events")))


def fleet_daily_kpis(archive: DataFrame) -> DataFrame:
    """Fleet-wide figures per stored sim_day (null day is its own row)."""
    return (archive.groupBy("sim_day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 (F.count_if(is_idle()) / F.count(F.lit(1))).alias("idle_ratio"),
                 F.count_distinct(trip_of_on_trip()).alias("trips"),
                 exact_fare_sum().alias("total_fare")))


def daily_active_vehicles_approx(archive: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per stored sim_day: exact events, sketched distinct vehicles and trips."""
    return (archive.groupBy("sim_day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
                 F.approx_count_distinct(trip_of_on_trip(), rsd).alias("trips")))
