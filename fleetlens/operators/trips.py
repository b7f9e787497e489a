"""Trips and distances rebuilt from archived positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.money import money_to_double, to_money
from fleetlens.functions.time import MICROS, epoch_micros, micros_day_index
from fleetlens.operators.sequences import group_quantiles
from fleetlens.schemas import DAY_SECONDS, ORIGIN_EPOCH_S


def trip_rollup(archive: DataFrame) -> DataFrame:
    """One row per trip id over ``on_trip`` rows: vehicle, first/last event, events, fare."""
    rows = (archive.filter((F.col("status") == "on_trip") & F.col("trip_id").isNotNull()
                           & F.col("timestamp").isNotNull())
            .withColumn("_us", epoch_micros(F.col("timestamp"))))
    return (rows.groupBy("trip_id")
            .agg(F.min("vehicle_id").alias("vehicle_id"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                 F.count(F.lit(1)).alias("events"),
                 money_to_double(F.sum(to_money(F.col("fare")))).alias("total_fare"))
            .select("trip_id", "vehicle_id", "vehicles",
                    F.timestamp_micros("_first").alias("first_event"),
                    F.timestamp_micros("_last").alias("last_event"), "events", "total_fare",
                    ((F.col("_last") - F.col("_first")) / F.lit(float(MICROS))).alias("duration_s")))


def path_lengths(archive: DataFrame, keys: dict[str, Column], bucket_s: int = 3600) -> DataFrame:
    """Per group of rows: haversine distance between consecutive valid positions, and their number.

    ``keys`` names the columns that make up a group; they may use the event micros in ``_us``.
    Rows are ordered by event time, then ingested_at (then position, for a stable order).
    Consecutive pairs are formed inside hourly segments of a group, and each segment's first point is
    linked to the previous segment's last point through a one-row-per-segment summary, so a
    vehicle that reports around the clock is spread over many tasks.
    """
    rows = (archive.filter(F.col("timestamp").isNotNull() & F.col("lat").isNotNull()
                           & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
            .withColumn("_us", epoch_micros(F.col("timestamp")))
            .select(*[c.alias(name) for name, c in keys.items()], "lat", "lon", F.unix_micros("ingested_at").alias("_ing"), "_us"))
    bucket = bucket_s * MICROS
    rows = rows.withColumn("_seg", ((F.col("_us") - F.pmod(F.col("_us"), F.lit(bucket))) / F.lit(bucket)).cast("long"))
    order = ["_us", "_ing", "lat", "lon"]
    seg = Window.partitionBy(*keys, "_seg").orderBy(*order)
    steps = rows.withColumn(
        "_d", haversine_km(F.lag("lat").over(seg), F.lag("lon").over(seg), F.col("lat"), F.col("lon")))
    point = F.struct(*[F.col(c) for c in order])
    segments = (steps.groupBy(*keys, "_seg")
                .agg(F.sum("_d").alias("_inner"), F.count(F.lit(1)).alias("_n"),
                     F.min(point).alias("_first"), F.max(point).alias("_last")))
    prior = Window.partitionBy(*keys).orderBy("_seg")
    linked = segments.withColumn("_prev", F.lag("_last").over(prior)).withColumn(
        "_link", haversine_km(F.col("_prev.lat"), F.col("_prev.lon"),
                              F.col("_first.lat"), F.col("_first.lon")))
    return (linked.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("points"),
                 (F.coalesce(F.sum("_inner"), F.lit(0.0)) + F.coalesce(F.sum("_link"), F.lit(0.0)))
                 .alias("distance_km")))


def vehicle_distance(archive: DataFrame, origin_s: int = ORIGIN_EPOCH_S,
                     day_seconds: int = DAY_SECONDS, bucket_s: int = 3600) -> DataFrame:
    """Per (event day, vehicle): driven distance and number of valid positions."""
    day = micros_day_index(F.col("_us"), origin_s, day_seconds).cast("int")
    return path_lengths(archive, {"event_day": day, "vehicle_id": F.col("vehicle_id")}, bucket_s)


def fare_anomalies(events: DataFrame, spread: float = 3.0) -> DataFrame:
    """Trips whose fare per minute or kilometre lies far outside that of other trips in their zone and hour.

    ``events`` holds each event once. A rate is far outside when its logarithm is more than ``spread``
    interquartile ranges below the lower or above the upper quartile; rates that are not positive are low.
    """
    rows = events.where((F.col("status") == "on_trip") & F.col("trip_id").isNotNull() & F.col("timestamp").isNotNull())
    us = epoch_micros(F.col("timestamp"))
    first_zone = F.min(F.when(F.col("zone").isNotNull(), F.struct(us.alias("us"), "ingested_at", "zone")))
    trips = (rows.groupBy("trip_id")
             .agg(F.min(us).alias("_from"), F.max(us).alias("_to"), F.sum(to_money(F.col("fare"))).cast("double").alias("_fare"),
                  first_zone["zone"].alias("zone"))
             .join(path_lengths(rows, {"trip_id": F.col("trip_id")}), "trip_id", "left"))
    minutes = (F.col("_to") - F.col("_from")) / F.lit(60.0 * MICROS)
    rate = lambda per: F.when(per != 0, F.col("_fare") / F.when(per != 0, per))
    rates = trips.select("trip_id", "zone", (F.pmod(F.floor(F.col("_from") / (3600 * MICROS)), F.lit(24))).cast("int").alias("hour"),
                         rate(minutes).alias("minute"), rate(F.col("distance_km")).alias("km"))
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.ln(k).alias("log")) for k in ("minute", "km")]))
    usual = group_quantiles(rates.select("zone", "hour", kinds.alias("_r")).select("zone", "hour", "_r.*").where(F.col("log").isNotNull()),
                            ["kind", "zone", "hour"], "log", {"q1": 0.25, "q3": 0.75})
    for kind in ("minute", "km"):
        limits = usual.where(F.col("kind") == kind).select(F.col("zone").alias("_zone"), F.col("hour").alias("_hour"), "q1", "q3")
        margin = spread * (F.col("q3") - F.col("q1"))
        flag = (F.when((F.col(kind) <= 0) | (F.ln(kind) < F.col("q1") - margin), "low")
                .when(F.ln(kind) > F.col("q3") + margin, "high"))
        rates = (rates.join(limits, F.col("zone").eqNullSafe(F.col("_zone")) & (F.col("hour") == F.col("_hour")), "left")
                 .withColumn(f"{kind}_flag", flag).drop("_zone", "_hour", "q1", "q3"))
    return rates.where(F.col("minute_flag").isNotNull() | F.col("km_flag").isNotNull()).select(
        "trip_id", "zone", "hour", F.col("minute").alias("fare_per_minute"), F.col("km").alias("fare_per_km"), "minute_flag", "km_flag")


def distance_reconciliation(distances: DataFrame, merged_costs: DataFrame) -> DataFrame:
    """Telemetry distance against the vendor's declared distance for each vehicle-day."""
    d = distances.select(F.col("event_day").alias("sim_day"), "vehicle_id",
                         F.col("distance_km").alias("telemetry_km"))
    c = merged_costs.select("sim_day", "vehicle_id", F.col("distance_covered").alias("declared_km"))
    return (d.join(c, ["sim_day", "vehicle_id"])
            .select("sim_day", "vehicle_id", "telemetry_km", "declared_km",
                    F.when(F.col("telemetry_km") != 0, F.col("declared_km") / F.col("telemetry_km"))
                    .alias("ratio")))
