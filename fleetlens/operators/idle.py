"""Idle runs and idle alerts over a vehicle's ordered telemetry.

A run is a maximal sequence of consecutive rows (in event-time order) whose status is
exactly ``idle``; any other status, null included, ends it. Silence and day changes do not.

Runs are found with a two-level prefix count instead of one window per vehicle, so a
vehicle holding a large share of all rows never lands in a single task:

1. rows are cut into (vehicle, time bucket) segments and ordered inside each segment;
   a running count of non-idle rows numbers the runs locally;
2. one row per segment carries its number of non-idle rows; a window over those small
   rows gives each segment the count of non-idle rows before it;
3. local count + segment offset = the number of non-idle rows before a row in the whole
   vehicle history, which is the same for every row of one run: the run key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import MICROS, epoch_micros, tenths_half_up

DEFAULT_BUCKET_S = 3600


def run_keys(rows: DataFrame, tiebreak: list[Column], bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Idle rows of ``rows`` with ``_us`` (event micros) and ``_run``, a per-vehicle run key.

    ``rows`` needs vehicle_id, status and ``_us``; ``tiebreak`` orders rows that share a
    microsecond. Rows with null ``_us`` must be removed beforehand.
    """
    bucket = bucket_s * MICROS
    rows = rows.withColumns({
        "_bucket": (F.col("_us") - F.pmod(F.col("_us"), F.lit(bucket))) / F.lit(bucket),
        "_busy": F.when(F.col("status") == F.lit("idle"), F.lit(0)).otherwise(F.lit(1)),
    }).withColumn("_bucket", F.col("_bucket").cast("long"))
    local = Window.partitionBy("vehicle_id", "_bucket").orderBy("_us", *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumn("_local", F.sum("_busy").over(local))
    before = Window.partitionBy("vehicle_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("vehicle_id", "_bucket").agg(F.sum("_busy").alias("_nb"))
               .withColumn("_offset", F.coalesce(F.sum("_nb").over(before), F.lit(0)))
               .drop("_nb"))
    return (ranked.filter(F.col("_busy") == 0)
            .join(offsets, ["vehicle_id", "_bucket"])
            .withColumn("_run", F.col("_offset") + F.col("_local"))
            .select("vehicle_id", "_us", "_run"))


def archive_order(archive: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Archive rows with event micros; ties by ingested_at, then status with null first."""
    rows = (archive.filter(F.col("timestamp").isNotNull())
            .select("vehicle_id", "status", "ingested_at", epoch_micros(F.col("timestamp")).alias("_us")))
    return rows, [F.col("ingested_at").asc_nulls_first(), F.col("status").asc_nulls_first()]


def idle_runs(rows: DataFrame, tiebreak: list[Column], bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """One row per run: start and end event times, rows in it and duration in seconds."""
    return (run_keys(rows, tiebreak, bucket_s)
            .groupBy("vehicle_id", "_run")
            .agg(F.min("_us").alias("_start"), F.max("_us").alias("_end"),
                 F.count(F.lit(1)).alias("events"))
            .select("vehicle_id", F.timestamp_micros("_start").alias("run_start"),
                    F.timestamp_micros("_end").alias("run_end"), "events",
                    ((F.col("_end") - F.col("_start")) / F.lit(float(MICROS))).alias("duration_s")))


def idle_alerts(rows: DataFrame, tiebreak: list[Column], threshold_s: float = 600,
                bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """One alert per run whose elapsed idle time exceeds ``threshold_s`` strictly.

    The alert is raised at the run's first row past the threshold; ``idle_seconds`` is the
    elapsed time there, rounded half up to 0.1 s. A run that ends (or whose vehicle goes
    silent) before the threshold never alerts.
    """
    keyed = run_keys(rows, tiebreak, bucket_s)
    threshold_us = int(round(threshold_s * MICROS))
    runs = (keyed.groupBy("vehicle_id", "_run")
            .agg(F.min("_us").alias("_start"), F.max("_us").alias("_end"))
            .filter(F.col("_end") - F.col("_start") > F.lit(threshold_us))
            .drop("_end"))
    fired = (keyed.join(runs, ["vehicle_id", "_run"])
             .filter(F.col("_us") - F.col("_start") > F.lit(threshold_us))
             .groupBy("vehicle_id", "_run", "_start").agg(F.min("_us").alias("_alert")))
    return fired.select(
        "vehicle_id",
        F.timestamp_micros("_start").alias("run_start"),
        F.timestamp_micros("_alert").alias("alert_time"),
        tenths_half_up(F.col("_alert") - F.col("_start")).alias("idle_seconds"),
    )
