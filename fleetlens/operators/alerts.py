"""The alerts table: idle alerts and no-data alerts in one feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import MICROS, tenths_text

IDLE_RULE = "vehicle_idle_threshold"
NO_DATA_RULE = "no_data"
SYSTEM_VEHICLE = "system"


def alert_detail(name: str, seconds: Column) -> Column:
    """Compact JSON ``{"<name>":X}`` with X rounded half up to 0.1 and one decimal written."""
    micros = F.round(seconds * F.lit(float(MICROS))).cast("long")
    return F.concat(F.lit('{"' + name + '":'), tenths_text(micros), F.lit("}"))


def alert_feed(idle: DataFrame, gaps: DataFrame) -> DataFrame:
    """Union of idle alerts (per vehicle) and silence alerts (vehicle ``system``)."""
    a = idle.select(F.lit(IDLE_RULE).alias("rule"), "vehicle_id",
                    alert_detail("idle_seconds", F.col("idle_seconds")).alias("detail"),
                    F.col("alert_time").alias("created_at"))
    b = gaps.select(F.lit(NO_DATA_RULE).alias("rule"), F.lit(SYSTEM_VEHICLE).alias("vehicle_id"),
                    alert_detail("elapsed_seconds", F.col("gap_seconds")).alias("detail"),
                    F.col("alert_time").alias("created_at"))
    return a.unionByName(b)
