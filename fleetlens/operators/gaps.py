"""Fleet-wide silences: gaps longer than a timeout between consecutive message times.

All messages form one time sequence, which a plain ``lag`` would have to sort in a single
task. Instead times are reduced to (min, max) per timeout-wide bucket: no gap longer than
the timeout can lie inside a bucket, so every gap runs from one non-empty bucket's max to
the next non-empty bucket's min. Buckets are compared inside each UTC day, and a one-row-
per-day summary links each day to the previous non-empty day. Only the bucket summaries,
at most one row per timeout interval, ever meet in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import MICROS


def feed_gaps(times: DataFrame, time_col: str = "broker_ts", timeout_s: float = 30) -> DataFrame:
    """One row per silence strictly longer than ``timeout_s`` between consecutive times.

    Returns gap_start, gap_end, gap_seconds and alert_time = gap_start + timeout. The
    silence before the first and after the last time is not a gap.
    """
    timeout_us = int(round(timeout_s * MICROS))
    day_us = 86400 * MICROS
    us = F.unix_micros(F.col(time_col))
    buckets = (times.select(us.alias("_us")).filter(F.col("_us").isNotNull())
               .groupBy(((F.col("_us") - F.pmod(F.col("_us"), F.lit(timeout_us))) / F.lit(timeout_us))
                        .cast("long").alias("_b"))
               .agg(F.min("_us").alias("_min"), F.max("_us").alias("_max"))
               .withColumn("_day", ((F.col("_min") - F.pmod(F.col("_min"), F.lit(day_us)))
                                    / F.lit(day_us)).cast("long")))
    in_day = Window.partitionBy("_day").orderBy("_b")
    days = (buckets.groupBy("_day").agg(F.max("_max").alias("_day_max"))
            .withColumn("_prev_day_max", F.lag("_day_max").over(Window.orderBy("_day")))
            .select("_day", "_prev_day_max"))
    linked = (buckets.withColumn("_prev", F.lag("_max").over(in_day))
              .join(days, "_day")
              .withColumn("_prev", F.coalesce("_prev", "_prev_day_max")))
    return (linked.filter(F.col("_prev").isNotNull() & (F.col("_min") - F.col("_prev") > F.lit(timeout_us)))
            .select(F.timestamp_micros("_prev").alias("gap_start"),
                    F.timestamp_micros("_min").alias("gap_end"),
                    ((F.col("_min") - F.col("_prev")) / F.lit(float(MICROS))).alias("gap_seconds"),
                    F.timestamp_micros(F.col("_prev") + F.lit(timeout_us)).alias("alert_time")))
