"""The live job: one telemetry stream feeds the metrics table and the archive, which start and end together."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.streaming import archive, metrics


def start_live_job(messages: DataFrame, base: str, available_now: bool = False) -> list[StreamingQuery]:
    """Starts both outputs below ``base``: zone metrics every 10 s and the archive every 15 s.

    Each has its own checkpoint there, so a job started again goes on where each output stopped.
    With ``available_now`` both end once they have taken in what has landed.
    """
    started = [metrics.start_speed_layer(messages, os.path.join(base, "metrics"), base, available_now, approx=False)]
    try:
        started.append(archive.start_archive(messages, os.path.join(base, "archive"), base, available_now))
    except Exception:
        started[0].stop()
        raise
    return started


def run_together(outputs: list[StreamingQuery], bounded: bool = False, poll_s: float = 0.2) -> None:
    """Waits until one output ends, then stops the others; raises the error that ended it, if any.

    ``bounded`` outputs end by themselves when their input is used up. Then only an error stops the others.
    """
    def going_on() -> bool:
        if bounded:
            return any(q.isActive for q in outputs) and all(q.exception() is None for q in outputs)
        return all(q.isActive for q in outputs)

    try:
        while going_on():
            time.sleep(poll_s)
    finally:
        for query in outputs:
            if query.isActive:
                query.stop()
    for query in outputs:
        if query.exception() is not None:
            raise query.exception()


def zone_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: the fares in the metrics table, the fares in the archive, and archived events.

    The metrics also count messages without a vehicle, which are never archived.
    """
    live = (spark.read.schema(metrics.METRICS_SCHEMA).parquet(os.path.join(base, "metrics"))
            .select("zone", to_money(F.col("total_fare")).alias("_live"), F.lit(None).cast("decimal(24,8)").alias("_kept"),
                    F.lit(0).alias("_event")))
    kept = (spark.read.parquet(os.path.join(base, "archive"))
            .select("zone", F.lit(None).cast("decimal(24,8)").alias("_live"), to_money(F.col("fare")).alias("_kept"),
                    F.lit(1).alias("_event")))
    total = lambda c: money_to_double(F.coalesce(F.sum(c), F.lit(0))).alias(
        {"_live": "live_fare", "_kept": "archived_fare"}[c])
    return live.unionByName(kept).groupBy("zone").agg(total("_live"), total("_kept"),
                                                      F.sum("_event").cast("long").alias("archived_events"))
