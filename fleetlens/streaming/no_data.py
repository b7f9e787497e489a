"""The no-data watchdog: alert while no telemetry has arrived for longer than a timeout.

The last arrival and the last alert are kept as state of the stream, in wall-clock time. A restart
during a silence goes on counting from the last arrival, so its alert comes on time. Ticks of one a
second keep the stream going while no message arrives. The first tick arms the watchdog: it also
fires when nothing ever arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.operators.alerts import NO_DATA_RULE, SYSTEM_VEHICLE
from fleetlens.schemas import ALERT_COLUMNS
from fleetlens.streaming.runner import checkpoint_of

ALERTS_SCHEMA = "rule string, vehicle_id string, detail string, created_at timestamp"


def observe(last_seen: int | None, last_alert: int | None, now: int, arrived: bool, timeout_ms: int,
            repeat_ms: int) -> tuple[int, int | None, int | None]:
    """The new last arrival and last alert, and the silence to alert about, if any; all in milliseconds.

    An alert is due once the silence exceeds the timeout, and again every ``repeat_ms`` while it lasts.
    """
    if arrived or last_seen is None:
        return now, None, None
    silence = now - last_seen
    if silence <= timeout_ms or (last_alert is not None and now - last_alert < repeat_ms):
        return last_seen, last_alert, None
    return last_seen, now, silence


def _beats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each task that read messages, however many it read."""
    if any([len(frame) > 0 for frame in frames]):
        yield pd.DataFrame({"arrived": [True]})


def no_data_alerts(messages: DataFrame, ticks: DataFrame, timeout_s: float, repeat_s: float) -> DataFrame:
    """Alerts about silences of ``messages``, looked for whenever ``ticks`` has rows."""
    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = any([frame["arrived"].any() for frame in frames])
        now = state.getCurrentProcessingTimeMs()
        seen, alert = state.get if state.exists else (None, None)
        seen, alert, silence = observe(seen, alert, now, arrived, int(timeout_s * 1000), int(repeat_s * 1000))
        state.update((seen, alert))
        if silence is not None:
            yield pd.DataFrame({"silence_ms": [silence], "now_ms": [now]})

    beats = messages.select(F.lit(1).alias("one")).mapInPandas(_beats, "arrived boolean").unionByName(
        ticks.select(F.lit(False).alias("arrived")))
    found = beats.withColumn("vehicle_id", F.lit(SYSTEM_VEHICLE)).groupBy("vehicle_id").applyInPandasWithState(
        watch, "silence_ms long, now_ms long", "seen long, alert long", "append", GroupStateTimeout.NoTimeout)
    tenths = F.floor((F.col("silence_ms") + 50) / 100)
    detail = F.concat(F.lit('{"elapsed_seconds":'), F.floor(tenths / 10), F.lit("."), tenths % 10, F.lit("}"))
    return found.select(F.lit(NO_DATA_RULE).alias("rule"), F.lit(SYSTEM_VEHICLE).alias("vehicle_id"),
                        detail.alias("detail"), F.timestamp_millis("now_ms").alias("created_at")).select(*ALERT_COLUMNS)


def start_no_data(spark: SparkSession, messages: DataFrame, alerts_path: str, base: str,
                  timeout_s: float = 30, repeat_s: float | None = None,
                  trigger: str = "1 second") -> StreamingQuery:
    """Appends alerts to the table at ``alerts_path``; started again with the same ``base``, it goes on."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    alerts = no_data_alerts(messages, ticks, timeout_s, timeout_s if repeat_s is None else repeat_s)
    return (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_of(base, "no_data"))
            .outputMode("append").trigger(processingTime=trigger).start(alerts_path))
