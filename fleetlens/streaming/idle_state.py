"""Idle alerts from the telemetry stream with per-vehicle state.

Events of a vehicle can arrive out of order. The state keeps the vehicle's last hours of
events; each micro-batch merges new ones in by (event time, ingest_id) and applies the idle
rule again from there. An alert is written as soon as it fires, and withdrawn if an event
that comes later changes its run. Events older than what is kept can't be merged: their
vehicle is marked, once, and its alerts are then worked out from the whole message log.

The rule: an ``idle`` row extends the open run or starts one; any other status, null included,
ends it. The first row of a run whose elapsed time exceeds the threshold strictly raises one
alert; silence does not end a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.time import MICROS, tenths_half_up
from fleetlens.operators.idle import idle_alerts
from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of
from fleetlens.streaming.upserts import batch_writer

# Times are whole microseconds, so that no session or machine zone can shift them.
CHANGE_SCHEMA = "vehicle_id string, start_us long, alert_us long, change string"
STATE_SCHEMA = ("kept_from long, run_start long, alerted boolean, late boolean, event_us array<long>, "
                "event_id array<long>, event_idle array<boolean>, alert_start array<long>, alert_us array<long>")
NEVER = int(np.iinfo(np.int64).min)


def apply_idle_rule(us: np.ndarray, idle: np.ndarray, run_start: int, alerted: bool,
                    threshold_us: int) -> tuple[list[tuple[int, int]], int, bool]:
    """Run ordered rows through the idle rule; returns (alerts, open run start, alerted).

    ``alerts`` holds (run_start, alert_time) pairs in microseconds. ``run_start`` is NEVER when
    no run is open.
    """
    if len(us) == 0:
        return [], run_start, alerted
    times = us[idle]
    if len(times) == 0:
        return [], NEVER, False
    busy_before = np.cumsum(~idle)[idle]
    first = np.flatnonzero(np.diff(busy_before, prepend=-1))
    starts = times[first]
    carried = run_start != NEVER and bool(idle[0])
    if carried:
        starts[0] = run_start
    run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(times))))
    past = np.flatnonzero(times - starts[run] > threshold_us)
    fired, at = np.unique(run[past], return_index=True)
    alerts = [(int(starts[r]), int(times[past[i]])) for r, i in zip(fired, at)
              if not (r == 0 and carried and alerted)]
    if not idle[-1]:
        return alerts, NEVER, False
    last = len(first) - 1
    return alerts, int(starts[last]), last in fired or (last == 0 and carried and alerted)


def idle_alert_state_fn(threshold_s: float, kept_s: float):
    threshold_us, kept_us = round(threshold_s * MICROS), round(kept_s * MICROS)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept_from, run_start, alerted, late, *kept = state.get if state.exists else (
            NEVER, NEVER, False, False, [], [], [], [], [])
        us, ids, idle = (np.array(v, dtype=t) for v, t in zip(kept, (np.int64, np.int64, bool)))
        before = set(zip(kept[3], kept[4]))
        new = pd.concat(list(batches))
        in_time = new["_us"] >= kept_from
        changes = []
        if not late and not in_time.all():
            late = True
            changes.append((None, None, "late"))
        new = new[in_time]
        us = np.append(us, new["_us"].to_numpy(np.int64))
        ids = np.append(ids, new["ingest_id"].to_numpy(np.int64))
        idle = np.append(idle, new["idle"].to_numpy(bool))
        order = np.lexsort((ids, us))
        us, ids, idle = us[order], ids[order], idle[order]

        now = set(apply_idle_rule(us, idle, run_start, alerted, threshold_us)[0])
        changes += [(*a, "withdrawn") for a in before - now] + [(*a, "alert") for a in now - before]
        if len(us):
            kept_from = max(kept_from, int(us[-1]) - kept_us)
        done = int(np.searchsorted(us, kept_from))
        _, run_start, alerted = apply_idle_rule(us[:done], idle[:done], run_start, alerted, threshold_us)
        open_alerts = [a for a in now if a[1] >= kept_from]
        state.update((kept_from, run_start, bool(alerted), late, us[done:].tolist(), ids[done:].tolist(),
                      idle[done:].tolist(), [a[0] for a in open_alerts], [a[1] for a in open_alerts]))
        out = pd.DataFrame(changes, columns=["start_us", "alert_us", "change"]).astype(
            {"start_us": "Int64", "alert_us": "Int64", "change": "object"})
        out.insert(0, "vehicle_id", pd.Series([key[0]] * len(out), dtype="object"))
        yield out

    return step


def _events(decoded: DataFrame) -> DataFrame:
    return (fd.archivable(decoded).filter(F.col("event_time").isNotNull())
            .select("vehicle_id", "status", "ingest_id", F.unix_micros("event_time").alias("_us")))


def idle_alert_changes(decoded: DataFrame, threshold_s: float = 600, kept_s: float = 3 * 3600) -> DataFrame:
    """Alerts that fire or are withdrawn, and vehicles with events too late to merge, as a stream.

    ``kept_s`` is how far behind a vehicle's newest event others can still be merged.
    """
    rows = _events(decoded).select("vehicle_id", "ingest_id", "_us",
                                   F.col("status").eqNullSafe("idle").alias("idle"))
    return rows.groupBy("vehicle_id").applyInPandasWithState(
        idle_alert_state_fn(threshold_s, kept_s), CHANGE_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout)


def start_idle_alerts(messages: DataFrame, table_path: str, base: str, threshold_s: float = 600,
                      kept_s: float = 3 * 3600, available_now: bool = False,
                      trigger: str = "10 seconds") -> StreamingQuery:
    """Appends each batch's changes to the table that ``current_idle_alerts`` reads."""
    writer = (idle_alert_changes(fd.decode_telemetry(messages), threshold_s, kept_s).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint_of(base, "idle_alerts"))
              .foreachBatch(batch_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_idle_alerts(spark: SparkSession, table_path: str, decoded: DataFrame,
                        threshold_s: float = 600) -> DataFrame:
    """The alerts that stand: ``vehicle_id, run_start, alert_time, idle_seconds``.

    ``decoded`` is the stored message log; it is read only for vehicles with events that came
    too late for the stream.
    """
    changes = spark.read.schema(f"{CHANGE_SCHEMA}, batch_id long").parquet(table_path)
    late = changes.filter("change = 'late'").select("vehicle_id").distinct()
    alerts = (changes.filter("change <> 'late'").groupBy("vehicle_id", "start_us", "alert_us")
              .agg(F.max_by("change", "batch_id").alias("change")).filter("change = 'alert'")
              .select("vehicle_id", F.timestamp_micros("start_us").alias("run_start"),
                      F.timestamp_micros("alert_us").alias("alert_time"),
                      tenths_half_up(F.col("alert_us") - F.col("start_us")).alias("idle_seconds")))
    if late.isEmpty():
        return alerts
    rebuilt = idle_alerts(_events(decoded).join(late, "vehicle_id", "left_semi"), [F.col("ingest_id")], threshold_s)
    return alerts.join(late, "vehicle_id", "left_anti").unionByName(rebuilt)
