"""Streaming jobs over a folder of tables: the message logs are replayed as streams.

Each job reads its table as a file stream, runs to completion (``availableNow``) against a
fresh checkpoint under ``spark.checkpoint.dir`` and returns what its sink holds.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import ALERT_COLUMNS, ARCHIVE_FIELDS, METRIC_COLUMNS
from fleetlens.sources.cost_files import RECORD_COLUMNS
from fleetlens.sources.feed import decode_telemetry
from fleetlens.sources.tables import read_table, table_path, workspace
from fleetlens.streaming import archive, costs, dedup, earnings, fleet_map, idle_state, live, metrics, no_data, runner
from fleetlens.streaming.upserts import current_rows

ARCHIVE_STREAM_COLUMNS = ["ingest_id", "vehicle_id"] + [c for c in ARCHIVE_FIELDS if c != "vehicle_id"]
BACKLOG_BATCH = 128 * 1024 * 1024


def _stream_path(root: str, name: str) -> str:
    """A pattern that only this table matches. A stream reads a single file by pattern only; a
    folder of part files is read either way."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _table_stream(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """A table of the folder replayed as a file stream."""
    return runner.read_message_log(spark, _stream_path(root, name), **options)


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return _table_stream(spark, root, "telemetry_feed")


def _feed_backlog(spark: SparkSession, root: str, one_file: bool) -> DataFrame:
    """The feed in micro-batches of one file, or of many files up to ``BACKLOG_BATCH`` bytes.

    Each micro-batch has a fixed cost, in time and in reports to the driver, whatever it holds. Small steps
    suit a run that is to be stopped on the way; a backlog of many small files is caught up in large ones.
    """
    size = {"max_files_per_trigger": 1} if one_file else {"max_bytes_per_trigger": BACKLOG_BATCH}
    return _table_stream(spark, root, "telemetry_feed", **size)


def run_archive(spark: SparkSession, messages: DataFrame, base: str) -> tuple[str, str]:
    """Runs the archive and rejects streams to completion; returns their locations."""
    archive_path, rejects_path = os.path.join(base, "archive"), os.path.join(base, "rejects")
    for query in (archive.start_archive(messages, archive_path, base, available_now=True),
                  archive.start_rejects(messages, rejects_path, base, available_now=True)):
        runner.drain(query)
    return archive_path, rejects_path


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.parquet(archive_path).select(*ARCHIVE_STREAM_COLUMNS)


def telemetry_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "telemetry_archive_stream")
    archive_path, _ = run_archive(spark, _feed_stream(spark, root), base)
    return read_archive(spark, archive_path)


def archive_stream_restart(spark: SparkSession, root: str, stops: int = 2) -> DataFrame:
    """The archive stream stopped and restarted from its checkpoint, then run to the end.

    Each attempt takes one file per micro-batch and is stopped after its first batch; a final run
    drains the rest in large batches.
    """
    base = workspace(spark, "archive_stream_restart")
    archive_path = os.path.join(base, "archive")
    for _ in range(stops):
        query = archive.start_archive(_feed_backlog(spark, root, True), archive_path, base, available_now=True)
        runner.stop_after_batches(query, 1)
    runner.drain(archive.start_archive(_feed_backlog(spark, root, False), archive_path, base, available_now=True))
    return read_archive(spark, archive_path)


def stream_windowed_utilization(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "stream_windowed_utilization")
    table = os.path.join(base, "metrics")
    runner.drain(metrics.start_windowed_metrics(_feed_stream(spark, root), table, base, available_now=True))
    return metrics.windowed_metrics(spark, table)


def speed_layer_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "speed_layer_metrics_stream")
    table = os.path.join(base, "metrics")
    runner.drain(metrics.start_speed_layer(_feed_stream(spark, root), table, base, available_now=True))
    return spark.read.schema(metrics.METRICS_SCHEMA).parquet(table).select(*METRIC_COLUMNS)


def live_fleet_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the live job over the whole feed: metrics and archive from one stream, compared zone by zone."""
    base = workspace(spark, "live_fleet_job")
    live.run_together(live.start_live_job(_feed_stream(spark, root), base, available_now=True), bounded=True)
    return live.zone_agreement(spark, base)


def live_fleet_map(spark: SparkSession, root: str) -> DataFrame:
    """The map of the fleet after the whole feed, with a stop and a restart on the way."""
    base = workspace(spark, "live_fleet_map")
    table = os.path.join(base, "map")

    def start(one_file: bool) -> StreamingQuery:
        return fleet_map.start_fleet_map(_feed_backlog(spark, root, one_file), table, base, available_now=True)

    runner.stop_after_batches(start(one_file=True), 1)
    runner.drain(start(one_file=False))
    return fleet_map.fleet_map(spark, table)


def stream_daily_earnings(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "stream_daily_earnings")
    table = os.path.join(base, "earnings")
    runner.drain(earnings.start_daily_earnings(_feed_stream(spark, root), table, base, available_now=True))
    return current_rows(spark, table, ["sim_day", "vehicle_id"],
                        ["sim_day", "vehicle_id", "total_fare", "num_events"])


def stream_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "stream_feed_dedup")
    table = os.path.join(base, "deduplicated")
    runner.drain(dedup.start_feed_dedup(_feed_stream(spark, root), table, base, available_now=True))
    return dedup.deduplicated(spark, table)


def cost_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "cost_topic_stream")
    path = os.path.join(base, "costs")
    messages = _table_stream(spark, root, "cost_messages")
    runner.drain(costs.start_cost_topic(messages, path, base, available_now=True))
    return spark.read.parquet(path).select("ingest_id", "broker_ts", "vehicle_id", "fuel_cost",
                                           "maintenance_cost", "distance_covered", "service_flag", "sim_day")


def cost_drop_stream(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "cost_drop_stream")
    records, rejected = os.path.join(base, "records"), os.path.join(base, "rejected")
    drops = runner.read_cost_drops(spark, _stream_path(root, "cost_files"))
    for query in costs.start_cost_drops(drops, records, rejected, base, available_now=True):
        runner.drain(query)
    return spark.read.parquet(records).select(*RECORD_COLUMNS)


def idle_alert_stream(spark: SparkSession, root: str, threshold_s: float = 600) -> DataFrame:
    """Idle alerts from the replayed feed, with a stop after the first file and a restart."""
    base = workspace(spark, "idle_alert_stream")
    table = os.path.join(base, "alerts")

    def start(one_file: bool) -> StreamingQuery:
        return idle_state.start_idle_alerts(_feed_backlog(spark, root, one_file), table, base, threshold_s,
                                            available_now=True)

    runner.stop_after_batches(start(one_file=True), 1)
    runner.drain(start(one_file=False))
    decoded = decode_telemetry(read_table(spark, root, "telemetry_feed"))
    return idle_state.current_idle_alerts(spark, table, decoded, threshold_s)


def no_data_alert_stream(spark: SparkSession, root: str, timeout_s: float = 30, run_s: float = 40) -> DataFrame:
    """Runs the watchdog over the replayed feed for ``run_s`` seconds of wall clock."""
    base = workspace(spark, "no_data_alert_stream")
    path = os.path.join(base, "alerts")
    query = no_data.start_no_data(spark, _feed_stream(spark, root), path, base, timeout_s)
    time.sleep(run_s)
    query.stop()
    return spark.read.schema(no_data.ALERTS_SCHEMA).parquet(path).select(*ALERT_COLUMNS).orderBy(F.col("created_at"))
