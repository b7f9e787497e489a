"""Streaming jobs give the same final tables as the batch jobs, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import utilization
from fleetlens.plans import batch, streams
from fleetlens.schemas import FEED_SCHEMA
from fleetlens.sources import feed as fd
from fleetlens.streaming import archive, earnings, idle_state, metrics, runner
from fleetlens.streaming.upserts import current_rows

from compare import spark_rows
from landing import land_in_order


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """The sf0.001 feed as six files in landing order, replayed one file per micro-batch."""
    folder = tempfile.mkdtemp(prefix="landing-")
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "telemetry_feed.parquet"))
    land_in_order(feed, os.path.join(folder, "feed"), "ingest_id", 6)
    return feed, os.path.join(folder, "feed")


def stream_of(spark, path):
    return runner.read_message_log(spark, path, schema=FEED_SCHEMA, max_files_per_trigger=1)


def test_archive_survives_restarts(spark, landed):
    feed, path = landed
    base = tempfile.mkdtemp(prefix="archive-")
    target = os.path.join(base, "archive")
    for _ in range(3):
        query = archive.start_archive(stream_of(spark, path), target, base, available_now=True)
        runner.stop_after_batches(query, 1)
    runner.drain(archive.start_archive(stream_of(spark, path), target, base, available_now=True))
    got = spark.read.parquet(target).select(*fd.archive_rows(fd.decode_telemetry(feed)).columns)
    want = fd.archive_rows(fd.decode_telemetry(feed))
    assert spark_rows(got) == spark_rows(want)


def test_windowed_stream_equals_batch(spark, landed):
    feed, path = landed
    base = tempfile.mkdtemp(prefix="metrics-")
    table = os.path.join(base, "metrics")
    runner.drain(metrics.start_windowed_metrics(stream_of(spark, path), table, base, available_now=True))
    got = metrics.windowed_metrics(spark, table)
    want = utilization.windowed_utilization(fd.decode_telemetry(feed))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_daily_earnings_stream_equals_batch(spark, landed):
    feed, path = landed
    base = tempfile.mkdtemp(prefix="earnings-")
    table = os.path.join(base, "earnings")
    runner.drain(earnings.start_daily_earnings(stream_of(spark, path), table, base, available_now=True))
    cols = ["sim_day", "vehicle_id", "total_fare", "num_events"]
    got = current_rows(spark, table, ["sim_day", "vehicle_id"], cols)
    rows = fd.archivable(fd.decode_telemetry(feed)).filter(F.col("sim_day").isNotNull())
    from fleetlens.operators.profitability import vehicle_earnings
    assert spark_rows(got) == spark_rows(vehicle_earnings(rows).select(*cols))


@pytest.mark.parametrize("kept_s", [3 * 3600, 60])
def test_idle_stream_equals_batch_in_any_session_zone(spark, data_dir, kept_s):
    """With 60 s kept, many events come too late to merge, and their vehicles are worked out again."""
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "telemetry_feed.parquet"))
    base = tempfile.mkdtemp(prefix="idle-")
    path, table = os.path.join(base, "feed"), os.path.join(base, "alerts")
    land_in_order(feed, path, "ingest_id", 5)
    decoded = fd.decode_telemetry(feed)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        start = lambda: idle_state.start_idle_alerts(stream_of(spark, path), table, base, kept_s=kept_s,
                                                     available_now=True)
        runner.stop_after_batches(start(), 2)
        runner.drain(start())
        got = idle_state.current_idle_alerts(spark, table, decoded)
        want = batch.feed_idle_alerts(decoded, 600)
        assert want.count() > 100
        assert spark_rows(got) == spark_rows(want.select(*got.columns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_event_withdraws_an_alert(spark):
    """Made-up events, in seconds: a trip at 500 that lands last splits a run that had alerted."""
    base = tempfile.mkdtemp(prefix="idle-late-")
    path, table = os.path.join(base, "feed"), os.path.join(base, "alerts")
    event = '{"vehicle_id": "v", "status": "%s", "timestamp": %d}'
    rows = [[(1, event % ("idle", 0)), (2, event % ("idle", 700))],
            [(3, event % ("on_trip", 500)), (4, event % ("idle", 1400))]]
    seen = []
    for part in rows:
        (spark.createDataFrame([(i, 0, i, None, p) for i, p in part], FEED_SCHEMA)
         .coalesce(1).write.mode("append").parquet(path))
        runner.drain(idle_state.start_idle_alerts(stream_of(spark, path), table, base, available_now=True))
        alerts = idle_state.current_idle_alerts(spark, table, fd.decode_telemetry(spark.read.parquet(path)))
        seen.append([tuple(r) for r in alerts.select(
            F.unix_seconds("run_start"), F.unix_seconds("alert_time"), "idle_seconds").collect()])
    assert seen == [[(0, 700, 700.0)], [(700, 1400, 700.0)]]


@pytest.mark.parametrize("job, checkpoint", [("idle_alert_stream", "idle_alerts"), ("live_fleet_map", "fleet_map"),
                                             ("archive_stream_restart", "archive")])
def test_backlog_of_small_files_takes_few_batches(spark, data_dir, monkeypatch, tmp_path, job, checkpoint):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "telemetry_feed.parquet"))
    land_in_order(feed, str(tmp_path / "telemetry_feed.parquet"), "ingest_id", 12)
    monkeypatch.setattr(streams, "workspace", lambda spark, job: str(tmp_path / job))
    assert getattr(streams, job)(spark, str(tmp_path)).count() > 0
    commits = tmp_path / job / "_checkpoints" / checkpoint / "commits"
    assert 2 <= len([name for name in os.listdir(commits) if name.isdigit()]) < 12
