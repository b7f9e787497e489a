"""The fleet's books and its live map, on small made-up tables with results worked out by hand."""

import json
import os
import tempfile
import time

import pytest

from fleetlens.operators import ledger
from fleetlens.plans import batch
from fleetlens.schemas import ARCHIVE_SCHEMA, FEED_SCHEMA, ORIGIN_EPOCH_S
from fleetlens.sources import feed as fd
from fleetlens.streaming import fleet_map, runner

from compare import spark_rows

T0 = float(ORIGIN_EPOCH_S)


def event(vehicle_id, seconds, fare=0.0, **more):
    """A made-up telemetry event ``seconds`` after the first day began."""
    when = None if seconds is None else T0 + seconds
    return {"trip_id": None, "driver_id": "d", "vehicle_id": vehicle_id, "lat": 1.0, "lon": 2.0, "speed": 0.0,
            "status": "idle", "fare": fare, "zone": "airport", "timestamp": when, "sim_day": 0} | more


def archived(spark, events):
    return spark.createDataFrame([e | {"ingested_at": None} for e in events], ARCHIVE_SCHEMA)


def landed(spark, payloads, first_id=1, arrival_s=0):
    rows = [(first_id + i, 0, i, None, p if p is None or isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return (spark.createDataFrame(rows, FEED_SCHEMA)
            .selectExpr("ingest_id", "broker_partition", "broker_offset",
                        f"timestamp_seconds({ORIGIN_EPOCH_S + arrival_s}) as broker_ts", "payload"))


EVENTS = [event("v1", 10, 0.1), event("v1", 10, 0.1), event("v1", 20, 0.2), event(" V1 ", 30, None),
          event("v1", 86_400, 5.0), event("v1", -1, 1.0), event("v2", 40, 3.0), event(None, 50, 9.0),
          event("v1", None, 9.0), event("v3", 1e300, 9.0)]


@pytest.mark.parametrize("in_archive", [0, 3, len(EVENTS)])
def test_books_are_the_same_wherever_events_are_stored(spark, in_archive):
    archive = archived(spark, EVENTS[:in_archive] + EVENTS[:1])
    decoded = fd.decode_telemetry(landed(spark, EVENTS[in_archive:] + EVENTS[:1] + ["{", None]))
    costs = spark.createDataFrame([("v1", 0, 0.3, None), ("v2", 0, 3.0, 0.5), ("v4", 2, 1.0, 1.0)],
                                  "vehicle_id string, sim_day int, fuel_cost double, maintenance_cost double")
    books = ledger.fleet_ledger(ledger.all_events(archive, decoded), costs)
    assert sorted(map(tuple, books.collect())) == [
        (-1, "v1", 1, 1.0, 0.0, 0.0, 0.0, 1.0, False, "costs"),
        (0, "v1", 3, 0.3, 0.3, 0.0, 0.3, 0.0, False, None),
        (0, "v2", 1, 3.0, 3.0, 0.5, 3.5, -0.5, True, None),
        (1, "v1", 1, 5.0, 0.0, 0.0, 0.0, 5.0, False, "costs"),
        (2, "v4", 0, 0.0, 1.0, 1.0, 2.0, -2.0, True, "telemetry")]


def test_closing_the_books_again_changes_nothing(spark, data_dir):
    root, location = os.path.join(data_dir, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="ledger-"), "books")
    first = spark_rows(batch.fleet_ledger(spark, root, location))
    assert first and spark_rows(batch.fleet_ledger(spark, root, location)) == first


def test_map_keeps_the_newest_state_through_late_and_repeated_messages(spark):
    base = tempfile.mkdtemp(prefix="map-")
    folder, table = os.path.join(base, "feed"), os.path.join(base, "map")
    batches = [
        ([event("v1", 100, status="on_trip"), event("v2", 50, lat=0.0, lon=0.0), event("v3", 10, lat=None)], 100),
        ([event("V1 ", 90, status="late"), event("v1", 100, status="repeated"), event("v3", 20, lat=0.0, zone=None)], 200),
        ([event("v2", 60, lat=None, driver_id=None), "no JSON", event(None, 999), event("v4", None)], 300),
    ]
    for number, (payloads, arrival_s) in enumerate(batches):
        landed(spark, payloads, number * 10, arrival_s).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)

    def start():
        messages = runner.read_message_log(spark, folder, max_files_per_trigger=1)
        return fleet_map.start_fleet_map(messages, table, base, available_now=True)

    runner.stop_after_batches(start(), 1)
    runner.drain(start())
    rows = fleet_map.fleet_map(spark, table).selectExpr(
        "vehicle_id", f"unix_seconds(last_seen) - {ORIGIN_EPOCH_S}", "status", "zone", "driver_id", "trip_id",
        f"unix_seconds(position_time) - {ORIGIN_EPOCH_S}", "lat", "lon", "silent_s").collect()
    assert sorted(map(tuple, rows)) == [
        ("v1", 100, "on_trip", "airport", "d", None, 100, 1.0, 2.0, 200.0),
        ("v2", 60, "idle", "airport", None, None, None, None, None, 240.0),
        ("v3", 20, "idle", None, "d", None, 20, 0.0, 2.0, 280.0)]
