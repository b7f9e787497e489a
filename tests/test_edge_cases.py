"""Hand-worked edge cases for decoding, costs, utilization, profitability and serving."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import costs, profitability, serving, utilization
from fleetlens.sources import cost_files as cf
from fleetlens.sources import feed as fd
from fleetlens.sources.sinks import replace_partitions
from fleetlens.sources.tables import workspace

TS = dt.datetime(2026, 3, 14)


def feed_frame(spark, payloads):
    rows = [(i, 0, i, TS + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "ingest_id long, broker_partition int, broker_offset long, "
                                       "broker_ts timestamp, payload string")


def test_decode_strict_types_and_rejects(spark):
    payloads = [
        '{bad', None, '', '[]', 'null',
        '{"vehicle_id": "veh_1", "fare": "x", "speed": "n/a", "sim_day": 3, "battery": 0.5}',
        '{"vehicle_id": 7, "fare": 3, "sim_day": 3.0, "service_flag": 1}',
        '{"vehicle_id": "", "status": "IDLE", "timestamp": 1773446402.1093295}',
        '{"vehicle_id": " Veh_2é", "fare": 2.5, "service_flag": true, "sim_day": 12}',
    ]
    decoded = {r.ingest_id: r for r in fd.decode_telemetry(feed_frame(spark, payloads)).collect()}
    assert all(decoded[i].vehicle_id is None for i in range(5))
    assert decoded[5].vehicle_id == "veh_1" and decoded[5].fare is None and decoded[5].speed is None
    assert decoded[5].sim_day == 3
    assert decoded[6].vehicle_id is None and decoded[6].fare == 3.0
    assert decoded[6].sim_day is None and decoded[6].service_flag is None
    assert decoded[7].vehicle_id == "" and decoded[7].status == "IDLE"
    assert decoded[7].event_time == dt.datetime(2026, 3, 14, 0, 0, 2, 109330)
    assert decoded[8].vehicle_id == " Veh_2é" and decoded[8].service_flag is True
    rejects = {r.ingest_id: r.reason for r in fd.telemetry_rejects(feed_frame(spark, payloads)).collect()}
    assert rejects == {0: "unparsable", 1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "unparsable",
                       6: "missing_vehicle_id"}


def test_encode_then_decode_round_trip(spark, sf_dir):
    archive = spark.read.parquet(os.path.join(sf_dir, "telemetry_archive.parquet"))
    fields = ["trip_id", "driver_id", "vehicle_id", "lat", "lon", "speed", "status", "fare", "zone",
              "timestamp", "sim_day"]
    encoded = fd.encode_telemetry(archive).select(
        F.monotonically_increasing_id().alias("ingest_id"), F.lit(0).alias("broker_partition"),
        F.lit(0).cast("long").alias("broker_offset"), F.current_timestamp().alias("broker_ts"),
        F.col("value").alias("payload"))
    back = fd.decode_telemetry(encoded).select(*fields)
    assert back.exceptAll(archive.select(*fields)).count() == 0
    assert archive.select(*fields).exceptAll(back).count() == 0


def cost_drop_frame(spark, files):
    rows = [(name, TS + dt.timedelta(hours=i), body) for i, (name, body) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, dropped_at timestamp, body string")


def test_cost_file_parsing(spark):
    files = [
        ("costs_day_0001_b000.json", "[]"),
        ("costs_day_0002_b000.json", '[{"vehicle_id": "veh_00000001", "fuel_cost": 1, "maintenance_cost": 2.5,'
                                     ' "distance_covered": "3", "service_flag": "yes", "sim_day": 2}, 5, [1]]'),
        ("costs_day_0002_b000_r3.json", '[{"vehicle_id": "veh_0000'),
        ("costs_day_9999_b000.json", '[{"vehicle_id": "veh_00000009", "fuel_cost": 10.0, "sim_day": 9999}]'),
        ("costs_day_10000_b000.json", '[{"vehicle_id": "veh_00000010", "fuel_cost": 10.0, "sim_day": 10000}]'),
        ("notes.txt", '[{"vehicle_id": "veh_00000011"}]'),
    ]
    drops = cost_drop_frame(spark, files)
    records, rejected = cf.parse_cost_files(drops)
    rows = {(r.file_name, r.record_no): r for r in records.collect()}
    rec = rows[("costs_day_0002_b000.json", 0)]
    assert (rec.fuel_cost, rec.maintenance_cost, rec.distance_covered, rec.service_flag) == (1.0, 2.5, None, None)
    assert not any(name == "costs_day_0001_b000.json" for name, _ in rows)
    assert ("costs_day_0002_b000.json", 1) not in rows
    assert rows[("notes.txt", 0)].file_day is None
    assert [r.file_name for r in rejected.collect()] == ["costs_day_0002_b000_r3.json"]
    latest = cf.latest_cost_drop(records, drops).collect()
    assert [(r.latest_day, r.vehicle_id) for r in latest] == [(10000, "veh_00000010")]


def test_cost_validation_and_merge(spark):
    files = [
        ("costs_day_0003_b000.json",
         '[{"vehicle_id": "veh_00000001", "fuel_cost": 20, "distance_covered": 100, "sim_day": 3},'
         ' {"vehicle_id": "veh_00000001", "fuel_cost": 20, "distance_covered": 100, "sim_day": 3},'
         ' {"vehicle_id": "VEH_00000002", "fuel_cost": 20, "distance_covered": 100, "sim_day": 3},'
         ' {"vehicle_id": "veh_00000003", "fuel_cost": -1, "distance_covered": 100, "sim_day": 3},'
         ' {"vehicle_id": "veh_00000004", "fuel_cost": 5, "maintenance_cost": -2, "distance_covered": 100, "sim_day": 3},'
         ' {"vehicle_id": "veh_00000005", "fuel_cost": 5, "distance_covered": 100, "sim_day": 2}]'),
        ("costs_day_0003_b000_r1.json",
         '[{"vehicle_id": "veh_00000001", "fuel_cost": 25, "distance_covered": 90, "sim_day": 3}]'),
        ("costs_day_0003_b000_r2.json", "[]"),
    ]
    records, _ = cf.parse_cost_files(cost_drop_frame(spark, files), keep=("dropped_at",))
    checked = costs.validate_costs(records)
    reasons = {(r.file_name[-7:], r.record_no): r.reason for r in checked.collect()}
    assert reasons == {("00.json", 0): None, ("00.json", 1): "duplicate", ("00.json", 2): "bad_vehicle_id",
                       ("00.json", 3): "bad_fuel", ("00.json", 4): "bad_maintenance",
                       ("00.json", 5): "day_mismatch", ("r1.json", 0): None}
    merged = costs.merge_costs(checked.filter("valid")).collect()
    assert [(r.vehicle_id, r.fuel_cost, r.maintenance_cost, r.source_file) for r in merged] == [
        ("veh_00000001", 25.0, 0.0, "costs_day_0003_b000_r1.json")]
    again = costs.upsert_costs(costs.merge_costs(checked.filter("valid")), checked.filter("valid")).collect()
    assert [(r.vehicle_id, r.fuel_cost, r.source_file) for r in again] == [
        ("veh_00000001", 25.0, "costs_day_0003_b000_r1.json")]


def events_frame(spark, rows):
    return spark.createDataFrame(rows, "vehicle_id string, trip_id string, status string, fare double, zone string")


def test_zone_utilization_cases(spark):
    rows = [("a", None, "idle", 0.0, "z"), ("a", None, "idle", 0.0, "z"),
            ("b", "t1", "on_trip", 2.0, "z"), ("b", "t1", "on_trip", 3.0, "z"),
            (None, None, None, None, None)]
    out = {r.zone: r for r in utilization.zone_utilization(events_frame(spark, rows)).collect()}
    assert (out["z"].active_vehicles, out["z"].idle_ratio, out["z"].trips_in_window, out["z"].total_fare) == \
        (2, 0.5, 1, 5.0)
    assert (out[None].active_vehicles, out[None].idle_ratio, out[None].trips_in_window, out[None].total_fare) == \
        (0, 0.0, 0, None)


def test_reconcile_cases(spark):
    earnings = spark.createDataFrame(
        [(1, "a", 40.0), (1, "c", 0.30), (1, "d", 40.0)], "sim_day int, vehicle_id string, total_fare double")
    cost_rows = spark.createDataFrame(
        [(1, "b", 20.0, 0.0), (1, "c", 0.10, 0.20), (1, "d", 5.0, None), (1, "d", 6.0, 1.0)],
        "sim_day int, vehicle_id string, fuel_cost double, maintenance_cost double")
    out = sorted((r.vehicle_id, r.total_fare, r.net_profit, r.unprofitable)
                 for r in profitability.reconcile(earnings, cost_rows).collect())
    assert out == [("a", 40.0, 40.0, False), ("b", 0.0, -20.0, True), ("c", 0.3, 0.0, False),
                   ("d", 40.0, 33.0, False), ("d", 40.0, 35.0, False)]


def test_report_rerun_keeps_one_copy(spark):
    location = os.path.join(workspace(spark, "rerun-test"), "report")
    day = lambda d, n: spark.createDataFrame([(f"v{i}", d) for i in range(n)], "vehicle_id string, sim_day int")
    replace_partitions(day(1, 3), location, "sim_day")
    replace_partitions(day(2, 2), location, "sim_day")
    replace_partitions(day(1, 4), location, "sim_day")
    counts = {r.sim_day: r["count"] for r in spark.read.parquet(location).groupBy("sim_day").count().collect()}
    assert counts == {1: 4, 2: 2}


def test_serving_order_and_not_found(spark):
    report = spark.createDataFrame(
        [("b", 1.0, 1.0, 0.0, 1.0, 0.0, False, 5), ("a", 1.0, 2.0, 0.0, 2.0, -1.0, True, 5),
         (None, 0.0, 0.0, 0.0, 0.0, None, False, 5), ("c", 5.0, 0.0, 0.0, 0.0, 5.0, False, 6)],
        "vehicle_id string, total_fare double, fuel_cost double, maintenance_cost double, total_cost double, "
        "net_profit double, unprofitable boolean, sim_day int")
    out = serving.profitability_report(report, 5).orderBy("row_no").collect()
    assert [(r.row_no, r.vehicle_id) for r in out] == [(1, "a"), (2, "b"), (3, None)]
    shown = serving.report_display(serving.profitability_report(report, 5)).orderBy("row_no").collect()
    assert [(r.vehicle_label, r.net_profit, r.status) for r in shown] == [
        ("a", "-$1.00", "Unprofitable"), ("b", "$0.00", "Profitable"), ("System", "$0.00", "Profitable")]
    with pytest.raises(serving.ReportNotFound):
        serving.profitability_report(report, 999)
    assert [r.sim_day for r in serving.latest_report(report).collect()] == [6]


def test_currency_format(spark):
    df = spark.createDataFrame([(1234.5,), (-10.0,), (None,), (1234567.891,)], "x double")
    from fleetlens.functions.money import currency
    assert [r[0] for r in df.select(currency(F.col("x"))).collect()] == [
        "$1,234.50", "-$10.00", "$0.00", "$1,234,567.89"]


def test_latest_utilization_zone_filter(spark):
    metrics = spark.createDataFrame(
        [(TS + dt.timedelta(minutes=i), TS + dt.timedelta(minutes=i + 1), z, 1, 0.5, 0, 1.0)
         for i in range(40) for z in ("airport", "downtown", None)],
        "window_start timestamp, window_end timestamp, zone string, active_vehicles long, idle_ratio double, "
        "trips_in_window long, total_fare double")
    everything = serving.latest_utilization(metrics, zone="").orderBy("row_no").collect()
    assert len(everything) == 50 and everything[0].zone is None and everything[1].zone == "airport"
    airport = serving.latest_utilization(metrics, zone="airport").collect()
    assert len(airport) == 40 and {r.zone for r in airport} == {"airport"}


def test_number_all_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    numbered = serving.number_all(df.repartition(7), [F.col("k").asc(), F.col("id").asc()])
    rows = numbered.orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)
