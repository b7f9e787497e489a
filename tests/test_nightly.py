"""The nightly run on made-up telemetry and cost files, worked out by hand."""

import datetime as dt
import json
import os

import pytest

from fleetlens.plans import batch, nightly
from fleetlens.schemas import ARCHIVE_SCHEMA, COST_FILES_SCHEMA

V, W = "veh_00000001", "veh_00000002"


def at(day, hour):
    return dt.datetime(2026, 3, 2 + day, hour, tzinfo=dt.timezone.utc)


def event(vehicle, sim_day, fare, stored):
    return (None, None, vehicle, None, None, None, "on_trip", fare, None, None, sim_day, stored)


def drop(name, dropped, *records):
    return (name, dropped, json.dumps([{"vehicle_id": v, "fuel_cost": fuel, "maintenance_cost": None, "distance_covered": 1.0,
                                        "service_flag": False, "sim_day": day} for v, day, fuel in records]))


@pytest.fixture()
def root(spark, tmp_path):
    events = [event(V, 0, 10.0, at(0, 9)), event(W, 0, 5.0, at(0, 9)), event(V, 1, 7.0, at(1, 9)),
              event(V, 1, 1.0, at(2, 3)),  # before run 1, which takes place at 4 on day 2
              event(W, 0, 2.0, at(2, 4)),  # late: only run 2 sees it
              event(V, None, 9.0, at(0, 9))]
    files = [drop("costs_day_0000_b000.json", at(1, 2), (V, 0, 11.0)), drop("costs_day_0001_b000.json", at(2, 2), (V, 1, 3.0), (W, 1, 4.0)),
             drop("costs_day_0001_b000_r1.json", at(4, 5), (V, 1, 20.0)), ("costs_day_0000_b000_r3.json", at(4, 5), "[{")]
    spark.createDataFrame(events, ARCHIVE_SCHEMA).write.parquet(f"{tmp_path}/telemetry_archive.parquet")
    spark.createDataFrame(files, COST_FILES_SCHEMA).write.parquet(f"{tmp_path}/cost_files.parquet")
    return str(tmp_path)


def rows(report):
    return {(r.sim_day, r.vehicle_id, r.total_fare, r.total_cost, r.last_run) for r in report.collect()}


def test_only_touched_days_are_rebuilt(spark, root):
    location = os.path.join(root, "lasting")
    report = nightly.nightly_reconciliation(spark, root, location)
    final = {(0, V, 10.0, 11.0, 2), (0, W, 7.0, 0.0, 2), (1, V, 8.0, 20.0, 4), (1, W, 0.0, 4.0, 4)}
    assert rows(report) == final
    corrected = batch.profitability_corrected(spark, root)
    assert sorted(corrected.collect()) == sorted(report.drop("last_run").collect())
    costs = spark.read.parquet(f"{location}/costs").count()
    for run in (4, 1, 0):  # repeating a finished run changes nothing
        nightly.reconcile_night(spark, batch.archive(spark, root), batch.cost_drops(spark, root), location, run)
        assert rows(nightly.last_report(spark, f"{location}/report")) == final
        assert spark.read.parquet(f"{location}/costs").count() == costs


def test_first_run_sees_only_what_had_landed(spark, root):
    location = os.path.join(root, "first")
    nightly.reconcile_night(spark, batch.archive(spark, root), batch.cost_drops(spark, root), location, 0)
    assert rows(nightly.last_report(spark, f"{location}/report")) == {(0, V, 10.0, 11.0, 0), (0, W, 5.0, 0.0, 0)}
