"""The dashboard as text, from made-up figures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import serving
from fleetlens.plans import batch


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_panels_are_written_out(spark, zone):
    moment = dt.datetime(2026, 3, 14, 5, 6, 59, 999_999, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        metrics = spark.createDataFrame([(1, None, moment, 12, 0.625, 1234.5), (2, "airport", moment, 0, 0.0005, None)],
                                        "row_no int, zone string, window_end timestamp, active_vehicles long, idle_ratio double, total_fare double")
        alerts = spark.createDataFrame([(1, "no_data", "", '{"elapsed_seconds":31.0}', moment), (2, "idle", "v", "{}", moment)],
                                       "row_no int, rule string, vehicle_id string, detail string, created_at timestamp")
        report = spark.createDataFrame([(1, "v", 1.0, 2.0, 9.0, 11.0, -10.0, True)],
                                       "row_no int, vehicle_id string, total_fare double, fuel_cost double, maintenance_cost double, "
                                       "total_cost double, net_profit double, unprofitable boolean")
        shown = serving.dashboard(metrics, alerts, serving.report_display(report)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.panel, r.row_no, r.cells) for r in shown] == [
        ("utilization", 1, ["null", "05:06:59", "12", "62.5%", "$1,234.50"]),
        ("utilization", 2, ["airport", "05:06:59", "0", "0.1%", "$0.00"]),
        ("alerts", 1, ["05:06:59", "no_data", 'System - {"elapsed_seconds":31.0}']), ("alerts", 2, ["05:06:59", "idle", "v - {}"]),
        ("profitability", 1, ["v", "$1.00", "$2.00", "$9.00", "$11.00", "-$10.00", "Unprofitable"])]


def test_snapshot_holds_the_first_rows_of_each_panel(spark, sf_dir):
    shown = batch.dashboard_snapshot(spark, sf_dir)
    counts = {r["panel"]: (r["n"], r["last"]) for r in shown.groupBy("panel").agg(
        F.count("*").alias("n"), F.max("row_no").alias("last")).collect()}
    report = batch.latest_report(spark, sf_dir).count()
    assert counts == {"utilization": (10, 10), "alerts": (10, 10), "profitability": (report, report)}
