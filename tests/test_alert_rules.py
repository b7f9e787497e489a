"""Idle runs, idle alerts and feed gaps against hand-worked cases and a sequential model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import gaps, idle

T0 = 1772409600.0  # an epoch second on a day boundary


def archive_rows(spark, rows):
    """rows: (vehicle_id, seconds after T0, status); ingested_at rises with the list order."""
    data = [(v, T0 + s, st, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i)) for i, (v, s, st) in enumerate(rows)]
    return spark.createDataFrame(data, "vehicle_id string, timestamp double, status string, ingested_at timestamp")


def alerts_of(spark, rows, threshold_s=10, bucket_s=3600):
    frame, tiebreak = idle.archive_order(archive_rows(spark, rows))
    out = idle.idle_alerts(frame, tiebreak, threshold_s, bucket_s)
    return sorted((r.vehicle_id, (r.alert_time - dt.datetime(2026, 3, 2)).total_seconds(), r.idle_seconds)
                  for r in out.collect())


@pytest.mark.parametrize("bucket_s", [3600, 4])
def test_hand_worked_idle_cases(spark, bucket_s):
    rows = [("a", s, "idle") for s in (0, 3, 6, 9, 12, 15)]
    rows += [("b", 0, "idle"), ("b", 10, "idle")]
    rows += [("c", 0, "idle"), ("c", 11, "idle"), ("c", 12, "enroute"), ("c", 13, "idle"), ("c", 24, "idle")]
    rows += [("d", 0, "idle"), ("d", 5, None), ("d", 11, "idle")]
    rows += [("e", 0, "on_trip"), ("e", 100, "idle")]
    rows += [("f", 0, "IDLE"), ("f", 20, "IDLE")]
    assert alerts_of(spark, rows, bucket_s=bucket_s) == [
        ("a", 12.0, 12.0), ("c", 11.0, 11.0), ("c", 24.0, 11.0)]


def sequential_model(rows, threshold_s):
    """Plain Python reading of the idle rule over rows sorted per vehicle."""
    out, runs = [], []
    by_vehicle = {}
    for i, (v, s, st) in enumerate(rows):
        by_vehicle.setdefault(v, []).append((round(s * 1e6), i, "" if st is None else st, st))
    for v, items in by_vehicle.items():
        items.sort(key=lambda x: (x[0], x[1], x[2] if x[3] is not None else ""))
        start, alerted, count, last = None, False, 0, None
        for us, _, _, st in items:
            if st == "idle":
                if start is None:
                    start, alerted, count = us, False, 0
                count += 1
                last = us
                if not alerted and us - start > threshold_s * 1e6:
                    out.append((v, us / 1e6, ((us - start + 50_000) // 100_000) / 10))
                    alerted = True
            else:
                if start is not None:
                    runs.append((v, start, last, count))
                start = None
        if start is not None:
            runs.append((v, start, last, count))
    return sorted(out), sorted(runs)


def test_idle_rule_matches_sequential_model(spark):
    rng = random.Random(7)
    rows, t = [], {}
    for _ in range(1500):
        v = rng.choice(["v1", "v2", "v3", "hot"] + ["hot"] * 6)
        t[v] = t.get(v, 0) + rng.choice([0, 1, 2, 3, 5, 8, 13, 40])
        st = rng.choice(["idle"] * 6 + ["enroute", "on_trip", None, "IDLE"])
        rows.append((v, float(t[v]), st))
    want_alerts, want_runs = sequential_model(rows, 10)
    frame, tiebreak = idle.archive_order(archive_rows(spark, rows))
    got = idle.idle_alerts(frame, tiebreak, 10, bucket_s=30).collect()
    got_alerts = sorted((r.vehicle_id, (r.alert_time - dt.datetime(1970, 1, 1)).total_seconds() - T0,
                         r.idle_seconds) for r in got)
    assert [(v, round(a, 6), s) for v, a, s in got_alerts] == [(v, round(a, 6), s) for v, a, s in want_alerts]
    runs = idle.idle_runs(frame, tiebreak, bucket_s=30).collect()
    got_runs = sorted((r.vehicle_id, r.events) for r in runs)
    assert got_runs == sorted((v, n) for v, _, _, n in want_runs)


def feed_times(spark, seconds):
    base = dt.datetime(2026, 3, 14)
    return spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in seconds], "broker_ts timestamp")


def test_gap_hand_case(spark):
    out = gaps.feed_gaps(feed_times(spark, [0, 10, 21, 22]), timeout_s=10).collect()
    assert len(out) == 1
    assert out[0].gap_seconds == 11.0
    assert out[0].gap_start == dt.datetime(2026, 3, 14, 0, 0, 10)


def test_gaps_match_plain_lag(spark):
    rng = random.Random(3)
    seconds = sorted(rng.uniform(0, 3 * 86400) for _ in range(400)) + [86399.5, 86400.2, 86400.2]
    out = gaps.feed_gaps(feed_times(spark, seconds), timeout_s=300).collect()
    us = sorted({round(s * 1e6) for s in seconds})
    want = sorted((a, b) for a, b in zip(us, us[1:]) if b - a > 300_000_000)
    base = dt.datetime(2026, 3, 14)
    got = sorted((round((r.gap_start - base).total_seconds() * 1e6), round((r.gap_end - base).total_seconds() * 1e6))
                 for r in out)
    assert got == want
