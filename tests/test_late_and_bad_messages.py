"""No message is lost for being late, and bad messages neither pass nor end a job. All are made up."""

import datetime as dt
import os

import pytest

from fleetlens.plans import batch, streams
from fleetlens.schemas import FEED_SCHEMA, PROFIT_COLUMNS
from fleetlens.sources.feed import decode_telemetry
from fleetlens.streaming import metrics


def message(i, payload, position=None, hours=0):
    return (i, 0, i if position is None else position, dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours), payload)


def land(spark, folder, batches):
    """A telemetry feed stored as a folder of part files, one for each batch."""
    path = os.path.join(folder, "telemetry_feed.parquet")
    for rows in batches:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return folder


@pytest.mark.parametrize("payload, vehicle", [
    ('{"vehicle_id":"v"}', "v"), (' {"vehicle_id":"v"}\n', "v"), ('{"vehicle_id":"v"} xyz', None), ("{'vehicle_id':'v'}", None),
    ('{"vehicle_id":"v"},{"vehicle_id":"w"}', None), ('[{"vehicle_id":"v"}]', None), ("null", None), ("5", None), ("", None),
    (None, None), ('{"vehicle_id":"v"', None), ("[]", None)])
def test_only_whole_json_objects_decode(spark, payload, vehicle):
    row = decode_telemetry(spark.createDataFrame([message(1, payload)], FEED_SCHEMA)).first()
    assert (row.vehicle_id, row.is_object) == (vehicle, vehicle is not None)


def test_late_fares_count(spark, tmp_path):
    fares = [message(i, f'{{"vehicle_id":"v","fare":2.0,"sim_day":{day}}}') for i, day in enumerate([5, 10, 11, 5, 2147483647])]
    out = streams.stream_daily_earnings(spark, land(spark, str(tmp_path), [[f] for f in fares])).collect()
    assert {r.sim_day: r.num_events for r in out} == {5: 2, 10: 1, 11: 1, 2147483647: 1}


def test_first_delivery_decides_however_late(spark, tmp_path):
    event = lambda v: f'{{"vehicle_id":{v}}}'
    batches = [[message(1, event('"a"'), 1, 5), message(2, event("null"), 2, 5)], [message(3, event('"late"'), 3, 0)],
               [message(4, event('"b"'), 2, 5), message(5, event('"c"'), 1, 5)]]
    out = streams.stream_feed_dedup(spark, land(spark, str(tmp_path), batches)).collect()
    assert sorted((r.ingest_id, r.vehicle_id) for r in out) == [(1, "a"), (3, "late")]


def test_a_day_without_rows_replaces_the_stored_day(spark, tmp_path):
    row = spark.createDataFrame([(1,)], "sim_day int").selectExpr(*[c if c == "sim_day" else f"'x' AS {c}" for c in PROFIT_COLUMNS])
    for day in (1, 2):
        batch.store_day(row, str(tmp_path), day)
    batch.store_day(row.limit(0), str(tmp_path), 2)
    assert [r.sim_day for r in batch.read_report(spark, str(tmp_path)).collect()] == [1]


def test_metric_labels_carry_their_zone():
    assert metrics.utc_now().utcoffset() == dt.timedelta(0)
