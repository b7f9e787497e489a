"""Messages and cost files count only when their whole text is valid JSON. The odd texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from fleetlens.sources import cost_files as cf
from fleetlens.sources import feed as fd

INVALID_ENDINGS = ['{"vehicle_id":"v"}] xyz', '{"vehicle_id":"v"} xyz', '{"vehicle_id":"v"},{"_end":true}', '{"vehicle_id":"v"',
                   '{"vehicle_id":"v"},', '{"vehicle_id":"v"}{"vehicle_id":"w"}', '{"vehicle_id":"v","fare":NaN}',
                   '{"vehicle_id":"v","fare":+Infinity}', "{'vehicle_id':'v'}", '{"vehicle_id":"v",}', '{vehicle_id:"v"}',
                   '{"vehicle_id":"v"},{"_end":1}] ', "", " ", "null", "5", '"v"', "[]", '[{"vehicle_id":"v"}]']


def test_only_one_whole_json_object_is_a_message(spark):
    good = {'{"vehicle_id":"v"}': "v", ' \n{"vehicle_id" : "v" } ': "v", '{"vehicle_id":"a","vehicle_id":"b"}': "b",
            '{"vehicle_id":"v","_end":7}': "v", '{"vehicle_id":"é😀","x":{"y":1,"y":2}}': "é😀", "{}": None}
    texts = INVALID_ENDINGS + list(good) + [None]
    feed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ingest_id long, payload string").select(
        "ingest_id", F.lit(0).alias("broker_partition"), F.col("ingest_id").alias("broker_offset"),
        F.timestamp_seconds(F.lit(0)).alias("broker_ts"), "payload")
    rows = {r["payload"]: r for r in fd.decode_telemetry(feed, keep_payload=True).collect()}
    assert {t for t, r in rows.items() if r["is_object"]} == set(good)
    assert all(rows[t]["vehicle_id"] is None for t in INVALID_ENDINGS + [None])
    assert {t: rows[t]["vehicle_id"] for t in good} == good
    costs = fd.decode_costs(feed)
    assert {r["ingest_id"] for r in costs.collect()} == {texts.index(t) for t in good}


@pytest.mark.parametrize("body, ids", [
    ('[{"vehicle_id":"a"},{"vehicle_id":"b"}]', ["a", "b"]),
    ('\n [ {"vehicle_id" : "a"} ]\n', ["a"]),
    ('[{"vehicle_id":"a","vehicle_id":"b"}]', ["b"]),
    ('[5,{"vehicle_id":"b"},null,"{\\"vehicle_id\\":\\"c\\"}",[{"vehicle_id":"d"}]]', [None, "b"]),
    ("[]", []), ("[null]", []),
])
def test_records_of_complete_files(spark, body, ids):
    files = spark.createDataFrame([("costs_day_0001_b001.json", body)], "file_name string, body string")
    records, rejected = cf.parse_cost_files(files)
    found = {r["record_no"]: r["vehicle_id"] for r in records.collect()}
    assert found == {i: v for i, v in enumerate(ids) if v is not None}
    assert rejected.count() == 0


@pytest.mark.parametrize("body", [
    '[{"vehicle_id":"a"}] end', '[{"vehicle_id":"a"}]]', '[{"vehicle_id":"a"}],[]', '[{"vehicle_id":"a"}', "[{'vehicle_id':'a'}]",
    '[{"vehicle_id":"a","fuel_cost":NaN}]', '[{"vehicle_id":"a"}],[{"_end":true}]]', '{"vehicle_id":"a"}', "", "null", "7", None])
def test_incomplete_files_are_rejected(spark, body):
    files = spark.createDataFrame([("costs_day_0001_b001.json", body)], "file_name string, body string")
    records, rejected = cf.parse_cost_files(files)
    assert records.count() == 0
    assert [r["reason"] for r in rejected.collect()] == ["not_a_json_array"]
