"""Departures from the agreed fields, on made-up records with results worked out by hand."""

from pyspark.sql import functions as F

from fleetlens.functions.json_fields import parse_array_of_maps, parse_object_map
from fleetlens.operators.drift import schema_drift
from fleetlens.schemas import ORIGIN_EPOCH_S

FIELDS = [("name", "string"), ("size", "double"), ("flag", "boolean"), ("day", "int")]


def found(records, **options):
    return sorted(tuple(r) for r in schema_drift(records, "made", FIELDS, **options).selectExpr(
        "source", "day", "field", "found", "agreed", "records", f"unix_seconds(first_seen) - {ORIGIN_EPOCH_S}").collect())


def test_new_missing_and_other_types_are_counted_by_day(spark):
    texts = [
        (5, '{"name": "a", "size": 1, "flag": true, "day": 1.5}'), (6, '{"name": null, "size": null, "day": null}'),
        (9, '{"name": 1, "name": "last one counts", "size": "2", "day": 1, "more": null}'),
        (7, '{"name": {"a": 1}, "size": "3", "flag": [1], "day": 1, "Name": "b"}'), (86400, "{}"), (-1, '{"more": 1}'),
        (1, None), (1, ""), (1, "[]"), (1, "null"), (1, '{"more": 1'), (1, '{"more": 1} x'),
    ]
    records = spark.createDataFrame(texts, "s long, text string").select(
        F.timestamp_seconds(F.col("s") + ORIGIN_EPOCH_S).alias("arrived"), parse_object_map(F.col("text")).alias("record"))
    absent = [("made", day, field, "missing", True, 1, s) for day, s in ((-1, -1), (1, 86400)) for field in ("day", "name", "size")]
    assert found(records, optional=("flag",)) == sorted(absent + [
        ("made", -1, "more", "number", False, 1, -1), ("made", 0, "more", "null", False, 1, 9),
        ("made", 0, "size", "string", True, 2, 7), ("made", 0, "name", "object", True, 1, 7),
        ("made", 0, "flag", "array", True, 1, 7), ("made", 0, "Name", "string", False, 1, 7)])
    assert ("made", 0, "flag", "missing", True, 2, 6) in found(records)
    assert found(records.limit(0)) == []


def test_elements_of_an_array_that_are_no_objects_are_skipped(spark):
    whole = '{"name": "a", "size": 1, "flag": true, "day": 1, "extra": {"b": 2}}'
    bodies = spark.createDataFrame([(f"[{whole}, {whole}]",), (f"[{whole}, 3, null]",), ("[]",), (f"[{whole}",)], "body string")
    records = bodies.select(F.timestamp_seconds(F.lit(ORIGIN_EPOCH_S)).alias("arrived"),
                            F.explode_outer(parse_array_of_maps(F.col("body"))).alias("record"))
    assert found(records) == [("made", 0, "extra", "object", False, 3, 0)]
