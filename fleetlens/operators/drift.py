"""Where the JSON that producers and vendors send departs from the agreed fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_fields import json_type
from fleetlens.functions.time import micros_day_index

_JSON_TYPES = {"string": "string", "double": "number", "int": "number", "boolean": "boolean"}


def _departures(record: Column, fields: list[tuple[str, str]], optional: tuple[str, ...]) -> Column:
    """``field, found, agreed`` of each key of ``record`` (a map of VARIANT) that is new, missing or of another type."""
    keys = F.map_keys(record)
    agreed = {name: _JSON_TYPES[kind] for name, kind in fields}

    def is_last(entry: Column, at: Column) -> Column:
        return ~F.array_contains(F.slice(keys, at + 2, F.size(keys)), entry["key"])

    def found(entry: Column) -> Column:
        return F.struct(entry["key"].alias("field"), json_type(entry["value"]).alias("found"),
                        entry["key"].isin(*agreed).alias("agreed"))

    def departs(entry: Column) -> Column:
        as_agreed = F.lit(False)
        for kind in sorted(set(agreed.values())):
            as_agreed |= entry["field"].isin(*[n for n, k in agreed.items() if k == kind]) & entry["found"].isin(kind, "null")
        return ~as_agreed

    needed = F.array(*[F.lit(name) for name in agreed if name not in optional])
    missing = F.transform(F.array_except(needed, keys), lambda name: F.struct(
        name.alias("field"), F.lit("missing").alias("found"), F.lit(True).alias("agreed")))
    return F.concat(F.filter(F.transform(F.filter(F.map_entries(record), is_last), found), departs), missing)


def schema_drift(records: DataFrame, source: str, fields: list[tuple[str, str]],
                 optional: tuple[str, ...] = ()) -> DataFrame:
    """Departures of ``records(arrived, record)`` per arrival day, field and JSON type found.

    A null is no departure of an agreed field, nor is the absence of an ``optional`` one. Any other
    key always departs. Of a repeated key the last value counts. Only departures leave a record's row, and they
    are counted before the shuffle.
    """
    return (records.where(F.col("record").isNotNull())
            .select("arrived", F.explode(_departures(F.col("record"), fields, optional)).alias("_d"))
            .groupBy(F.lit(source).alias("source"), micros_day_index(F.unix_micros("arrived")).cast("int").alias("day"),
                     "_d.field", "_d.found", "_d.agreed")
            .agg(F.count("*").alias("records"), F.min("arrived").alias("first_seen")))
