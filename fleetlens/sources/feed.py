"""Decoding and encoding of the telemetry and cost message logs.

A landed message log has one row per message: ``ingest_id`` (landing sequence),
``broker_partition``, ``broker_offset``, ``broker_ts`` and the raw ``payload`` text. A Kafka
source maps onto it as partition, offset, timestamp and ``CAST(value AS STRING)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_fields import object_columns, parse_object
from fleetlens.functions.time import event_time
from fleetlens.schemas import ARCHIVE_FIELDS, COST_FIELDS, TELEMETRY_FIELDS

FEED_KEYS = ["ingest_id", "broker_partition", "broker_offset", "broker_ts"]


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map a Kafka source's columns onto the message-log shape (offset order as ingest order)."""
    return messages.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("ingest_id"),
        F.col("partition").cast("int").alias("broker_partition"),
        F.col("offset").alias("broker_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def decode_telemetry(feed: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per message with the twelve typed telemetry fields and ``event_time``.

    Works on batch and streaming DataFrames. Fields are taken by exact key and only when
    their JSON type matches; a payload that is not a JSON object gives all fields null and
    ``is_object`` false. ``event_time`` is the epoch timestamp rounded to the microsecond.
    """
    keep = FEED_KEYS + (["payload"] if keep_payload else [])
    parsed = feed.select(*keep, parse_object(F.col("payload"), TELEMETRY_FIELDS).alias("_p"))
    typed = parsed.select(*keep, *object_columns(F.col("_p"), TELEMETRY_FIELDS))
    return typed.select(*keep, *[name for name, _ in TELEMETRY_FIELDS],
                        event_time(F.col("timestamp")).alias("event_time"), "is_object")


def decoded_columns() -> list[str]:
    return FEED_KEYS + [name for name, _ in TELEMETRY_FIELDS] + ["event_time"]


def archivable(decoded: DataFrame) -> DataFrame:
    """Messages that can be archived: decoded objects with a non-null ``vehicle_id``."""
    return decoded.filter(F.col("vehicle_id").isNotNull())


def reject_reason() -> Column:
    return (F.when(~F.col("is_object"), F.lit("unparsable"))
            .when(F.col("vehicle_id").isNull(), F.lit("missing_vehicle_id")))


def telemetry_rejects(feed: DataFrame) -> DataFrame:
    """Messages that cannot be archived, with their raw payload and the reason.

    ``unparsable``: the payload is null, empty, not JSON or not an object.
    ``missing_vehicle_id``: an object whose vehicle_id is missing, null or not a string.
    Every message lands either here or in :func:`archivable`, never both.
    """
    decoded = decode_telemetry(feed, keep_payload=True)
    return (decoded.withColumn("reason", reject_reason())
            .filter(F.col("reason").isNotNull())
            .select("ingest_id", "broker_ts", "payload", "reason"))


def archive_rows(decoded: DataFrame) -> DataFrame:
    """The archive's shape: ingest id plus the eleven archived fields, for archivable rows."""
    return archivable(decoded).select(
        "ingest_id", "vehicle_id", *[f for f in ARCHIVE_FIELDS if f != "vehicle_id"])


def decode_costs(messages: DataFrame) -> DataFrame:
    """Cost records from the cost topic: one row per message whose payload is a JSON object."""
    parsed = messages.select("ingest_id", "broker_ts", parse_object(F.col("payload"), COST_FIELDS).alias("_p"))
    return (parsed.select("ingest_id", "broker_ts", *object_columns(F.col("_p"), COST_FIELDS))
            .filter(F.col("is_object"))
            .select("ingest_id", "broker_ts", *[n for n, _ in COST_FIELDS]))


def encode_telemetry(rows: DataFrame) -> DataFrame:
    """Serialize telemetry rows to one UTF-8 JSON message each, nulls written as JSON null.

    Keys are the eleven archived fields in producer order; ``key`` is null because the
    messages carry no key. Doubles are written in their shortest round-trip form.
    """
    order = [name for name, _ in TELEMETRY_FIELDS if name != "service_flag"]
    value = F.to_json(F.struct(*[F.col(c) for c in order]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(None).cast("string").alias("key"), value.alias("value"))
