"""Declared schemas and column orders. Nothing in the library infers a schema."""

from pyspark.sql import types as T

# Fields of one telemetry message, in the order the producers write them.
TELEMETRY_FIELDS = [
    ("trip_id", "string"),
    ("driver_id", "string"),
    ("vehicle_id", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("speed", "double"),
    ("status", "string"),
    ("fare", "double"),
    ("zone", "string"),
    ("timestamp", "double"),
    ("service_flag", "boolean"),
    ("sim_day", "int"),
]

# The eleven fields the archive keeps (service_flag is never archived).
ARCHIVE_FIELDS = [name for name, _ in TELEMETRY_FIELDS if name != "service_flag"]

# Column order of the stored archive table.
ARCHIVE_COLUMNS = [
    "vehicle_id", "trip_id", "driver_id", "lat", "lon", "speed", "status",
    "fare", "zone", "timestamp", "sim_day", "ingested_at",
]

# Fields of one vendor cost record.
COST_FIELDS = [
    ("vehicle_id", "string"),
    ("fuel_cost", "double"),
    ("maintenance_cost", "double"),
    ("distance_covered", "double"),
    ("service_flag", "boolean"),
    ("sim_day", "int"),
]

FEED_SCHEMA = T.StructType([
    T.StructField("ingest_id", T.LongType()),
    T.StructField("broker_partition", T.IntegerType()),
    T.StructField("broker_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

COST_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dropped_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if t == "string" else T.DoubleType() if t == "double"
                   else T.IntegerType()) for n, t in TELEMETRY_FIELDS if n != "service_flag"]
    + [T.StructField("ingested_at", T.TimestampType())]
)

METRIC_COLUMNS = [
    "window_start", "window_end", "zone", "active_vehicles", "idle_ratio",
    "trips_in_window", "total_fare",
]

PROFIT_COLUMNS = [
    "vehicle_id", "total_fare", "fuel_cost", "maintenance_cost", "total_cost",
    "net_profit", "unprofitable", "sim_day",
]

ALERT_COLUMNS = ["rule", "vehicle_id", "detail", "created_at"]

# Status and zone vocabularies of the telemetry producers.
STATUSES = ["idle", "enroute", "on_trip"]
ZONES = ["downtown", "airport", "suburbs_north", "suburbs_south", "university"]

# Day numbering: day d covers [ORIGIN + d * DAY_SECONDS, ORIGIN + (d + 1) * DAY_SECONDS).
ORIGIN_EPOCH_S = 1772409600  # 2026-03-02T00:00:00Z
DAY_SECONDS = 86400
