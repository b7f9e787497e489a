"""Batch jobs over the archived telemetry, the message logs and the cost drops."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import activity, alerts, costs, drift, gaps, idle, ledger, profitability, quality, serving, supply, trips
from fleetlens.operators import utilization as util
from fleetlens.functions.json_fields import parse_array_of_maps, parse_object_map
from fleetlens.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, COST_FIELDS, PROFIT_COLUMNS, TELEMETRY_FIELDS
from fleetlens.sources import cost_files as cf
from fleetlens.sources import feed as fd
from fleetlens.sources.sinks import replace_partitions, write_text_messages
from fleetlens.sources.tables import read_table, workspace

log = logging.getLogger("fleetlens")


# ---------------------------------------------------------------- inputs

def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_archive")


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_feed")


def decoded_feed(spark: SparkSession, root: str, keep_payload: bool = False) -> DataFrame:
    return fd.decode_telemetry(feed(spark, root), keep_payload=keep_payload)


def cost_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cost_files")


def cost_records(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    records, _ = cf.parse_cost_files(cost_drops(spark, root), keep=keep)
    return records


def topic_costs(spark: SparkSession, root: str) -> DataFrame:
    return fd.decode_costs(read_table(spark, root, "cost_messages"))


# ---------------------------------------------------------------- decoding and archive

def decode_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return decoded_feed(spark, root).select(*fd.decoded_columns())


def telemetry_rejects(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stores every message once in a new folder, by default one of its own, and returns the rejects.

    ``table=archive`` holds the decoded messages that can be archived, ``table=rejects`` the
    others with their payload and reason. One pass over the feed fills both.
    """
    location = location or workspace(spark, "telemetry_rejects")
    rejected = F.col("reason").isNotNull()
    rows = (decoded_feed(spark, root, keep_payload=True).withColumn("reason", fd.reject_reason())
            .withColumn("payload", F.when(rejected, F.col("payload")))
            .withColumn("table", F.when(rejected, "rejects").otherwise("archive"))
            .select(*fd.decoded_columns(), "payload", "reason", "table"))
    rows.write.partitionBy("table").parquet(location)
    return (spark.read.schema(rows.schema).parquet(location).filter(F.col("table") == "rejects")
            .select("ingest_id", "broker_ts", "payload", "reason"))


def archive_backfill(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Whole message log into the archive by day: first delivery per broker position only.

    Redelivered copies are dropped before decoding; touched sim_day partitions are replaced,
    so running the job twice leaves the archive unchanged.
    """
    firsts = quality.first_delivery(feed(spark, root))
    rows = fd.archivable(fd.decode_telemetry(firsts)).select(
        "ingest_id", "broker_partition", "broker_offset", "broker_ts", "vehicle_id", "trip_id",
        "driver_id", "lat", "lon", "speed", "status", "fare", "zone", "timestamp", "sim_day")
    location = location or os.path.join(workspace(spark, "archive_backfill"), "archive")
    replace_partitions(rows, location, "sim_day")
    return spark.read.schema(rows.schema).parquet(location).select(*rows.columns)


def store_archive(archive_rows: DataFrame, location: str) -> None:
    """Lay the archive out partitioned by sim_day (null days in their own partition)."""
    replace_partitions(archive_rows.select(*ARCHIVE_COLUMNS), location, "sim_day")


def read_archive_day(spark: SparkSession, location: str, sim_day: int) -> DataFrame:
    """One day of a stored archive; the partition filter prunes every other day's files."""
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(location)
            .filter(F.col("sim_day") == F.lit(sim_day)).select(*ARCHIVE_COLUMNS))


def archive_day_scan(spark: SparkSession, root: str, sim_day: int = 5, location: str | None = None) -> DataFrame:
    """One day of the archive stored by day at ``location``; without one, it is stored first."""
    if location is None:
        location = os.path.join(workspace(spark, "archive_day_scan"), "archive")
        store_archive(archive(spark, root), location)
    return read_archive_day(spark, location, sim_day)


def encode_telemetry_messages(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Writes the archive as JSON messages, one a line, to a new folder and returns what it holds."""
    location = location or workspace(spark, "telemetry_messages")
    write_text_messages(fd.encode_telemetry(archive(spark, root)), location)
    return spark.read.text(location).select(F.lit(None).cast("string").alias("key"), "value")


def telemetry_dedup(spark: SparkSession, root: str) -> DataFrame:
    location = os.path.join(workspace(spark, "telemetry_dedup"), "archive")
    store_archive(quality.telemetry_dedup(archive(spark, root)), location)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(location).select(*ARCHIVE_COLUMNS)


def day_index(spark: SparkSession, root: str) -> DataFrame:
    return quality.day_index_check(archive(spark, root))


# ---------------------------------------------------------------- quality

def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_quality_report(decoded_feed(spark, root))


def ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_volume(decoded_feed(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(archive(spark, root))


def late_fare_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_fare_drift(archive(spark, root))


def zone_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_consistency(archive(spark, root))


# ---------------------------------------------------------------- utilization

def zone_utilization(spark: SparkSession, root: str) -> DataFrame:
    return util.zone_utilization(decoded_feed(spark, root))


def zone_utilization_approx(spark: SparkSession, root: str) -> DataFrame:
    return util.zone_utilization(decoded_feed(spark, root), approx=True)


def windowed_utilization(spark: SparkSession, root: str, width_s: int = 60) -> DataFrame:
    return util.windowed_utilization(decoded_feed(spark, root), width_s)


def sliding_utilization(spark: SparkSession, root: str) -> DataFrame:
    return util.sliding_utilization(decoded_feed(spark, root), 300, 60)


def high_idle_zones(spark: SparkSession, root: str) -> DataFrame:
    return util.flag_high_idle(util.windowed_utilization(decoded_feed(spark, root), 3600))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return util.hourly_profile(archive(spark, root))


def zone_daily_earnings(spark: SparkSession, root: str) -> DataFrame:
    return util.zone_daily_earnings(archive(spark, root))


def fleet_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return util.fleet_daily_kpis(archive(spark, root))


def daily_active_vehicles_approx(spark: SparkSession, root: str) -> DataFrame:
    return util.daily_active_vehicles_approx(archive(spark, root))


def latest_utilization(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return serving.latest_utilization(windowed_utilization(spark, root), zone=zone)


def latest_utilization_zone(spark: SparkSession, root: str, zone: str | None = "airport") -> DataFrame:
    return serving.latest_utilization(windowed_utilization(spark, root), zone=zone)


# ---------------------------------------------------------------- alerts

def idle_runs(spark: SparkSession, root: str) -> DataFrame:
    rows, tiebreak = idle.archive_order(archive(spark, root))
    return idle.idle_runs(rows, tiebreak)


def idle_alerts(spark: SparkSession, root: str, threshold_s: float = 600) -> DataFrame:
    rows, tiebreak = idle.archive_order(archive(spark, root))
    return idle.idle_alerts(rows, tiebreak, threshold_s)


def feed_idle_alerts(decoded: DataFrame, threshold_s: float = 600) -> DataFrame:
    """Idle alerts over decoded feed rows, judged by event time, ties by ingest_id."""
    rows = (fd.archivable(decoded).filter(F.col("event_time").isNotNull())
            .select("vehicle_id", "status", "ingest_id", F.unix_micros("event_time").alias("_us")))
    return idle.idle_alerts(rows, [F.col("ingest_id")], threshold_s)


def feed_gaps(spark: SparkSession, root: str, timeout_s: float = 30) -> DataFrame:
    return gaps.feed_gaps(feed(spark, root), "broker_ts", timeout_s)


def combined_alerts(spark: SparkSession, root: str, threshold_s: float = 600,
                    timeout_s: float = 30) -> DataFrame:
    """Idle and silence alerts of the whole feed, not stored."""
    return alerts.alert_feed(feed_idle_alerts(decoded_feed(spark, root), threshold_s),
                             feed_gaps(spark, root, timeout_s))


def alert_feed(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Appends the feed's alerts to the alerts table at ``location`` (default: a new one), returns the table."""
    location = location or workspace(spark, "alerts")
    found = combined_alerts(spark, root)
    found.write.mode("append").parquet(location)
    return spark.read.schema(found.schema).parquet(location)


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return serving.recent_alerts(combined_alerts(spark, root))


# ---------------------------------------------------------------- costs

def cost_file_scan(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """All cost records; files that are no JSON array are listed in a new table at ``location``."""
    records, rejected = cf.parse_cost_files(cost_drops(spark, root))
    rejected.write.parquet(location or workspace(spark, "rejected_cost_files"))
    return records


def rejected_cost_files(spark: SparkSession, root: str) -> DataFrame:
    _, rejected = cf.parse_cost_files(cost_drops(spark, root))
    return rejected


def latest_cost_drop(spark: SparkSession, root: str) -> DataFrame:
    drops = cost_drops(spark, root)
    records, _ = cf.parse_cost_files(drops)
    return cf.latest_cost_drop(records, drops)


def decode_costs(spark: SparkSession, root: str) -> DataFrame:
    return topic_costs(spark, root)


def cost_validation(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stores judged cost records in a new folder: ``valid=true`` is clean, ``valid=false`` quarantined."""
    location = location or workspace(spark, "cost_validation")
    judged = costs.validate_costs(cost_records(spark, root))
    judged.write.partitionBy("valid").parquet(location)
    return spark.read.schema(judged.schema).parquet(location).select("file_name", "record_no", "valid", "reason")


def merged_costs(spark: SparkSession, root: str) -> DataFrame:
    valid = costs.validate_costs(cost_records(spark, root, keep=("dropped_at",))).filter("valid")
    return costs.merge_costs(valid)


def merge_cost_table(spark: SparkSession, incoming: DataFrame, location: str) -> DataFrame:
    """Merges winners of new records into the cost table at ``location`` and returns the table.

    Only records that are new or win over the stored ones are appended, so a rerun adds nothing;
    reading keeps the winner of each vehicle and day.
    """
    stored = spark.read.schema(incoming.schema)
    incoming.limit(0).write.mode("append").parquet(location)  # so that the table exists
    held = costs.upsert_costs(None, stored.parquet(location).withColumnRenamed("source_file", "file_name"))
    record = ["vehicle_id", "sim_day", "source_file", "record_no"]
    merged = costs.upsert_costs(held, incoming.withColumnRenamed("source_file", "file_name"))
    merged.join(held.select(*record), record, "left_anti").write.mode("append").parquet(location)
    return costs.upsert_costs(None, stored.parquet(location).withColumnRenamed("source_file", "file_name"))


def cost_upsert(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Merges validated records into the cost table at ``location`` (default: a new one), returns the table."""
    table = merge_cost_table(spark, merged_costs(spark, root), location or workspace(spark, "costs"))
    return table.select("vehicle_id", "sim_day", "fuel_cost", "maintenance_cost", "distance_covered",
                        "service_flag", "source_file")


def cost_revision_log(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_revision_log(cost_records(spark, root, keep=("dropped_at",)), merged_costs(spark, root))


def cost_source_diff(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_source_diff(cost_records(spark, root), topic_costs(spark, root))


# ---------------------------------------------------------------- profitability

def vehicle_earnings(spark: SparkSession, root: str) -> DataFrame:
    return profitability.vehicle_earnings(archive(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """New keys, missing keys and other types in telemetry, cost messages and cost files, per day of arrival."""
    message = [F.col("broker_ts").alias("arrived"), parse_object_map(F.col("payload")).alias("record")]
    # The outer form keeps the optimizer from parsing each file again to see whether it is empty.
    element = [F.col("dropped_at").alias("arrived"), F.explode_outer(parse_array_of_maps(F.col("body"))).alias("record")]
    return (drift.schema_drift(feed(spark, root).select(*message), "telemetry", TELEMETRY_FIELDS, optional=("service_flag",))
            .unionByName(drift.schema_drift(read_table(spark, root, "cost_messages").select(*message), "cost_message", COST_FIELDS))
            .unionByName(drift.schema_drift(cost_drops(spark, root).select(*element), "cost_file", COST_FIELDS)))


def fleet_ledger(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Closes the books of all days into the ledger at ``location`` (default: a new one) and returns it.

    The ledger is stored by day. A rerun replaces the days it has rows for.
    """
    location = location or workspace(spark, "ledger")
    books = ledger.fleet_ledger(ledger.all_events(archive(spark, root), decoded_feed(spark, root)),
                                merged_costs(spark, root))
    replace_partitions(books, location, "event_day")
    return spark.read.schema(books.schema).parquet(location).select(*books.columns)


def store_report(report: DataFrame, location: str, label: str) -> None:
    """Replace the report partitions of the days present in ``report`` and log the counts."""
    replace_partitions(report.select(*PROFIT_COLUMNS), location, "sim_day")


def store_day(report: DataFrame, location: str, sim_day: int) -> None:
    """Replace one day of the stored report, also when the new report has no rows."""
    report.select(*[c for c in PROFIT_COLUMNS if c != "sim_day"]).write.mode("overwrite").parquet(
        os.path.join(location, f"sim_day={sim_day}"))


def read_report(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location).select(*PROFIT_COLUMNS)


def daily_profitability(spark: SparkSession, root: str, sim_day: int = 3, location: str | None = None) -> DataFrame:
    """Builds one day's report and replaces that day in the table at ``location`` (default: a new one)."""
    location = location or os.path.join(workspace(spark, "daily_profitability"), "report")
    report = profitability.daily_profitability(archive(spark, root), cost_records(spark, root), sim_day)
    store_day(report, location, sim_day)
    stored = read_report(spark, location).filter(F.col("sim_day") == sim_day)
    profitability.log_report(stored, f"profitability day {sim_day}")
    return stored


def profitability_all_days(spark: SparkSession, root: str) -> DataFrame:
    location = os.path.join(workspace(spark, "profitability_all_days"), "report")
    store_report(profitability.profitability_all_days(archive(spark, root), cost_records(spark, root)),
                 location, "all days")
    return read_report(spark, location)


def all_days_report(spark: SparkSession, root: str) -> DataFrame:
    """The all-days report as a plan (not stored), for the queries built on top of it."""
    return profitability.profitability_all_days(archive(spark, root), cost_records(spark, root))


def unprofitable_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return profitability.unprofitable_vehicles(all_days_report(spark, root))


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    return profitability.reconciliation_summary(all_days_report(spark, root))


def profitability_rerun(spark: SparkSession, root: str, days: tuple[int, ...] = (3, 4, 3)) -> DataFrame:
    """Writes the daily report for each day in turn into one table and returns the table."""
    location = os.path.join(workspace(spark, "profitability_rerun"), "report")
    tel, recs = archive(spark, root), cost_records(spark, root)
    for day in days:
        store_day(profitability.daily_profitability(tel, recs, day), location, day)
    return read_report(spark, location)


class NoCostDrop(RuntimeError):
    """Raised when no cost file name carries a day number."""


def scheduled_daily_reconciliation(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Pick the newest cost day by number, replace its report at ``location``, check it is not empty."""
    drops = cost_drops(spark, root)
    latest = drops.agg(F.max(cf.named_day(F.col("file_name"))).alias("d")).first()["d"]
    if latest is None:
        raise NoCostDrop("no cost file name matches costs_day_<digits>")
    location = location or os.path.join(workspace(spark, "scheduled_daily_reconciliation"), "report")
    records, _ = cf.parse_cost_files(drops)
    store_day(profitability.daily_profitability(archive(spark, root), records, int(latest)), location, int(latest))
    stored = read_report(spark, location).filter(F.col("sim_day") == int(latest))
    n, _ = profitability.log_report(stored, f"scheduled profitability day {latest}")
    if n == 0:
        log.warning("report for day %s is incomplete: no rows", latest)
    return stored


def profitability_report(spark: SparkSession, root: str, sim_day: int = 5) -> DataFrame:
    # Built for this day alone, so both scans read only what belongs to it.
    report = profitability.daily_profitability(archive(spark, root), cost_records(spark, root), sim_day)
    return serving.profitability_report(report, sim_day)


def report_display(spark: SparkSession, root: str, sim_day: int = 5) -> DataFrame:
    return serving.report_display(profitability_report(spark, root, sim_day))


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of the newest day that has one; only that day's report is built."""
    telemetry, records = archive(spark, root), cost_records(spark, root)
    newest = profitability.newest_day(telemetry, records)
    if newest is None:
        return all_days_report(spark, root).limit(0)
    return profitability.daily_profitability(telemetry, records, newest)


def profitability_corrected(spark: SparkSession, root: str) -> DataFrame:
    location = os.path.join(workspace(spark, "profitability_corrected"), "report")
    store_report(profitability.profitability_corrected(archive(spark, root), merged_costs(spark, root)),
                 location, "corrected")
    return read_report(spark, location)


def worst_vehicles_all_days(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    report = profitability.profitability_corrected(archive(spark, root), merged_costs(spark, root))
    return profitability.worst_vehicles(report, limit)


def report_completeness(spark: SparkSession, root: str) -> DataFrame:
    days = cost_drops(spark, root).select(cf.file_day(F.col("file_name")).alias("sim_day")) \
        .filter(F.col("sim_day").isNotNull())
    return profitability.report_completeness(days, all_days_report(spark, root))


def profit_trend(spark: SparkSession, root: str, last_day: int = 11) -> DataFrame:
    """Vehicles that are becoming unprofitable, by their reports up to ``last_day``."""
    report = profitability.profitability_corrected(archive(spark, root), merged_costs(spark, root))
    return profitability.profit_trend(report, last_day)


def dashboard_snapshot(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """The dashboard as text: newest metrics and alerts, ``rows`` each, and the latest report."""
    report = latest_report(spark, root)
    day = report.agg(F.max("sim_day")).first()[0]
    numbered = serving.profitability_report(report, 0 if day is None else day, strict=False)
    return serving.dashboard(serving.latest_utilization(windowed_utilization(spark, root), limit=rows),
                             serving.recent_alerts(combined_alerts(spark, root), limit=rows), serving.report_display(numbered))


# ---------------------------------------------------------------- vehicles and drivers over time

def vehicle_utilization_share(spark: SparkSession, root: str) -> DataFrame:
    return activity.utilization_share(archive(spark, root))


def driver_shift_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.driver_shifts(quality.telemetry_dedup(archive(spark, root)))


def trip_fare_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return trips.fare_anomalies(quality.telemetry_dedup(archive(spark, root)))


def pickup_supply(spark: SparkSession, root: str) -> DataFrame:
    return supply.pickup_supply(quality.telemetry_dedup(archive(spark, root)))


# ---------------------------------------------------------------- trips and distance

def trip_rollup(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_rollup(archive(spark, root))


def vehicle_distance(spark: SparkSession, root: str) -> DataFrame:
    return trips.vehicle_distance(archive(spark, root))


def distance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return trips.distance_reconciliation(trips.vehicle_distance(archive(spark, root)),
                                         merged_costs(spark, root))
