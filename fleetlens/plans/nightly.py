"""The nightly run: lasting cost and report tables, of which only touched days are rebuilt."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import MICROS
from fleetlens.operators import costs, profitability
from fleetlens.plans.batch import archive, cost_drops, merge_cost_table
from fleetlens.schemas import DAY_SECONDS, ORIGIN_EPOCH_S, PROFIT_COLUMNS
from fleetlens.sources.cost_files import parse_cost_files
from fleetlens.sources.sinks import replace_partitions
from fleetlens.sources.tables import workspace

log = logging.getLogger("fleetlens")

NIGHT_S = 4 * 3600  # run N starts four hours after the end of day N
REPORT_SCHEMA = ("vehicle_id string, total_fare double, fuel_cost double, maintenance_cost double, total_cost double, "
                 "net_profit double, unprofitable boolean, last_run int, sim_day int")


def run_time(run: int) -> int:
    """When a run takes place, in epoch seconds."""
    return ORIGIN_EPOCH_S + (run + 1) * DAY_SECONDS + NIGHT_S


def last_report(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(location).select(*PROFIT_COLUMNS, "last_run")


def reconcile_night(spark: SparkSession, telemetry: DataFrame, drops: DataFrame, location: str, run: int) -> None:
    """Takes in what landed since the run before, and replaces the reports of the days that it touches.

    A day is touched by new telemetry of that day or a new valid cost record for it. The tables
    ``costs`` and ``report`` below ``location`` last from run to run. Repeating a finished run changes
    nothing: merged costs are known, and days that a later run has rebuilt stay as they are.
    """
    def before(time: Column, number: int) -> Column:
        return time < F.timestamp_seconds(F.lit(run_time(number)))

    def new(time: Column) -> Column:
        return before(time, run) if run == 0 else before(time, run) & ~before(time, run - 1)

    records, _ = parse_cost_files(drops.where(new(F.col("dropped_at"))), keep=("dropped_at",))
    valid = costs.merge_costs(costs.validate_costs(records).where("valid"))
    table = merge_cost_table(spark, valid, os.path.join(location, "costs"))
    report_at = os.path.join(location, "report")
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").parquet(report_at)  # so that the table exists
    done = last_report(spark, report_at).groupBy("sim_day").agg(F.max("last_run").alias("last_run"))
    touched = (telemetry.where(new(F.col("ingested_at")) & F.col("sim_day").isNotNull()).select("sim_day")
               .union(valid.select("sim_day")).distinct().join(done, "sim_day", "left")
               .where(F.coalesce("last_run", F.lit(-1)) <= run))
    days = [row["sim_day"] for row in touched.select("sim_day").collect()]  # one number a day
    if not days:
        log.info("run %d: no day touched", run)
        return
    seen = telemetry.where(before(F.col("ingested_at"), run) & F.col("sim_day").isin(days))
    report = profitability.profitability_corrected(seen, table.where(F.col("sim_day").isin(days)))
    replace_partitions(report.withColumn("last_run", F.lit(run)), report_at, "sim_day")
    profitability.log_report(last_report(spark, report_at).where(F.col("sim_day").isin(days)), f"run {run}, {len(days)} days rebuilt")


def nightly_reconciliation(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Runs night after night until all telemetry and cost files are taken in; returns the lasting report."""
    location = location or workspace(spark, "nightly_reconciliation")
    telemetry, drops = archive(spark, root), cost_drops(spark, root)
    latest = max((table.agg(F.max(F.unix_micros(time))).first()[0] or 0)
                 for table, time in ((telemetry, "ingested_at"), (drops, "dropped_at")))
    run = 0
    reconcile_night(spark, telemetry, drops, location, run)
    while run_time(run) * MICROS <= latest:
        run += 1
        reconcile_night(spark, telemetry, drops, location, run)
    return last_report(spark, os.path.join(location, "report"))
