"""The books of every day, from archived events and those still in the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.functions.time import day_index
from fleetlens.operators.profitability import with_profit
from fleetlens.schemas import ARCHIVE_FIELDS


def plain_vehicle_id(vehicle_id: Column) -> Column:
    """One spelling for each vehicle: no spaces around it, lower case."""
    return F.lower(F.trim(vehicle_id))


def all_events(archive: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every event of a known vehicle and time once, however often the archive and the log hold it.

    Rows equal in all archived fields are one event; nulls equal nulls. The shuffle is on all
    fields, so a vehicle with very many events is spread over all tasks.
    """
    known = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    return (archive.select(*ARCHIVE_FIELDS).where(known)
            .unionByName(decoded.select(*ARCHIVE_FIELDS).where(known)).distinct())


def fleet_ledger(events: DataFrame, costs: DataFrame) -> DataFrame:
    """Fares, costs and profit per (event day, vehicle); ``missing`` names the side without rows.

    Days follow from event times, whatever day the device told. Null amounts and absent sides
    count as 0. Events too far away in time to have a day number are left out. ``costs`` has one row
    for each vehicle and ``sim_day``.
    """
    earned = (events.select(day_index(F.col("timestamp")).try_cast("int").alias("sim_day"),
                            plain_vehicle_id(F.col("vehicle_id")).alias("vehicle_id"), "fare")
              .where(F.col("sim_day").isNotNull())
              .groupBy("sim_day", "vehicle_id")
              .agg(F.count("*").alias("events"), money_to_double(F.sum(to_money(F.col("fare")))).alias("total_fare")))
    spent = costs.select("sim_day", plain_vehicle_id(F.col("vehicle_id")).alias("vehicle_id"),
                         "fuel_cost", "maintenance_cost", F.lit(True).alias("has_costs"))
    missing = F.when(F.col("has_costs").isNull(), "costs").when(F.col("events").isNull(), "telemetry")
    joined = earned.join(spent, ["sim_day", "vehicle_id"], "full").withColumn("missing", missing)
    return with_profit(joined, "events", "missing").select(
        F.col("sim_day").alias("event_day"), "vehicle_id", F.coalesce("events", F.lit(0)).alias("events"), "total_fare",
        "fuel_cost", "maintenance_cost", "total_cost", "net_profit", "unprofitable", "missing")
