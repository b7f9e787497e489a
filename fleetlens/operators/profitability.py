"""Daily profitability: each vehicle's archived fares reconciled against its vendor costs.

Amounts are converted to exact decimals before any arithmetic, so a vehicle that exactly
breaks even is never flagged, and doubles are produced only for the output columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.schemas import PROFIT_COLUMNS
from fleetlens.sources.cost_files import first_drop_day

log = logging.getLogger("fleetlens")


def vehicle_earnings(archive: DataFrame) -> DataFrame:
    """Per (stored sim_day, exact vehicle_id): exact fare sum and event count, all statuses."""
    return (archive.filter(F.col("sim_day").isNotNull())
            .groupBy("sim_day", "vehicle_id")
            .agg(money_to_double(F.sum(to_money(F.col("fare")))).alias("total_fare"),
                 F.count(F.lit(1)).alias("num_events")))


def first_drop_costs(records: DataFrame) -> DataFrame:
    """Cost records of first drops (no revision suffix) that belong to the file's own day."""
    return (records.withColumn("_drop_day", first_drop_day(F.col("file_name")))
            .filter(F.col("_drop_day").isNotNull() & (F.col("sim_day") == F.col("_drop_day"))
                    & F.col("vehicle_id").isNotNull())
            .select("vehicle_id", "sim_day", "fuel_cost", "maintenance_cost"))


def with_profit(df: DataFrame, *keep: str) -> DataFrame:
    """total_cost, net_profit and unprofitable from total_fare, fuel_cost and maintenance_cost.

    Nulls count as zero; arithmetic is decimal; unprofitable is net_profit strictly below 0.
    Columns named in ``keep`` stay.
    """
    zero = F.lit(0).cast("decimal(24,8)")
    fare = F.coalesce(to_money(F.col("total_fare")), zero)
    fuel = F.coalesce(to_money(F.col("fuel_cost")), zero)
    maint = F.coalesce(to_money(F.col("maintenance_cost")), zero)
    total = fuel + maint
    net = fare - total
    return df.select(
        "vehicle_id",
        money_to_double(fare).alias("total_fare"),
        money_to_double(fuel).alias("fuel_cost"),
        money_to_double(maint).alias("maintenance_cost"),
        money_to_double(total).alias("total_cost"),
        money_to_double(net).alias("net_profit"),
        (net < 0).alias("unprofitable"),
        "sim_day", *keep,
    )


def reconcile(earnings: DataFrame, costs: DataFrame) -> DataFrame:
    """Full outer join of daily earnings and daily costs on (sim_day, vehicle_id).

    Each cost record pairs with its vehicle-day's earnings (two records repeat the fare);
    earnings without costs and costs without earnings are kept with zeros. Both inputs are
    already one row per key on the earnings side, so the join shuffles each side once on
    the same keys, which also spreads a hot vehicle over its days.
    """
    e = earnings.select("sim_day", "vehicle_id", "total_fare")
    c = costs.select("sim_day", "vehicle_id", "fuel_cost", "maintenance_cost")
    joined = e.join(c, ["sim_day", "vehicle_id"], "full")
    return with_profit(joined).select(*PROFIT_COLUMNS)


def daily_profitability(archive: DataFrame, cost_records: DataFrame, sim_day: int) -> DataFrame:
    """The report of one day: filters push down to both scans before the join."""
    earnings = vehicle_earnings(archive.filter(F.col("sim_day") == F.lit(sim_day)))
    costs = first_drop_costs(cost_records).filter(F.col("sim_day") == F.lit(sim_day))
    return reconcile(earnings, costs).withColumn("sim_day", F.lit(sim_day).cast("int"))


def newest_day(archive: DataFrame, cost_records: DataFrame) -> int | None:
    """The newest day with earnings or costs, hence with report rows; None if there is none."""
    earned = archive.agg(F.max("sim_day")).first()[0]
    costs = first_drop_costs(cost_records)
    if earned is not None:
        costs = costs.filter(F.col("sim_day") > earned)
    billed = costs.agg(F.max("sim_day")).first()[0]
    return earned if billed is None else billed


def profitability_all_days(archive: DataFrame, cost_records: DataFrame) -> DataFrame:
    """Every day's report in one job: the same rules with sim_day part of the join key."""
    return reconcile(vehicle_earnings(archive), first_drop_costs(cost_records))


def profitability_corrected(archive: DataFrame, merged_costs: DataFrame) -> DataFrame:
    """Reports rebuilt from the merged cost table (one row per vehicle and day)."""
    return reconcile(vehicle_earnings(archive), merged_costs)


def unprofitable_vehicles(report: DataFrame) -> DataFrame:
    return report.filter(F.col("unprofitable"))


def reconciliation_summary(report: DataFrame) -> DataFrame:
    """Per day: report rows and unprofitable rows, in one pass."""
    return (report.groupBy("sim_day")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count_if(F.col("unprofitable")).alias("unprofitable")))


def report_completeness(cost_days: DataFrame, report: DataFrame) -> DataFrame:
    """Per cost day: the number of report rows (0 if none) and whether it is non-zero."""
    rows = report.groupBy("sim_day").agg(F.count(F.lit(1)).alias("report_rows"))
    return (cost_days.select("sim_day").distinct()
            .join(rows, "sim_day", "left")
            .select("sim_day", F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows"))
            .withColumn("complete", F.col("report_rows") > 0))


def worst_vehicles(report: DataFrame, limit: int = 20) -> DataFrame:
    """Vehicles with the lowest exact total net profit over all days, ranked 1..limit."""
    per_vehicle = (report.groupBy("vehicle_id")
                   .agg(F.sum(to_money(F.col("net_profit"))).alias("_net"),
                        F.count(F.lit(1)).alias("days"),
                        F.count_if(F.col("unprofitable")).alias("unprofitable_days")))
    top = per_vehicle.orderBy(F.col("_net").asc_nulls_last(), F.col("vehicle_id").asc_nulls_first()).limit(limit)
    return with_row_number(top, [F.col("_net").asc_nulls_last(), F.col("vehicle_id").asc_nulls_first()],
                           "rank").select("rank", "vehicle_id", money_to_double(F.col("_net")).alias("net_profit"),
                                          "days", "unprofitable_days")


def profit_trend(report: DataFrame, last_day: int) -> DataFrame:
    """Per vehicle: mean daily profit, its least-squares change a day and the forecast for the day after ``last_day``.

    Vehicles still profitable on average whose forecast is a loss are marked. Spellings of a vehicle
    that differ in case or outer spaces count as one. Lines come from exact sums; with one day there is none.
    """
    daily = (report.where(F.col("sim_day").between(0, last_day))
             .groupBy(F.lower(F.trim("vehicle_id")).alias("vehicle_id"), "sim_day")
             .agg(F.sum(to_money(F.col("net_profit"))).cast("decimal(18,6)").alias("_y")))
    exact = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(22,6)")
    sums = daily.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sim_day").alias("_x"), F.sum(F.col("sim_day") * F.col("sim_day")).alias("_xx"),
        exact(F.sum("_y")).alias("_y"), exact(F.sum(F.col("_y") * F.col("sim_day"))).alias("_xy"))
    count = lambda c: c.cast("decimal(12,0)")
    sums = sums.withColumns({"_rise": F.col("_xy") * count(F.col("days")) - F.col("_y") * count(F.col("_x")),
                             "_run": F.col("days") * F.col("_xx") - F.col("_x") * F.col("_x"),
                             "_ahead": F.col("days") * (last_day + 1) - F.col("_x")})
    mean = money_to_double(F.col("_y")) / F.col("days")
    change = F.when(F.col("days") > 1, F.col("_rise").cast("double") / F.col("_run"))
    # The forecast times days * run, exactly: its sign decides.
    forecast = F.col("_y") * count(F.col("_run")) + F.col("_rise").cast("decimal(26,6)") * count(F.col("_ahead"))
    return sums.select(
        "vehicle_id", "days", mean.alias("mean_profit"), change.alias("daily_change"),
        F.when(F.col("days") > 1, forecast.cast("double") / (F.col("days") * F.col("_run"))).alias("forecast_profit"),
        ((F.col("days") > 1) & (F.col("_y") >= 0) & (forecast < 0)).alias("becoming_unprofitable"))


def with_row_number(limited: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Number the rows of an already limited (small, bounded) result in ``order``.

    The window has no partition key, which is only acceptable because the input is the
    output of a top-k of known, small size.
    """
    from pyspark.sql import Window
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def log_report(report: DataFrame, label: str) -> tuple[int, int]:
    """Log the number of report rows and unprofitable rows (one aggregate job)."""
    row = report.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("unprofitable")).alias("u")).first()
    n, u = int(row["n"]), int(row["u"] or 0)
    log.info("%s: %d report rows, %d unprofitable", label, n, u)
    return n, u
