"""The dashboard's queries: newest metrics, newest alerts and one day's report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.money import currency
from fleetlens.schemas import METRIC_COLUMNS
from fleetlens.sources.tables import checkpoint_root


class ReportNotFound(LookupError):
    """Raised when a requested day has no report rows."""


def number_top_k(df: DataFrame, order: list[Column], limit: int, name: str = "row_no") -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered from 1.

    ``orderBy`` next to ``limit`` plans as a top-k (TakeOrderedAndProject), so every task
    keeps at most ``limit`` rows; numbering then runs over those few rows only.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_all(df: DataFrame, order: list[Column], name: str = "row_no", kind: str = "int") -> DataFrame:
    """Every row of ``df`` numbered from 1 in ``order``, without gathering them in one task.

    Rows are range-partitioned and sorted, checkpointed (so both passes see the same
    partitions), counted per partition, and each row gets its partition's offset plus its
    position inside the partition. The window that turns counts into offsets sees one row
    per partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = sorted_df.withColumns({"_pid": pid, "_mono": F.monotonically_increasing_id()})
    counts = (sorted_df.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_n"))
    numbered = tagged.join(F.broadcast(counts), "_pid").withColumn(
        name, (F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1)
        .cast(kind))
    return numbered.drop("_pid", "_mono", "_offset")


def for_zone(metrics: DataFrame, zone: str | None) -> DataFrame:
    """Exact, case-sensitive zone filter; None or an empty string keeps every row."""
    if zone is None or zone == "":
        return metrics
    return metrics.filter(F.col("zone") == F.lit(zone))


def latest_utilization(metrics: DataFrame, zone: str | None = None, limit: int = 50) -> DataFrame:
    """Newest metric rows by window_start (ties: zone ascending, null first); one global limit."""
    order = [F.col("window_start").desc_nulls_first(), F.col("zone").asc_nulls_first()]
    return number_top_k(for_zone(metrics, zone), order, limit).select("row_no", *METRIC_COLUMNS)


def recent_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Newest alerts by created_at (ties: rule, vehicle_id, detail ascending)."""
    order = [F.col("created_at").desc_nulls_first(), F.col("rule").asc_nulls_first(),
             F.col("vehicle_id").asc_nulls_first(), F.col("detail").asc_nulls_first()]
    return number_top_k(alerts, order, limit).select("row_no", "rule", "vehicle_id", "detail", "created_at")


REPORT_ORDER = ["net_profit", "vehicle_id", "total_fare", "fuel_cost", "maintenance_cost",
                "total_cost", "unprofitable"]


def profitability_report(report: DataFrame, sim_day: int, strict: bool = True) -> DataFrame:
    """One day's report, worst net profit first, numbered; no row limit.

    With ``strict`` a day without rows raises :class:`ReportNotFound`.
    """
    day = report.filter(F.col("sim_day") == F.lit(sim_day)).drop("sim_day")
    if strict and day.isEmpty():
        raise ReportNotFound(f"no profitability report for day {sim_day}")
    order = [F.col("net_profit").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in REPORT_ORDER[1:]]
    return number_all(day, order).select(
        "row_no", "vehicle_id", "total_fare", "fuel_cost", "maintenance_cost", "total_cost",
        "net_profit", "unprofitable")


def report_display(numbered_report: DataFrame) -> DataFrame:
    """Display text: currency amounts, a profit label and ``System`` for a missing vehicle."""
    label = F.when(F.col("vehicle_id").isNull() | (F.col("vehicle_id") == ""), F.lit("System")) \
        .otherwise(F.col("vehicle_id"))
    return numbered_report.select(
        "row_no", label.alias("vehicle_label"),
        *[currency(F.col(c)).alias(c) for c in
          ["total_fare", "fuel_cost", "maintenance_cost", "total_cost", "net_profit"]],
        F.when(F.col("unprofitable"), F.lit("Unprofitable")).otherwise(F.lit("Profitable")).alias("status"))


def time_of_day(time: Column) -> Column:
    """UTC time as ``HH:MM:SS``, whatever the session's time zone."""
    second = F.pmod(F.unix_seconds(time), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)


def percentage(ratio: Column) -> Column:
    """0.625 as ``62.5%``: one decimal, halves rounded up."""
    return F.concat(F.round(ratio.cast("decimal(20,12)") * 100, 1).cast("decimal(20,1)").cast("string"), F.lit("%"))


def dashboard(metrics: DataFrame, alerts: DataFrame, display: DataFrame) -> DataFrame:
    """Numbered metrics, alerts and a displayed report as one table of text: ``panel, row_no, cells``."""
    def panel(name: str, rows: DataFrame, *cells: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), "row_no",
                           F.array(*[F.coalesce(c.cast("string"), F.lit("null")) for c in cells]).alias("cells"))

    vehicle = F.when(F.coalesce("vehicle_id", F.lit("")) == "", "System").otherwise(F.col("vehicle_id"))
    return (panel("utilization", metrics, F.col("zone"), time_of_day(F.col("window_end")), F.col("active_vehicles"),
                  percentage(F.col("idle_ratio")), currency(F.col("total_fare")))
            .unionByName(panel("alerts", alerts, time_of_day(F.col("created_at")), F.col("rule"),
                               F.concat_ws(" - ", vehicle, F.col("detail"))))
            .unionByName(panel("profitability", display, *[F.col(c) for c in (
                "vehicle_label", "total_fare", "fuel_cost", "maintenance_cost", "total_cost", "net_profit", "status")])))


def latest_report(report: DataFrame) -> DataFrame:
    """All rows of the newest day that has report rows (true maximum, day 0 included)."""
    newest = report.agg(F.max("sim_day").alias("_d"))
    return report.join(F.broadcast(newest), F.col("sim_day") == F.col("_d")).drop("_d")
