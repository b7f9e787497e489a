"""Running per-vehicle daily fare totals from the telemetry stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.money import money_to_double, to_money
from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of
from fleetlens.streaming.upserts import batch_writer


def daily_earnings_stream(decoded: DataFrame) -> DataFrame:
    """Update-mode totals per (sim_day, vehicle_id) over all rows, however late they arrive.

    The state is one small row per vehicle and day.
    """
    rows = fd.archivable(decoded).filter(F.col("sim_day").isNotNull())
    return (rows.groupBy("sim_day", "vehicle_id")
            .agg(money_to_double(F.sum(to_money(F.col("fare")))).alias("total_fare"),
                 F.count(F.lit(1)).alias("num_events"))
            .select("sim_day", "vehicle_id", "total_fare", "num_events"))


def start_daily_earnings(messages: DataFrame, table_path: str, base: str,
                         available_now: bool = False, trigger: str = "10 seconds") -> StreamingQuery:
    writer = (daily_earnings_stream(fd.decode_telemetry(messages)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_of(base, "daily_earnings"))
              .foreachBatch(batch_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
