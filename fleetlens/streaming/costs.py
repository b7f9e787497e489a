"""Cost records landed continuously from cost drops or from the cost topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources import cost_files as cf
from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, trigger: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(path)


def start_cost_drops(drops: DataFrame, records_path: str, rejected_path: str, base: str,
                     available_now: bool = False, trigger: str = "1 minute") -> list[StreamingQuery]:
    """Each landed drop is parsed once: records to one sink, unparsable drops to another."""
    records, rejected = cf.parse_cost_files(drops)
    return [_start(records, records_path, checkpoint_of(base, "cost_records"), available_now, trigger),
            _start(rejected, rejected_path, checkpoint_of(base, "cost_rejected"), available_now, trigger)]


def start_cost_topic(messages: DataFrame, records_path: str, base: str, available_now: bool = False,
                     trigger: str = "1 minute") -> StreamingQuery:
    return _start(fd.decode_costs(messages), records_path, checkpoint_of(base, "cost_topic"),
                  available_now, trigger)
