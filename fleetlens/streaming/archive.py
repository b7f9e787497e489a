"""The archive stream: every decodable message with a vehicle_id appended to the archive.

Rows are not cleaned, deduplicated or reordered. The archive is a Parquet file sink
partitioned by sim_day (null days in their own partition); its metadata log makes each
micro-batch commit exactly once, so a restart from the checkpoint never adds a replayed
batch twice. Rejects keep the raw payload and go to their own sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources import feed as fd
from fleetlens.streaming.runner import checkpoint_of

ARCHIVE_TRIGGER = "15 seconds"


def archive_stream_rows(messages: DataFrame) -> DataFrame:
    return fd.archive_rows(fd.decode_telemetry(messages))


def start_archive(messages: DataFrame, archive_path: str, base: str, available_now: bool = False,
                  trigger: str = ARCHIVE_TRIGGER) -> StreamingQuery:
    writer = (archive_stream_rows(messages).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_of(base, "archive"))
              .partitionBy("sim_day").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(archive_path)


def start_rejects(messages: DataFrame, rejects_path: str, base: str, available_now: bool = False,
                  trigger: str = ARCHIVE_TRIGGER) -> StreamingQuery:
    writer = (fd.telemetry_rejects(messages).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_of(base, "rejects")).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(rejects_path)
