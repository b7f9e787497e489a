"""Sources and sinks: stored tables, the telemetry and cost message logs, cost file drops."""

from fleetlens.sources.tables import read_table, table_path, read_jdbc, workspace
from fleetlens.sources.feed import (
    decode_telemetry, archivable, telemetry_rejects, decode_costs, encode_telemetry,
)
from fleetlens.sources.cost_files import parse_cost_files, file_day, latest_cost_drop

__all__ = [
    "read_table", "table_path", "read_jdbc", "workspace", "decode_telemetry", "archivable",
    "telemetry_rejects", "decode_costs", "encode_telemetry", "parse_cost_files", "file_day",
    "latest_cost_drop",
]
