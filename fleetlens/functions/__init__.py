"""Column expressions shared by the operators. All are built-in Spark expressions."""

from fleetlens.functions.json_fields import typed_field, parse_object, object_columns, parse_array
from fleetlens.functions.time import (
    epoch_micros, event_time, micros_to_timestamp, day_index, tenths_half_up,
    seconds_between, floor_div,
)
from fleetlens.functions.money import to_money, money_to_double, currency

__all__ = [
    "typed_field", "parse_object", "object_columns", "parse_array", "epoch_micros", "event_time",
    "micros_to_timestamp", "day_index", "tenths_half_up", "seconds_between", "floor_div",
    "to_money", "money_to_double", "currency",
]
