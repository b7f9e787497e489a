"""Vendor cost drops: one pretty-printed JSON array of cost records per file.

A drop is a row ``(file_name, dropped_at, body)``; a folder of files maps onto it with
``spark.read.text(path, wholetext=True)`` and ``_metadata.file_name``. Bodies are parsed by
the executors, one file per row, so no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_fields import object_columns, parse_array
from fleetlens.schemas import COST_FIELDS

# costs_day_<digits>... ; the day is the digit run after the prefix.
FILE_DAY_PATTERN = r"^costs_day_([0-9]+)"
# A first drop (no revision suffix): costs_day_<day>_b<batch>.json
FIRST_DROP_PATTERN = r"^costs_day_([0-9]+)_b[0-9]+\.json$"
# Any drop whose name carries a day: costs_day_<digits> followed by '_' or '.json'.
DAY_NAME_PATTERN = r"^costs_day_([0-9]+)(_|\.json)"

RECORD_COLUMNS = ["file_name", "file_day", "record_no"] + [n for n, _ in COST_FIELDS]


def file_day(file_name: Column) -> Column:
    """The integer day after ``costs_day_`` in a file name; null when the name does not match."""
    digits = F.regexp_extract(file_name, FILE_DAY_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def named_day(file_name: Column) -> Column:
    """Day of a name matching ``costs_day_<digits>`` then ``_`` or ``.json``; else null."""
    digits = F.regexp_extract(file_name, DAY_NAME_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def first_drop_day(file_name: Column) -> Column:
    """Day of a first drop named ``costs_day_DDDD_bNNN.json`` (day zero-padded to 4 digits)."""
    digits = F.regexp_extract(file_name, FIRST_DROP_PATTERN, 1)
    day = F.when(digits != "", digits.try_cast("int"))
    return F.when(F.format_string("%04d", day) == digits, day)


def parse_cost_files(files: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse every drop into typed records; returns ``(records, rejected_files)``.

    records: one row per array element that is a JSON object, with ``file_name``,
    ``file_day``, the 0-based ``record_no`` and the six typed cost fields (wrong JSON
    types give null, unknown keys are ignored). rejected_files: drops whose body is not a
    complete JSON array, with the reason; they contribute no records. ``keep`` names extra
    file columns (such as ``dropped_at``) to carry onto each record.
    """
    parsed = files.select("file_name", *keep, "body", parse_array(F.col("body"), COST_FIELDS).alias("_arr"))
    rejected = (parsed.filter(F.col("_arr").isNull())
                .select("file_name", *keep, F.lit("not_a_json_array").alias("reason")))
    # posexplode_outer keeps the optimizer from re-parsing the body for an inferred
    # "array not empty" filter; the empty and null rows it adds are dropped just below.
    elements = parsed.select("file_name", *keep, F.posexplode_outer("_arr").alias("record_no", "_e"))
    records = (elements.filter(F.col("_e").isNotNull())
               .select("file_name", file_day(F.col("file_name")).alias("file_day"),
                       F.col("record_no").cast("int").alias("record_no"), *keep,
                       *object_columns(F.col("_e"), COST_FIELDS)[1:]))
    return records, rejected


def latest_cost_drop(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records of every drop whose named day is the greatest day among all drop names.

    The day comes from the names (numeric order, so 10000 beats 9999). The greatest day is
    a one-row aggregate joined back to the records, so no value travels through the driver.
    """
    latest = files.agg(F.max(named_day(F.col("file_name"))).alias("latest_day"))
    return (records.withColumn("_day", named_day(F.col("file_name")))
            .join(F.broadcast(latest), F.col("_day") == F.col("latest_day"))
            .select("latest_day", *[c for c in RECORD_COLUMNS if c != "file_day"]))
