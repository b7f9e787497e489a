"""Curation of vendor cost records: validation, merging of corrections, source comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.schemas import COST_FIELDS

COST_VALUES = [n for n, _ in COST_FIELDS]
VEHICLE_ID_PATTERN = r"\Aveh_[0-9]{8}\z"  # 'veh_' and exactly 8 digits, nothing around it


def validation_reason() -> Column:
    """The first failing rule of a parsed cost record, or null when it is valid."""
    return (F.when(F.col("vehicle_id").isNull() | ~F.col("vehicle_id").rlike(VEHICLE_ID_PATTERN),
                   F.lit("bad_vehicle_id"))
            .when(F.col("fuel_cost").isNull() | (F.col("fuel_cost") < 0), F.lit("bad_fuel"))
            .when(F.col("maintenance_cost") < 0, F.lit("bad_maintenance"))
            .when(F.col("distance_covered").isNull() | (F.col("distance_covered") < 0),
                  F.lit("bad_distance"))
            .when(~F.col("sim_day").eqNullSafe(F.col("file_day")) | F.col("sim_day").isNull(),
                  F.lit("day_mismatch"))
            .when(F.col("_copy_no") > 1, F.lit("duplicate")))


def validate_costs(records: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing rule) and ``valid`` to every parsed record.

    A record is a duplicate when an earlier record of the same file has equal values in all
    six fields, nulls equal; the window is partitioned by file and values, so no partition
    is larger than one file's copies of one record.
    """
    copies = Window.partitionBy("file_name", *COST_VALUES).orderBy("record_no")
    return (records.withColumn("_copy_no", F.row_number().over(copies))
            .withColumn("reason", validation_reason())
            .withColumn("valid", F.col("reason").isNull())
            .drop("_copy_no"))


def merge_costs(valid_records: DataFrame) -> DataFrame:
    """One cost row per (vehicle_id, sim_day): the record of the newest drop wins.

    Newest means latest ``dropped_at``, then greater ``file_name``, then greater
    ``record_no``. The winner is taken with a max over a struct, which Spark aggregates
    partially before the shuffle, so a vehicle with many records never piles up in one
    task. Merging the same inputs again, or in another order, gives the same table.
    """
    winner = F.max(F.struct("dropped_at", "file_name", "record_no", "fuel_cost",
                            "maintenance_cost", "distance_covered", "service_flag"))
    return (valid_records.groupBy("vehicle_id", "sim_day").agg(winner.alias("_w"))
            .select("vehicle_id", "sim_day",
                    F.col("_w.fuel_cost").alias("fuel_cost"),
                    F.coalesce(F.col("_w.maintenance_cost"), F.lit(0.0)).alias("maintenance_cost"),
                    F.col("_w.distance_covered").alias("distance_covered"),
                    F.col("_w.service_flag").alias("service_flag"),
                    F.col("_w.file_name").alias("source_file"),
                    F.col("_w.dropped_at").alias("dropped_at"),
                    F.col("_w.record_no").alias("record_no")))


def upsert_costs(existing: DataFrame | None, incoming_valid: DataFrame) -> DataFrame:
    """Merge newly validated records into a stored cost table (which keeps its ordering keys)."""
    cols = ["vehicle_id", "sim_day", "dropped_at", "file_name", "record_no", "fuel_cost",
            "maintenance_cost", "distance_covered", "service_flag"]
    new = incoming_valid.select(*cols)
    if existing is not None:
        new = new.unionByName(existing.withColumnRenamed("source_file", "file_name").select(*cols))
    return merge_costs(new)


def is_revision(file_name: Column) -> Column:
    return file_name.rlike(r"_r[0-9]+\.json$")


def cost_source_diff(file_records: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Vehicle-days whose distinct cost tuples differ between the file and topic deliveries.

    Both sides are tagged and unioned, counted per (key, tuple) and then per key, so the
    comparison is two aggregations and no join.
    """
    keys = ["vehicle_id", "sim_day"]
    values = ["fuel_cost", "maintenance_cost", "distance_covered", "service_flag"]
    f = (file_records.filter(~is_revision(F.col("file_name")))
         .select(*keys, *values, F.lit(1).alias("_f"), F.lit(0).alias("_t")))
    t = topic_records.select(*keys, *values, F.lit(0).alias("_f"), F.lit(1).alias("_t"))
    both = f.unionByName(t).filter(F.col("vehicle_id").isNotNull() & F.col("sim_day").isNotNull())
    per_tuple = both.groupBy(*keys, *values).agg(F.sum("_f").alias("_nf"), F.sum("_t").alias("_nt"))
    per_key = (per_tuple.groupBy(*keys)
               .agg(F.sum("_nf").alias("file_records"), F.sum("_nt").alias("topic_records"),
                    F.count_if((F.col("_nf") > 0) != (F.col("_nt") > 0)).alias("_diff")))
    return (per_key.filter(F.col("_diff") > 0)
            .select(*keys,
                    F.when(F.col("topic_records") == 0, F.lit("file_only"))
                    .when(F.col("file_records") == 0, F.lit("topic_only"))
                    .otherwise(F.lit("mismatch")).alias("kind"),
                    F.col("file_records").cast("long"), F.col("topic_records").cast("long")))


def cost_revision_log(records: DataFrame, merged: DataFrame) -> DataFrame:
    """Every change that a revision file made to the record before it, with old and new values and the winner.

    ``records`` are all parsed records with ``dropped_at``, ``merged`` the winners of :func:`merge_costs`.
    Records of a vehicle and file day follow each other by drop time, file name and position. An
    invalid or later superseded correction is listed too, but has not won.
    """
    values = ["fuel_cost", "maintenance_cost", "distance_covered", "service_flag", "sim_day"]
    before = Window.partitionBy("vehicle_id", "file_day").orderBy("dropped_at", "file_name", "record_no")
    chained = (records.where(F.col("vehicle_id").isNotNull() & F.col("file_day").isNotNull())
               .withColumn("maintenance_cost", F.coalesce("maintenance_cost", F.lit(0.0)))
               .withColumn("_old", F.lag(F.struct("file_name", *values)).over(before)))
    same = F.struct(*values).eqNullSafe(F.struct(*[F.col(f"_old.{v}").alias(v) for v in values]))
    changes = chained.where(F.col("_old").isNotNull() & is_revision(F.col("file_name")) & ~same)
    winners = merged.select("vehicle_id", F.col("sim_day").alias("file_day"), F.col("source_file").alias("winner_file"),
                            F.col("record_no").alias("_winner_no"))
    won = (F.col("winner_file") == F.col("file_name")) & (F.col("_winner_no") == F.col("record_no"))
    return changes.join(winners, ["vehicle_id", "file_day"], "left").select(
        "file_name", "record_no", "vehicle_id", "file_day", F.col("_old.file_name").alias("old_file"),
        *[c for v in values for c in (F.col(f"_old.{v}").alias(f"old_{v}"), F.col(v).alias(f"new_{v}"))],
        "winner_file", F.coalesce(won, F.lit(False)).alias("won"))
