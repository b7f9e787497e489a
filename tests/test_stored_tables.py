"""What the storing jobs leave behind, read back from their tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import profitability
from fleetlens.plans import batch


@pytest.fixture
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_every_message_is_archived_or_rejected(spark, tables, tmp_path):
    rejects = batch.telemetry_rejects(spark, tables, f"{tmp_path}/messages")
    archived = spark.read.parquet(f"{tmp_path}/messages/table=archive")
    ids = sorted(r.ingest_id for part in (rejects, archived) for r in part.select("ingest_id").collect())
    assert ids == sorted(r.ingest_id for r in batch.feed(spark, tables).select("ingest_id").collect())
    assert archived.filter("vehicle_id is null or reason is not null").isEmpty()


def test_alerts_build_up(spark, tables, tmp_path):
    once = batch.alert_feed(spark, tables, f"{tmp_path}/alerts").count()
    assert once == batch.combined_alerts(spark, tables).count() > 0
    assert batch.alert_feed(spark, tables, f"{tmp_path}/alerts").count() == 2 * once


def test_messages_are_text_lines(spark, tables, tmp_path):
    sent = batch.encode_telemetry_messages(spark, tables, f"{tmp_path}/text")
    assert sent.count() == batch.archive(spark, tables).count()
    assert sent.filter(F.get_json_object("value", "$.vehicle_id").isNull()).isEmpty()


def test_costs_are_split_and_bad_files_listed(spark, tables, tmp_path):
    judged = batch.cost_validation(spark, tables, f"{tmp_path}/judged")
    for valid in (True, False):
        stored = spark.read.parquet(f"{tmp_path}/judged/valid={str(valid).lower()}")
        assert stored.count() == judged.filter(F.col("valid") == valid).count() > 0
    batch.cost_file_scan(spark, tables, f"{tmp_path}/bad")
    assert spark.read.parquet(f"{tmp_path}/bad").count() == batch.rejected_cost_files(spark, tables).count()


def test_costs_merge_into_the_stored_table(spark, tables, tmp_path):
    drops = batch.cost_drops(spark, tables)
    first = F.col("file_name").rlike("_b[0-9]+[.]json$")
    drops.filter(first).write.parquet(f"{tmp_path}/early/cost_files.parquet")
    table = f"{tmp_path}/costs"
    batch.cost_upsert(spark, f"{tmp_path}/early", table)
    merged = sorted(map(str, batch.cost_upsert(spark, tables, table).collect()))
    rows = spark.read.parquet(table).count()
    assert merged == sorted(map(str, batch.cost_upsert(spark, tables).collect()))
    # Neither a rerun nor older drops change the table.
    batch.cost_upsert(spark, tables, table)
    assert sorted(map(str, batch.cost_upsert(spark, f"{tmp_path}/early", table).collect())) == merged
    assert spark.read.parquet(table).count() == rows


def test_newest_day_comes_from_earnings_or_costs(spark):
    archive = spark.createDataFrame([(3,), (None,), (5,)], "sim_day int")
    schema = "file_name string, vehicle_id string, sim_day int, fuel_cost double, maintenance_cost double"
    costs = spark.createDataFrame([(f"costs_day_{d:04}_b000.json", v, d, 1.0, 0.0) for d, v in ((4, "v"), (6, "v"), (7, None))], schema)
    assert profitability.newest_day(archive, costs) == 6
    assert profitability.newest_day(archive, costs.limit(0)) == 5
    assert profitability.newest_day(archive.limit(0), costs.limit(0)) is None


def test_backfill_run_twice_leaves_one_copy(spark, sf_dir, tmp_path):
    location = str(tmp_path / "archive")
    first = batch.archive_backfill(spark, sf_dir, location)
    rows, feed = sorted(first.collect(), key=lambda r: r.ingest_id), spark.read.parquet(f"{sf_dir}/telemetry_feed.parquet")
    assert len({(r.broker_partition, r.broker_offset) for r in rows}) == len(rows) > 0
    lowest = {(r[0], r[1]): r[2] for r in feed.groupBy("broker_partition", "broker_offset").agg({"ingest_id": "min"}).collect()}
    assert all(lowest[r.broker_partition, r.broker_offset] == r.ingest_id for r in rows)
    assert sorted(batch.archive_backfill(spark, sf_dir, location).collect(), key=lambda r: r.ingest_id) == rows
