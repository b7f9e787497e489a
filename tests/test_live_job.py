"""Both outputs of the live job agree, end together and go on from their own checkpoints. Messages are made up."""

import os

import pytest

from fleetlens.plans import streams
from fleetlens.schemas import FEED_SCHEMA
from fleetlens.streaming import live, runner

PARTS = [['{"vehicle_id":"v","zone":"a","fare":1.25}', '{"zone":"a","fare":0.5}'],
         ['{"vehicle_id":"w","zone":"a","fare":2}', "broken", '{"vehicle_id":"w","zone":"b"}'],
         ['{"vehicle_id":"w","fare":0.1}', '{"vehicle_id":"w","fare":0.2}', '{"fare":3}']]
EXPECTED = {("a", 3.75, 3.25, 2), ("b", 0.0, 0.0, 1), (None, 3.3, 0.3, 2)}


@pytest.fixture()
def root(spark, tmp_path):
    for i, part in enumerate(PARTS):
        rows = [(10 * i + j, 0, 10 * i + j, None, payload) for j, payload in enumerate(part)]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/telemetry_feed.parquet")
    return str(tmp_path)


def test_metrics_and_archive_agree(spark, root):
    assert {tuple(r) for r in streams.live_fleet_job(spark, root).collect()} == EXPECTED


def test_stopping_one_output_ends_the_job_and_both_resume(spark, root):
    base = os.path.join(root, "job")
    start = lambda **how: live.start_live_job(
        runner.read_message_log(spark, f"{root}/telemetry_feed.parquet", max_files_per_trigger=1), base, **how)
    outputs = start()
    runner.stop_after_batches(outputs[0], 1, timeout_s=60)
    live.run_together(outputs)
    assert not any(q.isActive for q in outputs)
    live.run_together(start(available_now=True), bounded=True)
    assert {tuple(r) for r in live.zone_agreement(spark, base).collect()} == EXPECTED


def test_an_error_in_one_output_ends_the_other(spark, root):
    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    messages = runner.read_message_log(spark, f"{root}/telemetry_feed.parquet")
    going = messages.writeStream.format("noop").start()
    failing = messages.writeStream.foreachBatch(fail).start()
    with pytest.raises(Exception, match="made-up failure"):
        live.run_together([going, failing])
    assert not going.isActive
