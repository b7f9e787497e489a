"""The no-data watchdog: fires after the timeout, repeats while silent, re-arms on data and lives through restarts."""

import os
import time

from fleetlens.schemas import FEED_SCHEMA
from fleetlens.streaming import no_data, runner


def test_fires_repeats_and_rearms():
    state, alerts = (None, None), []
    for now, arrived in [(0, False), (9, False), (11, False), (14, False), (16, False), (17, True), (27, False), (27.5, False)]:
        *state, silence = no_data.observe(*state, int(now * 1000), arrived, timeout_ms=10_000, repeat_ms=5_000)
        alerts.append(silence)
    assert alerts == [None, None, 11_000, None, 16_000, None, None, 10_500]


def test_a_silence_goes_on_through_a_restart(spark, tmp_path):
    """The made-up message arrives before the restart; the time the stream is down counts as silence."""
    feed, table = os.path.join(tmp_path, "feed"), os.path.join(tmp_path, "alerts")
    spark.createDataFrame([(1, 0, 1, None, "{}")], FEED_SCHEMA).coalesce(1).write.parquet(feed)

    def start(timeout_s):
        return no_data.start_no_data(spark, runner.read_message_log(spark, feed), table, str(tmp_path), timeout_s, repeat_s=600)

    first = start(600)
    runner.stop_after_batches(first, 2, timeout_s=60)
    time.sleep(6)
    second, begun = start(6), time.time()
    found = []
    while not found and time.time() < begun + 60:
        time.sleep(0.5)
        found = spark.read.schema(no_data.ALERTS_SCHEMA).parquet(table).collect()
    second.stop()
    assert [(r.rule, r.vehicle_id) for r in found] == [("no_data", "system")]
    silence = float(found[0].detail.removeprefix('{"elapsed_seconds":').removesuffix("}"))
    assert silence > 6
    assert found[0].created_at.timestamp() - silence < begun - 6  # counted from the message, not from the restart
