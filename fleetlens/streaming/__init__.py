"""Structured Streaming jobs: archive, live metrics, running totals and stateful alerts.

Every job takes a streaming DataFrame (a message log read with ``readStream``), and sinks
are exactly-once: file sinks commit through their metadata log, and ``foreachBatch``
sinks overwrite a folder named by the batch id, so a batch replayed after a failure
replaces its own output instead of adding to it.
"""
