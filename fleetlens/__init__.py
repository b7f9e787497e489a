"""fleetlens: ride-hailing fleet telemetry and running-cost analytics on Apache Spark.

Every public operator is a function from DataFrames to DataFrames, so the same code runs
over a batch table or, where the semantics allow, a streaming DataFrame:

* ``fleetlens.sources``   read and decode the message logs, cost drops and stored tables;
                          write archives and reports.
* ``fleetlens.functions`` column expressions shared by the operators (typed JSON fields,
                          event time, day numbers, exact money, distances, formatting).
* ``fleetlens.operators`` utilization, profitability, cost curation, idle and silence
                          detection, data quality and the dashboard's serving queries.
* ``fleetlens.streaming`` Structured Streaming jobs: archive, live metrics, stateful alerts.
* ``fleetlens.plans``     ready-made jobs that read a folder of tables and run one query.
"""

__version__ = "0.1.0"
