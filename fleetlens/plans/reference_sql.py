"""DuckDB statements that state what several queries return, used to test the Spark jobs.

Each statement runs over views named after the tables (telemetry_archive, telemetry_feed,
cost_files, cost_messages). They are written independently of the Spark code: idle runs and
gaps use plain window functions over whole partitions, JSON is read with DuckDB's own
parser, and money is summed as DECIMAL.
"""

from __future__ import annotations

# Microseconds of an epoch-seconds double, rounded to the nearest microsecond.
_US = "CAST(round(timestamp * 1000000) AS BIGINT)"

# The telemetry feed decoded with strict JSON types (a typed field of the wrong JSON type is null).
DECODED_FEED_CTE = """
feed_obj AS (
  SELECT *, coalesce(json_valid(payload), false)
            AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT' AS is_object
  FROM telemetry_feed
),
decoded_feed AS (
  SELECT ingest_id, broker_partition, broker_offset, broker_ts, payload, is_object,
    CASE WHEN is_object AND json_type(payload, '$.trip_id') = 'VARCHAR' THEN json_extract_string(payload, '$.trip_id') END AS trip_id,
    CASE WHEN is_object AND json_type(payload, '$.driver_id') = 'VARCHAR' THEN json_extract_string(payload, '$.driver_id') END AS driver_id,
    CASE WHEN is_object AND json_type(payload, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(payload, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN is_object AND json_type(payload, '$.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN is_object AND json_type(payload, '$.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN is_object AND json_type(payload, '$.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.speed') AS DOUBLE) END AS speed,
    CASE WHEN is_object AND json_type(payload, '$.status') = 'VARCHAR' THEN json_extract_string(payload, '$.status') END AS status,
    CASE WHEN is_object AND json_type(payload, '$.fare') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.fare') AS DOUBLE) END AS fare,
    CASE WHEN is_object AND json_type(payload, '$.zone') = 'VARCHAR' THEN json_extract_string(payload, '$.zone') END AS zone,
    CASE WHEN is_object AND json_type(payload, '$.timestamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.timestamp') AS DOUBLE) END AS timestamp,
    CASE WHEN is_object AND json_type(payload, '$.service_flag') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.service_flag') AS BOOLEAN) END AS service_flag,
    CASE WHEN is_object AND json_type(payload, '$.sim_day') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.sim_day') AS INTEGER) END AS sim_day
  FROM feed_obj
),
decoded AS (
  SELECT *, CASE WHEN timestamp IS NOT NULL THEN make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) END AS event_time
  FROM decoded_feed
)"""

DECODE_TELEMETRY_SQL = f"""
WITH {DECODED_FEED_CTE}
SELECT ingest_id, broker_partition, broker_offset, broker_ts, trip_id, driver_id, vehicle_id, lat, lon,
       speed, status, fare, zone, timestamp, service_flag, sim_day, event_time
FROM decoded"""

TELEMETRY_REJECTS_SQL = f"""
WITH {DECODED_FEED_CTE}
SELECT ingest_id, broker_ts, payload,
       CASE WHEN NOT is_object THEN 'unparsable' ELSE 'missing_vehicle_id' END AS reason
FROM decoded WHERE NOT is_object OR vehicle_id IS NULL"""

_UTILIZATION_AGGS = """
  count(DISTINCT vehicle_id) AS active_vehicles,
  count(*) FILTER (WHERE status = 'idle') / count(*) AS idle_ratio,
  count(DISTINCT trip_id) FILTER (WHERE status = 'on_trip') AS trips_in_window,
  CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare"""

ZONE_UTILIZATION_SQL = f"""
WITH {DECODED_FEED_CTE}
SELECT zone, {_UTILIZATION_AGGS} FROM decoded GROUP BY zone"""

WINDOWED_UTILIZATION_SQL = f"""
WITH {DECODED_FEED_CTE},
w AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS ws FROM decoded WHERE event_time IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, zone, {_UTILIZATION_AGGS}
FROM w GROUP BY ws, zone"""

HIGH_IDLE_ZONES_SQL = f"""
WITH {DECODED_FEED_CTE},
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS ws FROM decoded WHERE event_time IS NOT NULL),
m AS (SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, zone, {_UTILIZATION_AGGS}
      FROM w GROUP BY ws, zone)
SELECT *, idle_ratio > 0.6 AS high_idle FROM m"""

SLIDING_UTILIZATION_SQL = f"""
WITH {DECODED_FEED_CTE},
w AS (SELECT d.*, time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS ws
      FROM decoded d, range(5) r(k) WHERE event_time IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, zone, {_UTILIZATION_AGGS}
FROM w GROUP BY ws, zone"""

FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT epoch_us(broker_ts) AS us FROM telemetry_feed),
p AS (SELECT lag(us) OVER (ORDER BY us) AS prev, us FROM t)
SELECT make_timestamp(prev) AS gap_start, make_timestamp(us) AS gap_end,
       (us - prev) / 1000000.0 AS gap_seconds, make_timestamp(prev + 30000000) AS alert_time
FROM p WHERE prev IS NOT NULL AND us - prev > 30000000"""

FEED_QUALITY_REPORT_SQL = f"""
WITH {DECODED_FEED_CTE},
r AS (SELECT *, ingest_id > min(ingest_id) OVER (PARTITION BY broker_partition, broker_offset) AS redelivered
      FROM decoded),
c AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE NOT is_object) AS unparsable,
  count(*) FILTER (WHERE is_object AND vehicle_id IS NULL) AS missing_vehicle_id,
  count(*) FILTER (WHERE is_object AND timestamp IS NULL) AS missing_timestamp,
  count(*) FILTER (WHERE is_object AND status IS NULL) AS missing_status,
  count(*) FILTER (WHERE is_object AND status NOT IN ('idle', 'enroute', 'on_trip')) AS unknown_status,
  count(*) FILTER (WHERE is_object AND zone IS NULL) AS missing_zone,
  count(*) FILTER (WHERE is_object AND zone NOT IN ('downtown', 'airport', 'suburbs_north', 'suburbs_south', 'university')) AS unknown_zone,
  count(*) FILTER (WHERE is_object AND sim_day IS NULL) AS missing_sim_day,
  count(*) FILTER (WHERE is_object AND sim_day <> floor((CAST(round(timestamp * 1000000) AS BIGINT) - 1772409600000000) / 86400000000.0)) AS sim_day_mismatch,
  count(*) FILTER (WHERE is_object AND redelivered) AS redelivered
  FROM r)
SELECT u."check", u.failing_rows, c.total_rows FROM c,
  (SELECT * FROM (UNPIVOT c ON unparsable, missing_vehicle_id, missing_timestamp, missing_status, unknown_status,
     missing_zone, unknown_zone, missing_sim_day, sim_day_mismatch, redelivered INTO NAME "check" VALUE failing_rows)) u"""

INGEST_VOLUME_SQL = f"""
WITH {DECODED_FEED_CTE}
SELECT make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 60000000) AS minute_start,
       count(*) AS messages,
       count(*) FILTER (WHERE NOT is_object OR vehicle_id IS NULL) AS rejected,
       count(DISTINCT (broker_partition, broker_offset)) AS distinct_messages
FROM decoded GROUP BY 1"""

VEHICLE_EARNINGS_SQL = """
SELECT sim_day, vehicle_id, CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare, count(*) AS num_events
FROM telemetry_archive WHERE sim_day IS NOT NULL GROUP BY sim_day, vehicle_id"""

FLEET_DAILY_KPIS_SQL = """
SELECT sim_day, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (WHERE status = 'idle') / count(*) AS idle_ratio,
       count(DISTINCT trip_id) FILTER (WHERE status = 'on_trip') AS trips,
       CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare
FROM telemetry_archive GROUP BY sim_day"""

ZONE_DAILY_EARNINGS_SQL = """
SELECT sim_day, zone, count(DISTINCT vehicle_id) AS active_vehicles,
       count(DISTINCT trip_id) FILTER (WHERE status = 'on_trip') AS trips,
       CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare, count(*) AS events
FROM telemetry_archive WHERE sim_day IS NOT NULL GROUP BY sim_day, zone"""

HOURLY_PROFILE_SQL = f"""
WITH r AS (SELECT *, {_US} AS us FROM telemetry_archive WHERE timestamp IS NOT NULL),
g AS (SELECT zone, CAST((us % 86400000000) // 3600000000 AS INTEGER) AS hour, count(*) AS events,
        count(*) FILTER (WHERE status = 'idle') / count(*) AS idle_ratio,
        CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare,
        count(DISTINCT trip_id) FILTER (WHERE status = 'on_trip') AS trips,
        count(DISTINCT us // 86400000000) AS days_observed
      FROM r GROUP BY 1, 2)
SELECT *, trips / days_observed AS trips_per_day FROM g"""

TRIP_ROLLUP_SQL = f"""
WITH r AS (SELECT *, {_US} AS us FROM telemetry_archive
           WHERE status = 'on_trip' AND trip_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT trip_id, min(vehicle_id) AS vehicle_id, count(DISTINCT vehicle_id) AS vehicles,
       make_timestamp(min(us)) AS first_event, make_timestamp(max(us)) AS last_event, count(*) AS events,
       CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare,
       (max(us) - min(us)) / 1000000.0 AS duration_s
FROM r GROUP BY trip_id"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT {_US} AS us, epoch_us(ingested_at) AS ing FROM telemetry_archive WHERE timestamp IS NOT NULL),
d AS (SELECT *, CAST(floor((us - 1772409600000000) / 86400000000.0) AS INTEGER) AS event_day FROM r)
SELECT event_day, count(*) AS rows,
       count(*) FILTER (WHERE ing - us > 60000000) AS late_1m,
       count(*) FILTER (WHERE ing - us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE ing >= (1772409600 + (event_day + 1) * 86400) * CAST(1000000 AS BIGINT)) AS after_day_end,
       max(ing - us) / 1000000.0 AS max_delay_s
FROM d GROUP BY event_day"""

DAY_INDEX_SQL = f"""
SELECT vehicle_id, timestamp, sim_day,
       CAST(floor(({_US} - 1772409600000000) / 86400000000.0) AS BIGINT) AS day_index,
       CAST(floor(({_US} - 1772409600000000) / 86400000000.0) AS BIGINT) = sim_day AS agrees
FROM telemetry_archive"""

LATE_FARE_DRIFT_SQL = """
WITH r AS (SELECT *, epoch_us(ingested_at) >= (1772409600 + (sim_day + 1) * 86400 + 3600) * CAST(1000000 AS BIGINT) AS late
           FROM telemetry_archive WHERE sim_day IS NOT NULL)
SELECT sim_day, vehicle_id, count(*) FILTER (WHERE late) AS late_rows,
       CAST(coalesce(sum(CAST(fare AS DECIMAL(24, 8))) FILTER (WHERE NOT late), 0) AS DOUBLE) AS fare_at_cutoff,
       CAST(coalesce(sum(CAST(fare AS DECIMAL(24, 8))), 0) AS DOUBLE) AS fare_final
FROM r GROUP BY sim_day, vehicle_id HAVING count(*) FILTER (WHERE late) > 0"""

ZONE_CONSISTENCY_CHECK_SQL = """
SELECT vehicle_id, count(DISTINCT zone) AS zone_count, list_sort(list(DISTINCT zone)) AS zones
FROM telemetry_archive WHERE zone IS NOT NULL GROUP BY vehicle_id HAVING count(DISTINCT zone) > 1"""

TELEMETRY_DEDUP_SQL = """
SELECT vehicle_id, trip_id, driver_id, lat, lon, speed, status, fare, zone, timestamp, sim_day,
       min(ingested_at) AS ingested_at
FROM telemetry_archive GROUP BY ALL"""

ARCHIVE_DAY_SCAN_SQL = "SELECT * FROM telemetry_archive WHERE sim_day = 5"

# Idle runs by a plain window over each vehicle's whole history.
_IDLE_ROWS = f"""
o AS (SELECT vehicle_id, status, {_US} AS us,
        sum(CASE WHEN status = 'idle' THEN 0 ELSE 1 END) OVER (
          PARTITION BY vehicle_id ORDER BY {_US}, ingested_at, status NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM telemetry_archive WHERE timestamp IS NOT NULL),
i AS (SELECT *, min(us) OVER (PARTITION BY vehicle_id, run) AS start FROM o WHERE status = 'idle')"""

IDLE_RUNS_SQL = f"""
WITH {_IDLE_ROWS}
SELECT vehicle_id, make_timestamp(min(us)) AS run_start, make_timestamp(max(us)) AS run_end,
       count(*) AS events, (max(us) - min(us)) / 1000000.0 AS duration_s
FROM i GROUP BY vehicle_id, run"""

IDLE_ALERTS_SQL = f"""
WITH {_IDLE_ROWS}
SELECT vehicle_id, make_timestamp(start) AS run_start, make_timestamp(min(us)) AS alert_time,
       ((min(us) - start + 50000) // 100000) / 10.0 AS idle_seconds
FROM i WHERE us - start > 600000000 GROUP BY vehicle_id, run, start"""

VEHICLE_DISTANCE_SQL = f"""
WITH r AS (SELECT vehicle_id, lat, lon, ingested_at, {_US} AS us FROM telemetry_archive
           WHERE timestamp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
d AS (SELECT *, CAST(floor((us - 1772409600000000) / 86400000000.0) AS INTEGER) AS event_day FROM r),
s AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM d
      WINDOW w AS (PARTITION BY vehicle_id, event_day ORDER BY us, ingested_at, lat, lon))
SELECT event_day, vehicle_id, count(*) AS points,
       coalesce(sum(2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
         + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))), 0) AS distance_km
FROM s GROUP BY event_day, vehicle_id"""

# Cost drops parsed element by element (DuckDB JSON), with the same strict typing.
COST_RECORDS_CTE = """
files AS (SELECT file_name, dropped_at, body,
                 coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS ok FROM cost_files),
elems AS (SELECT file_name, dropped_at, CAST(i AS INTEGER) AS record_no, json_extract(body, '$[' || i || ']') AS e
          FROM files, range(CAST(CASE WHEN ok THEN json_array_length(body) ELSE 0 END AS BIGINT)) r(i)),
cost_records AS (
  SELECT file_name, dropped_at,
    CASE WHEN regexp_matches(file_name, '^costs_day_[0-9]+') THEN TRY_CAST(regexp_extract(file_name, '^costs_day_([0-9]+)', 1) AS INTEGER) END AS file_day,
    record_no,
    CASE WHEN json_type(e, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(e, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN json_type(e, '$.fuel_cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.fuel_cost') AS DOUBLE) END AS fuel_cost,
    CASE WHEN json_type(e, '$.maintenance_cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.maintenance_cost') AS DOUBLE) END AS maintenance_cost,
    CASE WHEN json_type(e, '$.distance_covered') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.distance_covered') AS DOUBLE) END AS distance_covered,
    CASE WHEN json_type(e, '$.service_flag') = 'BOOLEAN' THEN CAST(json_extract(e, '$.service_flag') AS BOOLEAN) END AS service_flag,
    CASE WHEN json_type(e, '$.sim_day') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.sim_day') AS INTEGER) END AS sim_day
  FROM elems WHERE json_type(e) = 'OBJECT'
)"""

COST_FILE_SCAN_SQL = f"""
WITH {COST_RECORDS_CTE}
SELECT file_name, file_day, record_no, vehicle_id, fuel_cost, maintenance_cost, distance_covered, service_flag, sim_day
FROM cost_records"""

# Every cost record with the first rule it breaks.
_JUDGED_CTE = f"""
{COST_RECORDS_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY file_name, vehicle_id, fuel_cost, maintenance_cost,
        distance_covered, service_flag, sim_day ORDER BY record_no) AS copy_no FROM cost_records),
judged AS (SELECT *, CASE
        WHEN vehicle_id IS NULL OR NOT regexp_full_match(vehicle_id, 'veh_[0-9]{{8}}') THEN 'bad_vehicle_id'
        WHEN fuel_cost IS NULL OR fuel_cost < 0 THEN 'bad_fuel'
        WHEN maintenance_cost < 0 THEN 'bad_maintenance'
        WHEN distance_covered IS NULL OR distance_covered < 0 THEN 'bad_distance'
        WHEN sim_day IS NULL OR sim_day IS DISTINCT FROM file_day THEN 'day_mismatch'
        WHEN copy_no > 1 THEN 'duplicate' END AS reason FROM n)"""

COST_VALIDATION_SQL = f"WITH {_JUDGED_CTE} SELECT file_name, record_no, reason IS NULL AS valid, reason FROM judged"

DECODE_COSTS_SQL = """
WITH m AS (SELECT *, coalesce(json_valid(payload), false)
                  AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT' AS ok FROM cost_messages)
SELECT ingest_id, broker_ts,
    CASE WHEN json_type(payload, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(payload, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN json_type(payload, '$.fuel_cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.fuel_cost') AS DOUBLE) END AS fuel_cost,
    CASE WHEN json_type(payload, '$.maintenance_cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.maintenance_cost') AS DOUBLE) END AS maintenance_cost,
    CASE WHEN json_type(payload, '$.distance_covered') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.distance_covered') AS DOUBLE) END AS distance_covered,
    CASE WHEN json_type(payload, '$.service_flag') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.service_flag') AS BOOLEAN) END AS service_flag,
    CASE WHEN json_type(payload, '$.sim_day') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.sim_day') AS INTEGER) END AS sim_day
FROM m WHERE ok"""

# The all-days profitability report: earnings and first-drop costs fully outer-joined per day.
_PROFIT_CTE = f"""
{COST_RECORDS_CTE},
earn AS (SELECT sim_day, vehicle_id, sum(CAST(fare AS DECIMAL(24, 8))) AS fare
         FROM telemetry_archive WHERE sim_day IS NOT NULL GROUP BY ALL),
costs AS (SELECT vehicle_id, sim_day, CAST(fuel_cost AS DECIMAL(24, 8)) AS fuel, CAST(maintenance_cost AS DECIMAL(24, 8)) AS maint
          FROM cost_records
          WHERE regexp_full_match(file_name, 'costs_day_[0-9]+_b[0-9]+\\.json')
            AND regexp_extract(file_name, '^costs_day_([0-9]+)', 1) = printf('%04d', CAST(regexp_extract(file_name, '^costs_day_([0-9]+)', 1) AS INTEGER))
            AND sim_day = CAST(regexp_extract(file_name, '^costs_day_([0-9]+)', 1) AS INTEGER)
            AND vehicle_id IS NOT NULL),
j AS (SELECT coalesce(e.vehicle_id, c.vehicle_id) AS vehicle_id, coalesce(e.sim_day, c.sim_day) AS sim_day,
             coalesce(e.fare, 0) AS fare, coalesce(c.fuel, 0) AS fuel, coalesce(c.maint, 0) AS maint
      FROM earn e FULL OUTER JOIN costs c ON e.sim_day = c.sim_day AND e.vehicle_id = c.vehicle_id),
report AS (SELECT vehicle_id, CAST(fare AS DOUBLE) AS total_fare, CAST(fuel AS DOUBLE) AS fuel_cost,
             CAST(maint AS DOUBLE) AS maintenance_cost, CAST(fuel + maint AS DOUBLE) AS total_cost,
             CAST(fare - fuel - maint AS DOUBLE) AS net_profit, fare - fuel - maint < 0 AS unprofitable, sim_day
           FROM j)"""

PROFITABILITY_ALL_DAYS_SQL = f"WITH {_PROFIT_CTE} SELECT * FROM report"
DAILY_PROFITABILITY_SQL = f"WITH {_PROFIT_CTE} SELECT * FROM report WHERE sim_day = 3"
UNPROFITABLE_VEHICLES_SQL = f"WITH {_PROFIT_CTE} SELECT * FROM report WHERE unprofitable"
RECONCILIATION_SUMMARY_SQL = f"""WITH {_PROFIT_CTE}
SELECT sim_day, count(*) AS vehicles, count(*) FILTER (WHERE unprofitable) AS unprofitable FROM report GROUP BY sim_day"""
LATEST_REPORT_SQL = f"WITH {_PROFIT_CTE} SELECT * FROM report WHERE sim_day = (SELECT max(sim_day) FROM report)"

# The merged cost table (newest valid record of each vehicle and day) and the reports built from it.
_MERGED_CTE = f"""
{_JUDGED_CTE},
merged AS (SELECT vehicle_id, sim_day, fuel_cost, coalesce(maintenance_cost, 0) AS maintenance_cost,
                  distance_covered, service_flag, file_name AS source_file, record_no
           FROM judged WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY vehicle_id, sim_day
                                      ORDER BY dropped_at DESC, file_name DESC, record_no DESC) = 1),
earn AS (SELECT sim_day, vehicle_id, sum(CAST(fare AS DECIMAL(24, 8))) AS fare
         FROM telemetry_archive WHERE sim_day IS NOT NULL GROUP BY ALL),
amounts AS (SELECT coalesce(e.vehicle_id, c.vehicle_id) AS vehicle_id, coalesce(e.sim_day, c.sim_day) AS sim_day,
                   coalesce(e.fare, 0) AS fare, coalesce(CAST(c.fuel_cost AS DECIMAL(24, 8)), 0) AS fuel,
                   coalesce(CAST(c.maintenance_cost AS DECIMAL(24, 8)), 0) AS maint
            FROM earn e FULL OUTER JOIN merged c ON e.sim_day = c.sim_day AND e.vehicle_id = c.vehicle_id)"""

COST_UPSERT_SQL = f"WITH {_MERGED_CTE} SELECT * EXCLUDE (record_no) FROM merged"

PROFITABILITY_CORRECTED_SQL = f"""WITH {_MERGED_CTE}
SELECT vehicle_id, CAST(fare AS DOUBLE) AS total_fare, CAST(fuel AS DOUBLE) AS fuel_cost, CAST(maint AS DOUBLE) AS maintenance_cost,
       CAST(fuel + maint AS DOUBLE) AS total_cost, CAST(fare - fuel - maint AS DOUBLE) AS net_profit,
       fare - fuel - maint < 0 AS unprofitable, sim_day FROM amounts"""

_EVENT_FIELDS = "trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, zone, timestamp, sim_day"

FLEET_LEDGER_SQL = f"""WITH {DECODED_FEED_CTE}, {_MERGED_CTE},
events AS (SELECT {_EVENT_FIELDS} FROM telemetry_archive WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
           UNION SELECT {_EVENT_FIELDS} FROM decoded WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL),
e AS (SELECT CAST(floor((timestamp - 1772409600) / 86400) AS INTEGER) AS event_day, lower(trim(vehicle_id, ' ')) AS vehicle_id,
             count(*) AS events, coalesce(sum(CAST(fare AS DECIMAL(24, 8))), 0) AS fare FROM events GROUP BY 1, 2),
b AS (SELECT coalesce(e.event_day, m.sim_day) AS event_day, coalesce(e.vehicle_id, m.vehicle_id) AS vehicle_id,
             coalesce(events, 0) AS events, coalesce(fare, 0) AS fare,
             coalesce(CAST(fuel_cost AS DECIMAL(24, 8)), 0) AS fuel, coalesce(CAST(maintenance_cost AS DECIMAL(24, 8)), 0) AS maint,
             CASE WHEN m.vehicle_id IS NULL THEN 'costs' WHEN e.vehicle_id IS NULL THEN 'telemetry' END AS missing
      FROM e FULL OUTER JOIN merged m ON e.event_day = m.sim_day AND e.vehicle_id = m.vehicle_id)
SELECT event_day, vehicle_id, events, CAST(fare AS DOUBLE) AS total_fare, CAST(fuel AS DOUBLE) AS fuel_cost,
       CAST(maint AS DOUBLE) AS maintenance_cost, CAST(fuel + maint AS DOUBLE) AS total_cost,
       CAST(fare - fuel - maint AS DOUBLE) AS net_profit, fare - fuel - maint < 0 AS unprofitable, missing FROM b"""

SCHEMA_DRIFT_SQL = f"""WITH {DECODED_FEED_CTE}, {COST_RECORDS_CTE},
r AS (SELECT 'telemetry' AS source, broker_ts AS arrived, CAST(payload AS JSON) AS e FROM feed_obj WHERE is_object
      UNION ALL SELECT 'cost_message', broker_ts, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END FROM cost_messages
      UNION ALL SELECT 'cost_file', dropped_at, e FROM elems),
o AS (SELECT * FROM r WHERE json_type(e) = 'OBJECT'),
t AS (SELECT 'telemetry' AS source, unnest(['trip_id', 'driver_id', 'vehicle_id', 'status', 'zone']) AS field, 'string' AS kind
      UNION ALL SELECT 'telemetry', unnest(['lat', 'lon', 'speed', 'fare', 'timestamp', 'sim_day']), 'number'
      UNION ALL SELECT 'telemetry', 'service_flag', 'boolean'
      UNION ALL SELECT unnest(['cost_message', 'cost_file']), 'vehicle_id', 'string'
      UNION ALL SELECT unnest(['cost_message', 'cost_file']), 'service_flag', 'boolean'
      UNION ALL SELECT s, unnest(['fuel_cost', 'maintenance_cost', 'distance_covered', 'sim_day']), 'number'
                FROM unnest(['cost_message', 'cost_file']) x(s)),
k AS (SELECT source, arrived, e, unnest(json_keys(e)) AS field FROM o),
f AS (SELECT source, arrived, field, CASE json_type(e, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS found FROM k),
d AS (SELECT f.*, kind IS NOT NULL AS agreed FROM f LEFT JOIN t USING (source, field) WHERE kind IS NULL OR found NOT IN (kind, 'null')
      UNION ALL SELECT o.source, arrived, field, 'missing', true FROM o JOIN t USING (source)
      WHERE NOT list_contains(json_keys(e), field) AND NOT (source = 'telemetry' AND field = 'service_flag'))
SELECT source, CAST(floor((epoch_us(arrived) / 1000000 - 1772409600) / 86400) AS INTEGER) AS day, field, found, agreed,
       count(*) AS records, min(arrived) AS first_seen FROM d GROUP BY ALL"""

LIVE_FLEET_MAP_SQL = f"""WITH {DECODED_FEED_CTE},
v AS (SELECT * REPLACE (lower(trim(vehicle_id, ' ')) AS vehicle_id) FROM decoded
      WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, ingest_id) = 1),
p AS (SELECT * FROM v WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
      QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, ingest_id) = 1)
SELECT s.vehicle_id, s.event_time AS last_seen, s.status, s.zone, s.driver_id, s.trip_id, p.event_time AS position_time,
       p.lat, p.lon, ((SELECT epoch_us(max(broker_ts)) FROM telemetry_feed) - epoch_us(s.event_time)) / 1000000 AS silent_s
FROM s LEFT JOIN p ON s.vehicle_id = p.vehicle_id"""

PROFIT_TREND_SQL = f"""WITH {_MERGED_CTE},
d AS (SELECT lower(trim(vehicle_id, ' ')) AS vehicle_id, sim_day, CAST(sum(fare - fuel - maint) AS DOUBLE) AS y
      FROM amounts WHERE sim_day BETWEEN 0 AND 11 GROUP BY ALL),
t AS (SELECT vehicle_id, count(*) AS days, avg(y) AS mean_profit, CASE WHEN count(*) > 1 THEN regr_slope(y, sim_day) END AS daily_change,
             CASE WHEN count(*) > 1 THEN regr_intercept(y, sim_day) + 12 * regr_slope(y, sim_day) END AS forecast_profit
      FROM d GROUP BY vehicle_id)
SELECT *, coalesce(mean_profit >= 0 AND forecast_profit < 0, false) AS becoming_unprofitable FROM t"""

COST_REVISION_LOG_SQL = f"""WITH {_MERGED_CTE},
r AS (SELECT * REPLACE (coalesce(maintenance_cost, 0) AS maintenance_cost) FROM cost_records
      WHERE vehicle_id IS NOT NULL AND file_day IS NOT NULL),
c AS (SELECT *, lag(file_name) OVER w AS old_file, lag(fuel_cost) OVER w AS old_fuel_cost,
             lag(maintenance_cost) OVER w AS old_maintenance_cost, lag(distance_covered) OVER w AS old_distance_covered,
             lag(service_flag) OVER w AS old_service_flag, lag(sim_day) OVER w AS old_sim_day
      FROM r WINDOW w AS (PARTITION BY vehicle_id, file_day ORDER BY dropped_at, file_name, record_no))
SELECT c.file_name, c.record_no, c.vehicle_id, c.file_day, old_file, old_fuel_cost, c.fuel_cost AS new_fuel_cost,
       old_maintenance_cost, c.maintenance_cost AS new_maintenance_cost, old_distance_covered,
       c.distance_covered AS new_distance_covered, old_service_flag, c.service_flag AS new_service_flag,
       old_sim_day, c.sim_day AS new_sim_day, m.source_file AS winner_file,
       coalesce(m.source_file = c.file_name AND m.record_no = c.record_no, false) AS won
FROM c LEFT JOIN merged m ON m.vehicle_id = c.vehicle_id AND m.sim_day = c.file_day
WHERE old_file IS NOT NULL AND regexp_matches(c.file_name, '_r[0-9]+\\.json$')
  AND (old_fuel_cost IS DISTINCT FROM c.fuel_cost OR old_maintenance_cost IS DISTINCT FROM c.maintenance_cost
    OR old_distance_covered IS DISTINCT FROM c.distance_covered OR old_service_flag IS DISTINCT FROM c.service_flag
    OR old_sim_day IS DISTINCT FROM c.sim_day)"""

# Intervals between a vehicle's events, cut at midnight; longer ones than an hour are silence.
VEHICLE_UTILIZATION_SHARE_SQL = f"""
WITH r AS (SELECT vehicle_id, status, {_US} AS us, lead({_US}) OVER (
             PARTITION BY vehicle_id ORDER BY {_US}, ingested_at, status NULLS FIRST) AS nxt
           FROM telemetry_archive WHERE timestamp IS NOT NULL),
p AS (SELECT vehicle_id, status, CAST(d AS INTEGER) AS event_day,
             least(nxt, 1772409600000000 + (d + 1) * 86400000000) - greatest(us, 1772409600000000 + d * 86400000000) AS part
      FROM r, range(-2, 40) g(d) WHERE nxt - us <= 3600000000)
SELECT event_day, vehicle_id, sum(part) / 1000000.0 AS reporting_s,
       coalesce(sum(part) FILTER (WHERE status = 'idle'), 0) / sum(part) AS idle_share,
       coalesce(sum(part) FILTER (WHERE status = 'enroute'), 0) / sum(part) AS enroute_share,
       coalesce(sum(part) FILTER (WHERE status = 'on_trip'), 0) / sum(part) AS on_trip_share
FROM p WHERE part > 0 GROUP BY event_day, vehicle_id"""

DRIVER_SHIFT_SUMMARY_SQL = f"""
WITH e AS ({TELEMETRY_DEDUP_SQL}),
r AS (SELECT driver_id, fare, {_US} AS us, CAST(floor(({_US} - 1772409600000000) / 86400000000.0) AS INTEGER) AS event_day
      FROM e WHERE driver_id IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT *, lead(us) OVER (PARTITION BY event_day, driver_id ORDER BY us) - us AS step FROM r)
SELECT event_day, driver_id, make_timestamp(min(us)) AS first_event, make_timestamp(max(us)) AS last_event,
       coalesce(sum(step) FILTER (WHERE step <= 3600000000), 0) / 3600000000.0 AS active_hours,
       CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS total_fare
FROM s GROUP BY event_day, driver_id"""

_KM = """2 * 6371.0 * asin(sqrt(pow(sin(radians({1}.lat - {0}.lat) / 2), 2)
         + cos(radians({0}.lat)) * cos(radians({1}.lat)) * pow(sin(radians({1}.lon - {0}.lon) / 2), 2)))"""

# Every trip against the state of every other vehicle at its pickup.
PICKUP_SUPPLY_SQL = f"""
WITH e AS ({TELEMETRY_DEDUP_SQL}),
r AS (SELECT lower(trim(vehicle_id, ' ')) AS vehicle_id, trip_id, status, zone, lat, lon, ingested_at, {_US} AS us FROM e
      WHERE timestamp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
o AS (SELECT *, lead(us) OVER (PARTITION BY vehicle_id ORDER BY us, ingested_at, status NULLS FIRST, zone NULLS FIRST, lat, lon) AS nxt
      FROM r),
p AS (SELECT * FROM r WHERE status = 'on_trip' AND trip_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY us, ingested_at, status, zone NULLS FIRST, lat, lon) = 1),
n AS (SELECT p.trip_id, {_KM.format("p", "o")} AS km FROM p JOIN o
      ON o.vehicle_id <> p.vehicle_id AND o.status = 'idle' AND o.us <= p.us AND (o.nxt IS NULL OR o.nxt > p.us) AND p.us - o.us <= 600000000)
SELECT p.trip_id, p.vehicle_id, p.zone, make_timestamp(p.us) AS pickup_time, count(n.km) AS idle_vehicles, min(n.km) AS nearest_km
FROM p LEFT JOIN n ON n.trip_id = p.trip_id AND n.km <= 2 GROUP BY ALL"""

TRIP_FARE_ANOMALIES_SQL = f"""
WITH e AS ({TELEMETRY_DEDUP_SQL}),
r AS (SELECT *, {_US} AS us FROM e WHERE status = 'on_trip' AND trip_id IS NOT NULL AND timestamp IS NOT NULL),
q AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM r
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
      WINDOW w AS (PARTITION BY trip_id ORDER BY us, ingested_at, lat, lon)),
k AS (SELECT trip_id, sum(2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
         + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) AS km FROM q GROUP BY trip_id),
t AS (SELECT trip_id, CAST(sum(CAST(fare AS DECIMAL(24, 8))) AS DOUBLE) AS fare, (max(us) - min(us)) / 60000000.0 AS minutes,
             first(zone ORDER BY us, ingested_at) FILTER (WHERE zone IS NOT NULL) AS zone,
             CAST((min(us) // 3600000000) % 24 AS INTEGER) AS hour FROM r GROUP BY trip_id),
f AS (SELECT trip_id, zone, hour, fare / nullif(minutes, 0) AS fare_per_minute, fare / nullif(km, 0) AS fare_per_km
      FROM t LEFT JOIN k USING (trip_id)),
l AS (SELECT *, CASE WHEN fare_per_minute > 0 THEN ln(fare_per_minute) END AS lm, CASE WHEN fare_per_km > 0 THEN ln(fare_per_km) END AS lk FROM f),
b AS (SELECT *, quantile_cont(lm, 0.25) OVER g AS m1, quantile_cont(lm, 0.75) OVER g AS m3,
             quantile_cont(lk, 0.25) OVER g AS k1, quantile_cont(lk, 0.75) OVER g AS k3
      FROM l WINDOW g AS (PARTITION BY zone, hour)),
a AS (SELECT trip_id, zone, hour, fare_per_minute, fare_per_km,
        CASE WHEN fare_per_minute <= 0 OR lm < m1 - 3 * (m3 - m1) THEN 'low' WHEN lm > m3 + 3 * (m3 - m1) THEN 'high' END AS minute_flag,
        CASE WHEN fare_per_km <= 0 OR lk < k1 - 3 * (k3 - k1) THEN 'low' WHEN lk > k3 + 3 * (k3 - k1) THEN 'high' END AS km_flag FROM b)
SELECT * FROM a WHERE minute_flag IS NOT NULL OR km_flag IS NOT NULL"""



def reference_sql() -> dict[str, str]:
    """Query name to DuckDB statement, for the queries whose result SQL can state exactly."""
    return {
        "decode_telemetry": DECODE_TELEMETRY_SQL,
        "telemetry_rejects": TELEMETRY_REJECTS_SQL,
        "zone_utilization": ZONE_UTILIZATION_SQL,
        "windowed_utilization": WINDOWED_UTILIZATION_SQL,
        "high_idle_zones": HIGH_IDLE_ZONES_SQL,
        "sliding_utilization": SLIDING_UTILIZATION_SQL,
        "feed_gaps": FEED_GAPS_SQL,
        "feed_quality_report": FEED_QUALITY_REPORT_SQL,
        "ingest_volume": INGEST_VOLUME_SQL,
        "vehicle_earnings": VEHICLE_EARNINGS_SQL,
        "fleet_daily_kpis": FLEET_DAILY_KPIS_SQL,
        "zone_daily_earnings": ZONE_DAILY_EARNINGS_SQL,
        "hourly_profile": HOURLY_PROFILE_SQL,
        "trip_rollup": TRIP_ROLLUP_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "day_index": DAY_INDEX_SQL,
        "late_fare_drift": LATE_FARE_DRIFT_SQL,
        "zone_consistency_check": ZONE_CONSISTENCY_CHECK_SQL,
        "telemetry_dedup": TELEMETRY_DEDUP_SQL,
        "archive_day_scan": ARCHIVE_DAY_SCAN_SQL,
        "idle_runs": IDLE_RUNS_SQL,
        "idle_alerts": IDLE_ALERTS_SQL,
        "vehicle_distance": VEHICLE_DISTANCE_SQL,
        "cost_file_scan": COST_FILE_SCAN_SQL,
        "cost_validation": COST_VALIDATION_SQL,
        "decode_costs": DECODE_COSTS_SQL,
        "profitability_all_days": PROFITABILITY_ALL_DAYS_SQL,
        "daily_profitability": DAILY_PROFITABILITY_SQL,
        "unprofitable_vehicles": UNPROFITABLE_VEHICLES_SQL,
        "reconciliation_summary": RECONCILIATION_SUMMARY_SQL,
        "latest_report": LATEST_REPORT_SQL,
        "cost_upsert": COST_UPSERT_SQL,
        "profitability_corrected": PROFITABILITY_CORRECTED_SQL,
        "fleet_ledger": FLEET_LEDGER_SQL,
        "schema_drift": SCHEMA_DRIFT_SQL,
        "live_fleet_map": LIVE_FLEET_MAP_SQL,
        "profit_trend": PROFIT_TREND_SQL,
        "cost_revision_log": COST_REVISION_LOG_SQL,
        "vehicle_utilization_share": VEHICLE_UTILIZATION_SHARE_SQL,
        "driver_shift_summary": DRIVER_SHIFT_SUMMARY_SQL,
        "pickup_supply": PICKUP_SUPPLY_SQL,
        "trip_fare_anomalies": TRIP_FARE_ANOMALIES_SQL,
    }
