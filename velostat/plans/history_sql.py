"""Reference SQL (DuckDB dialect) for the history jobs, used to test them.

Each statement reads the input tables as views under their own names and
states the result directly: window functions and a brute-force gap
expansion instead of the Spark plans' aggregates.  Times are returned as
UTC instants, local dates as dates.
"""

TZ = "America/Mexico_City"

# One row per (snapshot_time, station_code): the highest ingest_seq wins.
_REDUCED = """
reduced AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
)"""

_SERIES_FROM = """
rows AS (
  SELECT station_id, station_code, snapshot_time, ingest_seq,
         CAST(timezone('{tz}', snapshot_time) AS DATE) AS local_date,
         epoch_us(snapshot_time) // 600000000 * 600000000 AS bucket,
         coalesce(capacity, 0) AS capacity,
         coalesce(bikes_available, 0) AS bikes_available, coalesce(bikes_disabled, 0) AS bikes_disabled,
         coalesce(docks_available, 0) AS docks_available, coalesce(docks_disabled, 0) AS docks_disabled
  FROM {source}
), last_in_bucket AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY station_id, local_date, bucket ORDER BY snapshot_time DESC, ingest_seq DESC) = 1
), day_code AS (
  SELECT station_id, local_date, arg_max(station_code, bucket) AS station_code FROM last_in_bucket GROUP BY ALL
), with_next AS (
  SELECT *, lead(bucket) OVER (PARTITION BY station_id, local_date ORDER BY bucket) AS next_bucket FROM last_in_bucket
), series AS (
  SELECT station_id, local_date, bucket, capacity, bikes_available, bikes_disabled, docks_available, docks_disabled,
         false AS is_gap
  FROM with_next
  UNION ALL
  SELECT station_id, local_date, g.gap, capacity, 0, 0, 0, 0, true
  FROM with_next,
       LATERAL (SELECT unnest(generate_series(bucket + 600000000, next_bucket - 600000000, 600000000)) AS gap) g
  WHERE next_bucket - bucket > 600000000
), series_out AS (
  SELECT s.station_id, d.station_code, s.local_date, make_timestamp(s.bucket) AS snapshot_time,
         s.capacity, s.bikes_available, s.bikes_disabled, s.docks_available, s.docks_disabled, s.is_gap
  FROM series s JOIN day_code d USING (station_id, local_date)
)
"""
_SERIES_OUT = " SELECT * FROM series_out"

DAILY_SERIES_ALL_DAYS_SQL = "WITH " + _REDUCED + "," + _SERIES_FROM.format(tz=TZ, source="reduced") + _SERIES_OUT

# Defaults: as_of 2025-03-11T00:00:00Z is 2025-03-10 18:00 local.
HISTORY_TODAY_SQL = (
    "WITH " + _REDUCED + ", today AS (SELECT * FROM reduced WHERE CAST(timezone('" + TZ + "', snapshot_time) AS DATE) = DATE '2025-03-10'"
    " AND snapshot_time <= TIMESTAMPTZ '2025-03-11 00:00:00+00'),"
    + _SERIES_FROM.format(tz=TZ, source="today") + _SERIES_OUT
)

LATEST_AVAILABLE_DAY_SQL = f"""
SELECT DATE '2025-03-10' AS as_of_date,
       (SELECT max(CAST(timezone('{TZ}', snapshot_time) AS DATE)) FROM snapshots
        WHERE CAST(timezone('{TZ}', snapshot_time) AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-09') AS latest_day
"""

HISTORY_YESTERDAY_SQL = (
    "WITH " + _REDUCED + ", chosen AS (SELECT max(CAST(timezone('" + TZ + "', snapshot_time) AS DATE)) AS d FROM snapshots"
    " WHERE CAST(timezone('" + TZ + "', snapshot_time) AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-09'),"
    " yday AS (SELECT * FROM reduced WHERE CAST(timezone('" + TZ + "', snapshot_time) AS DATE) = (SELECT d FROM chosen)),"
    + _SERIES_FROM.format(tz=TZ, source="yday") + _SERIES_OUT
)

# Profile over local days 2025-02-08 .. 2025-03-09 (30 days before 2025-03-10).
HISTORY_AVERAGE_SQL = "WITH " + _REDUCED + f""",
win AS (
  SELECT *, timezone('{TZ}', snapshot_time) AS lt FROM reduced
  WHERE CAST(timezone('{TZ}', snapshot_time) AS DATE) BETWEEN DATE '2025-02-08' AND DATE '2025-03-09'
), tagged AS (
  SELECT station_id, station_code, snapshot_time, ingest_seq, CAST(bikes_available AS DOUBLE) AS b,
         printf('%02d:%02d:00', hour(lt), minute(lt) // 10 * 10) AS time_of_day,
         isodow(lt) >= 6 AS weekend
  FROM win
), codes AS (
  SELECT station_id, arg_max(station_code, struct_pack(t := snapshot_time, s := ingest_seq)) AS station_code FROM tagged GROUP BY ALL
)
SELECT t.station_id, c.station_code, t.time_of_day,
  round_even(avg(b) FILTER (WHERE NOT weekend) * 10, 0) / 10 AS avg_bikes_weekday,
  round_even(stddev_samp(b) FILTER (WHERE NOT weekend) * 10, 0) / 10 AS std_bikes_weekday,
  min(b) FILTER (WHERE NOT weekend) AS min_bikes_weekday,
  max(b) FILTER (WHERE NOT weekend) AS max_bikes_weekday,
  CASE WHEN count(*) FILTER (WHERE NOT weekend) > 0 THEN count(b) FILTER (WHERE NOT weekend) END AS sample_count_weekday,
  round_even(avg(b) FILTER (WHERE weekend) * 10, 0) / 10 AS avg_bikes_weekend,
  round_even(stddev_samp(b) FILTER (WHERE weekend) * 10, 0) / 10 AS std_bikes_weekend,
  min(b) FILTER (WHERE weekend) AS min_bikes_weekend,
  max(b) FILTER (WHERE weekend) AS max_bikes_weekend,
  CASE WHEN count(*) FILTER (WHERE weekend) > 0 THEN count(b) FILTER (WHERE weekend) END AS sample_count_weekend
FROM tagged t JOIN codes c USING (station_id)
GROUP BY t.station_id, c.station_code, t.time_of_day
"""

STATION_AVAILABILITY_ANOMALIES_SQL = "WITH " + _REDUCED + f""",
obs AS (
  SELECT station_id, station_code, snapshot_time, ingest_seq, bikes_available AS b, CAST(lt AS DATE) AS d,
         epoch_us(snapshot_time) // 600000000 AS bucket, hour(lt) * 6 + minute(lt) // 10 AS slot, isodow(lt) >= 6 AS weekend
  FROM (SELECT *, timezone('{TZ}', snapshot_time) AS lt FROM reduced)
), latest AS (
  SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY station_id, d, bucket ORDER BY snapshot_time DESC, ingest_seq DESC) = 1
), compared AS (
  SELECT l.station_id, l.d, l.bucket, any_value(l.b) AS b, avg(o.b) AS mean, stddev_samp(o.b) AS sd
  FROM latest l LEFT JOIN obs o
    ON o.station_id = l.station_id AND o.slot = l.slot AND o.weekend = l.weekend AND o.d BETWEEN l.d - 30 AND l.d - 1
  GROUP BY l.station_id, l.d, l.bucket
), deviations AS (
  SELECT station_id, d, CASE WHEN sd > 0 THEN abs(b - mean) / sd END AS deviation FROM compared
), codes AS (
  SELECT station_id, d, arg_max(station_code, struct_pack(t := snapshot_time, s := ingest_seq)) AS station_code FROM obs GROUP BY ALL
)
SELECT station_id, station_code, d AS local_date, count(deviation) AS buckets_compared,
       count(*) FILTER (WHERE deviation > 3 + 1e-9) AS buckets_beyond, max(deviation) AS max_deviation,
       count(*) FILTER (WHERE deviation > 3 + 1e-9) >= 6 AS is_anomaly
FROM deviations JOIN codes USING (station_id, d) GROUP BY station_id, station_code, d
"""

STATION_EMPTY_FULL_BUCKETS_SQL = (
    "WITH " + _REDUCED + "," + _SERIES_FROM.format(tz=TZ, source="reduced")
    + """
SELECT station_id, arg_max(station_code, snapshot_time) AS station_code, local_date,
       count(*) AS observed,
       count(*) FILTER (WHERE bikes_available = 0) AS empty_buckets,
       count(*) FILTER (WHERE docks_available = 0 AND capacity > 0) AS full_buckets
FROM series_out WHERE NOT is_gap GROUP BY station_id, local_date
"""
)
