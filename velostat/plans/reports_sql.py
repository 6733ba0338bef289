"""Reference SQL (DuckDB dialect) for the report, log and feedback jobs, used to test them."""

TZ = "America/Mexico_City"

CAPTURE_RATE_SQL = f"""
SELECT CAST(timezone('{TZ}', snapshot_time) AS DATE) AS local_date,
       count(DISTINCT date_trunc('minute', snapshot_time)) AS polls_captured,
       1440 AS polls_expected,
       count(DISTINCT date_trunc('minute', snapshot_time)) / 1440.0 AS capture_rate
FROM snapshots GROUP BY 1
"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('{TZ}', snapshot_time) AS DATE) AS local_date FROM snapshots),
keys AS (
  SELECT local_date, snapshot_time, station_code, count(DISTINCT ingest_seq) AS seqs FROM t GROUP BY ALL
)
SELECT local_date,
  count(*) AS row_count,
  (SELECT count(*) FROM keys k WHERE k.local_date = t.local_date) AS key_count,
  count(*) - count(DISTINCT ingest_seq) AS repeated_rows,
  (SELECT count(*) FROM keys k WHERE k.local_date = t.local_date AND k.seqs > 1) AS resent_keys,
  count(*) FILTER (WHERE bikes_available IS NULL) AS null_bikes,
  count(*) FILTER (WHERE capacity = 0) AS zero_capacity,
  count(*) FILTER (WHERE bikes_available < 0 OR (capacity IS NOT NULL AND bikes_available > capacity)) AS impossible_bikes,
  count(*) FILTER (WHERE station_code = '') AS empty_codes
FROM t GROUP BY local_date
"""

SNAPSHOTS_IN_DAYS_SQL = f"""
SELECT ingest_seq, snapshot_time, station_id, station_code, name, capacity, latitude, longitude,
       bikes_available, bikes_disabled, docks_available, docks_disabled, is_installed, is_renting, is_returning,
       last_reported, CAST(timezone('{TZ}', snapshot_time) AS DATE) AS local_date
FROM snapshots
WHERE CAST(timezone('{TZ}', snapshot_time) AS DATE) BETWEEN DATE '2025-02-08' AND DATE '2025-03-09'
"""

COMPACT_SNAPSHOT_DAYS_SQL = f"""
SELECT snapshot_time, station_id, station_code, name, capacity, latitude, longitude,
       bikes_available, bikes_disabled, docks_available, docks_disabled, is_installed, is_renting, is_returning,
       last_reported, CAST(timezone('{TZ}', snapshot_time) AS DATE) AS local_date
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
"""

# Gaps and islands over each station's reduced readings with a known is_renting.
STATION_SERVICE_OUTAGES_SQL = """
WITH reduced AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
), known AS (
  SELECT station_code, snapshot_time, is_renting,
         lag(is_renting) OVER w AS prev_r, lead(snapshot_time) OVER w AS next_t
  FROM reduced WHERE is_renting IS NOT NULL
  WINDOW w AS (PARTITION BY station_code ORDER BY snapshot_time)
), runs AS (
  SELECT *, sum(CASE WHEN is_renting = 0 AND (prev_r IS NULL OR prev_r <> 0) THEN 1 ELSE 0 END)
            OVER (PARTITION BY station_code ORDER BY snapshot_time) AS run_no
  FROM known
)
SELECT station_code, min(snapshot_time) AS outage_start, max(snapshot_time) AS last_down,
       arg_max(next_t, snapshot_time) AS outage_end, count(*) AS readings
FROM runs WHERE is_renting = 0 GROUP BY station_code, run_no
"""

_LOG = """
log AS (
  SELECT started_at AS "timestamp", method, path, status_code,
         (epoch_us(ended_at) - epoch_us(started_at)) / 1000.0 AS response_time_ms,
         client_ip, user_agent,
         CASE
           WHEN list_contains(segs, 'stations') THEN CASE WHEN len(segs) >= 2 THEN segs[list_position(segs, 'stations') + 1] END
           WHEN list_contains(segs, 'history') THEN CASE WHEN len(segs) >= 2 THEN segs[list_position(segs, 'history') + 1] END
           WHEN list_contains(segs, 'predict') THEN CASE WHEN len(segs) >= 2 THEN segs[list_position(segs, 'predict') + 1] END
         END AS station_code,
         CAST(NULL AS VARCHAR) AS error_detail,
         CAST(timezone('America/Mexico_City', started_at) AS DATE) AS local_date,
         CASE
           WHEN regexp_full_match(path, '/api/v1/history/[^/]+/(today|yesterday|average)')
             THEN '/api/v1/history/{code}/' || regexp_extract(path, '/(today|yesterday|average)$', 1)
           WHEN regexp_full_match(path, '/api/v1/predict/[^/]+') THEN '/api/v1/predict/{code}'
           WHEN path IN ('/api/v1/health', '/api/v1/feedback') THEN path
           ELSE 'other'
         END AS route
  FROM (SELECT *, string_split(trim(path, '/'), '/') AS segs FROM request_events)
  WHERE path NOT IN ('/', '/docs', '/openapi.json', '/redoc', '/favicon.ico')
)"""

ENRICH_REQUEST_LOG_SQL = "WITH " + _LOG + """
SELECT "timestamp", method, path, status_code, response_time_ms, client_ip, user_agent, station_code, error_detail FROM log
"""

STORE_REQUEST_LOG_SQL = "WITH " + _LOG + """
SELECT "timestamp", method, path, status_code, response_time_ms, client_ip, user_agent, station_code, error_detail, local_date FROM log
"""

REQUEST_LATENCY_DAILY_SQL = "WITH " + _LOG + """
SELECT local_date, count(*) AS n,
       quantile_cont(response_time_ms, 0.5) AS p50_ms,
       quantile_cont(response_time_ms, 0.95) AS p95_ms,
       quantile_cont(response_time_ms, 0.99) AS p99_ms
FROM log GROUP BY local_date
"""

ENDPOINT_DAILY_STATS_SQL = "WITH " + _LOG + """
SELECT local_date, method, route, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status_code = 404) AS not_found,
       avg(response_time_ms) AS avg_ms
FROM log GROUP BY ALL
"""

TOP_REQUESTED_STATIONS_SQL = "WITH " + _LOG + """
, counts AS (SELECT local_date, station_code, count(*) AS requests FROM log WHERE station_code IS NOT NULL GROUP BY ALL)
SELECT local_date, CAST(place AS INTEGER) AS place, station_code, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY requests DESC, station_code COLLATE "C" ASC) AS place FROM counts
) WHERE place <= 10
"""

TOP_CLIENTS_DAILY_SQL = "WITH " + _LOG + """
, totals AS (SELECT local_date, count(*) AS total FROM log GROUP BY ALL)
, counts AS (SELECT local_date, client_ip, count(*) AS requests FROM log WHERE client_ip IS NOT NULL GROUP BY ALL)
SELECT c.local_date, CAST(place AS INTEGER) AS place, client_ip, requests, requests / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY requests DESC, client_ip COLLATE "C" ASC) AS place FROM counts
) c JOIN totals t USING (local_date) WHERE place <= 5
"""

VALIDATE_FEEDBACK_SQL = """
SELECT received_at, client_ip, thumb, text,
       coalesce(length(text) <= 250, true) AS accepted,
       CASE WHEN length(text) > 250 THEN 'text_too_long' END AS reject_reason
FROM feedback_events
"""

CALENDAR_FEATURES_SQL = """
WITH t AS (SELECT request_id, timezone('America/Mexico_City', received_at) AS lt FROM forecast_requests),
h AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT request_id,
  sin(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24) AS time_sin,
  cos(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24) AS time_cos,
  sin(2 * pi() * (isodow(lt) - 1) / 7) AS day_sin,
  cos(2 * pi() * (isodow(lt) - 1) / 7) AS day_cos,
  CASE WHEN isodow(lt) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
  CASE WHEN CAST(lt AS DATE) IN (SELECT holiday_date FROM h) THEN 1.0 ELSE 0.0 END AS is_holiday,
  CASE WHEN hour(lt) >= 5 OR (hour(lt) = 0 AND minute(lt) <= 30) THEN 1.0 ELSE 0.0 END AS is_operating
FROM t
"""


# Current documents at the default as_of 2025-03-11T00:00:00Z: the usable document with the
# greatest (fetched_at, doc_id) at or before it, for each feed.
_CURRENT = """
usable_info AS (
  SELECT * FROM info_docs
  WHERE fetched_at <= TIMESTAMPTZ '{as_of}' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.data.stations')) = 'ARRAY'
), usable_status AS (
  SELECT * FROM status_docs
  WHERE fetched_at <= TIMESTAMPTZ '{as_of}' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.data.stations')) = 'ARRAY'
), cur_info AS (SELECT * FROM usable_info ORDER BY fetched_at DESC, doc_id DESC LIMIT 1),
cur_status AS (SELECT * FROM usable_status ORDER BY fetched_at DESC, doc_id DESC LIMIT 1),
info_e AS (
  SELECT CAST(e.key AS INTEGER) AS pos, e.value AS e, json_extract_string(e.value, '$.station_id') AS station_id
  FROM cur_info d, json_each(json_extract(d.body, '$.data.stations')) AS e
), status_e AS (
  SELECT CAST(e.key AS INTEGER) AS pos, e.value AS e, json_extract_string(e.value, '$.station_id') AS station_id
  FROM cur_status d, json_each(json_extract(d.body, '$.data.stations')) AS e
), info_rows AS (
  SELECT station_id, pos,
    json_extract_string(e, '$.short_name') AS station_code,
    json_extract(e, '$.short_name') IS NULL AS code_absent,
    json_extract(e, '$.name') IS NULL AS name_absent,
    CASE WHEN json_extract(e, '$.name') IS NULL THEN '' ELSE json_extract_string(e, '$.name') END AS name,
    TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude,
    {capacity}
  FROM info_e WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY pos DESC) = 1
), status_rows AS (
  SELECT station_id, {status}
  FROM status_e WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY pos DESC) = 1
)"""


def _current(as_of: str = "2025-03-11 00:00:00+00") -> str:
    from velostat.sources.feeds_sql import _count, _status_fields

    return _CURRENT.format(as_of=as_of, capacity=_count("capacity", "capacity"), status=_status_fields())


CURRENT_FEED_STATE_SQL = "WITH " + _current() + """
SELECT coalesce(i.station_id, s.station_id) AS station_id, i.station_code, i.name, i.capacity,
       s.bikes_available, s.docks_available,
       i.station_id IS NOT NULL AS in_information, s.station_id IS NOT NULL AS in_status,
       coalesce((SELECT json_array_length(json_extract(body, '$.data.stations')) > 0 FROM cur_status), false) AS feed_available
FROM info_rows i FULL JOIN status_rows s ON i.station_id = s.station_id
"""

LIST_STATIONS_SQL = "WITH " + _current() + """
SELECT i.station_id, CASE WHEN i.code_absent THEN '' ELSE i.station_code END AS station_code,
       CASE WHEN NOT i.name_absent THEN i.name END AS name, i.latitude, i.longitude,
       i.capacity,
       CASE WHEN s.station_id IS NULL THEN 0 ELSE s.bikes_available END AS bikes_available,
       CASE WHEN s.station_id IS NULL THEN 0 ELSE s.docks_available END AS docks_available
FROM info_rows i LEFT JOIN status_rows s ON i.station_id = s.station_id
"""

ACTIVE_STATIONS_SQL = "WITH listed AS (" + LIST_STATIONS_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT station_id, station_code, name, capacity, bikes_available, docks_available FROM listed
WHERE station_code IS NOT NULL AND station_code <> '' AND bikes_available >= 0
"""

_RESOLVED = """, idx AS (
  SELECT station_code AS code, arg_max(station_id, pos) AS station_id FROM info_rows
  WHERE station_code IS NOT NULL AND station_code <> '' GROUP BY station_code
), asked AS (SELECT DISTINCT station_code AS requested_code FROM forecast_requests),
resolved AS (
  SELECT a.requested_code, coalesce(c1.code, c2.code, c3.code) AS code,
         coalesce(c1.station_id, c2.station_id, c3.station_id) AS station_id
  FROM asked a
  LEFT JOIN idx c1 ON c1.code = a.requested_code
  LEFT JOIN idx c2 ON length(a.requested_code) < 3 AND c2.code = lpad(a.requested_code, 3, '0')
  LEFT JOIN idx c3 ON c3.code = CASE WHEN ltrim(a.requested_code, '0') = '' THEN '0' ELSE ltrim(a.requested_code, '0') END
)"""

RESOLVE_STATION_CODES_SQL = "WITH " + _current() + _RESOLVED + """
SELECT requested_code, station_id, code AS station_code FROM resolved
"""

STATION_STATE_SQL = "WITH " + _current() + _RESOLVED + """
, joined AS (
  SELECT r.requested_code, i.station_id IS NOT NULL AND s.station_id IS NOT NULL AS found, i.*, s.*
  FROM resolved r LEFT JOIN info_rows i ON i.station_id = r.station_id LEFT JOIN status_rows s ON s.station_id = r.station_id
)
SELECT requested_code, found,
  CASE WHEN found THEN station_id END AS station_id, CASE WHEN found THEN station_code END AS station_code,
  CASE WHEN found THEN name END AS name, CASE WHEN found THEN latitude END AS latitude,
  CASE WHEN found THEN longitude END AS longitude, CASE WHEN found THEN capacity END AS capacity,
  CASE WHEN found THEN bikes_available END AS bikes_available, CASE WHEN found THEN docks_available END AS docks_available,
  CASE WHEN found THEN is_installed END AS is_installed, CASE WHEN found THEN is_renting END AS is_renting,
  CASE WHEN found THEN is_returning END AS is_returning, CASE WHEN found THEN last_reported END AS last_reported
FROM joined
"""


STATION_INFO_CHANGES_SQL = """
WITH info AS (
  SELECT doc_id, fetched_at, body FROM info_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data.stations')) = 'ARRAY'
), seq AS (SELECT doc_id, fetched_at, row_number() OVER (ORDER BY fetched_at, doc_id) AS s FROM info),
entries AS (
  SELECT d.doc_id, CAST(e.key AS INTEGER) AS pos, e.value AS e, json_extract_string(e.value, '$.station_id') AS station_id
  FROM info d, json_each(json_extract(d.body, '$.data.stations')) AS e
), last_entries AS (
  SELECT doc_id, station_id,
    json_extract_string(e, '$.short_name') AS station_code,
    CASE WHEN json_extract(e, '$.name') IS NULL THEN '' ELSE json_extract_string(e, '$.name') END AS name,
    CASE WHEN json_extract(e, '$.capacity') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(e, '$.capacity') AS BIGINT) END AS capacity,
    TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude
  FROM entries WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id, station_id ORDER BY pos DESC) = 1
), marked AS (
  SELECT l.*, q.s, q.fetched_at,
         struct_pack(c := station_code, n := name, k := capacity, a := latitude, o := longitude) AS v,
         lag(q.s) OVER w AS prev_s,
         lag(struct_pack(c := station_code, n := name, k := capacity, a := latitude, o := longitude)) OVER w AS prev_v
  FROM last_entries l JOIN seq q USING (doc_id)
  WINDOW w AS (PARTITION BY station_id ORDER BY q.s)
), runs AS (
  SELECT *, sum(CASE WHEN prev_s IS NULL OR prev_s <> s - 1 OR prev_v IS DISTINCT FROM v THEN 1 ELSE 0 END)
            OVER (PARTITION BY station_id ORDER BY s) AS run
  FROM marked
), spans AS (
  SELECT station_id, run, min(fetched_at) AS valid_from, max(s) AS last_s,
         any_value(station_code) AS station_code, any_value(name) AS name, any_value(capacity) AS capacity,
         any_value(latitude) AS latitude, any_value(longitude) AS longitude
  FROM runs GROUP BY station_id, run
)
SELECT p.station_id, p.valid_from, q.fetched_at AS valid_to, p.station_code, p.name, p.capacity, p.latitude, p.longitude
FROM spans p LEFT JOIN seq q ON q.s = p.last_s + 1
"""
