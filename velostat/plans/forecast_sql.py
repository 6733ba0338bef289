"""Reference SQL (DuckDB dialect) for the forecast lag jobs, used to test them.

It resolves each request's code against the information document current at
``received_at`` with a correlated lookup, and finds lags with a brute-force
range join (every snapshot of the station within five minutes), so it shares
no technique with the binned Spark plan.
"""

_LAGS = """
info AS (
  SELECT doc_id, fetched_at, body FROM info_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data.stations')) = 'ARRAY'
), entries AS (
  SELECT d.doc_id, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.station_id') AS station_id,
         json_extract_string(e.value, '$.short_name') AS code
  FROM info d, json_each(json_extract(d.body, '$.data.stations')) AS e
), last_entries AS (
  SELECT * FROM entries WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id, station_id ORDER BY pos DESC) = 1
), codes AS (
  SELECT doc_id, code, arg_max(station_id, pos) AS station_id FROM last_entries
  WHERE code IS NOT NULL AND code <> '' GROUP BY doc_id, code
), req AS (
  SELECT r.request_id, r.received_at, r.station_code AS requested,
         (SELECT d.doc_id FROM info d WHERE d.fetched_at <= r.received_at ORDER BY d.fetched_at DESC, d.doc_id DESC LIMIT 1) AS doc_id
  FROM forecast_requests r
), resolved AS (
  SELECT r.request_id, r.received_at, coalesce(c1.code, c2.code, c3.code) AS station_code
  FROM req r
  LEFT JOIN codes c1 ON c1.doc_id = r.doc_id AND c1.code = r.requested
  LEFT JOIN codes c2 ON c2.doc_id = r.doc_id AND length(r.requested) < 3 AND c2.code = lpad(r.requested, 3, '0')
  LEFT JOIN codes c3 ON c3.doc_id = r.doc_id
       AND c3.code = CASE WHEN ltrim(r.requested, '0') = '' THEN '0' ELSE ltrim(r.requested, '0') END
), reduced AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
), targets AS (
  SELECT r.request_id, r.station_code, o.off AS offset_minutes, epoch_us(r.received_at) - CAST(o.off AS BIGINT) * 60000000 AS target
  FROM resolved r, (VALUES (0), (10), (20), (60), (120), (1380), (1440)) o(off)
  WHERE r.station_code IS NOT NULL
), cands AS (
  SELECT t.request_id, t.offset_minutes, s.snapshot_time, s.bikes_available, s.capacity,
         row_number() OVER (PARTITION BY t.request_id, t.offset_minutes
                            ORDER BY abs(epoch_us(s.snapshot_time) - t.target), s.snapshot_time) AS rn
  FROM targets t JOIN reduced s
    ON s.station_code = t.station_code AND abs(epoch_us(s.snapshot_time) - t.target) <= 300000000
), lags AS (
  SELECT t.request_id, CAST(t.offset_minutes AS INTEGER) AS offset_minutes, c.snapshot_time IS NOT NULL AS matched,
         c.snapshot_time, c.bikes_available, c.capacity,
         CASE WHEN c.capacity <> 0 THEN c.bikes_available / c.capacity END AS ocu
  FROM targets t LEFT JOIN (SELECT * FROM cands WHERE rn = 1) c USING (request_id, offset_minutes)
)"""

NEAREST_LAG_JOIN_SQL = "WITH " + _LAGS + " SELECT * FROM lags"

_OFFSETS = [0, 10, 20, 60, 120, 1380, 1440]
_NAMES = ["ocu", "ocu_lag_1", "ocu_lag_2", "ocu_lag_6", "ocu_lag_12", "ocu_lag_138", "ocu_lag_144"]


def _pivot() -> str:
    cols = []
    for o in _OFFSETS:
        cols.append(f"bool_or(matched) FILTER (WHERE offset_minutes = {o}) AS m{o}")
        cols.append(f"max(ocu) FILTER (WHERE offset_minutes = {o}) AS o{o}")
    cols.append("max(capacity) FILTER (WHERE offset_minutes = 0) AS c0")
    return ", ".join(cols)


def _filled() -> str:
    out, prev = [], None
    for o, name in zip(_OFFSETS, _NAMES):
        expr = f"o{o}" if prev is None else f"CASE WHEN m{o} THEN o{o} ELSE f_{prev} END"
        out.append(f"{expr} AS f_{name}")
        prev = name
    return ", ".join(out)


OCCUPANCY_LAG_FEATURES_SQL = "WITH " + _LAGS + f""",
wide AS (SELECT request_id, {_pivot()} FROM lags GROUP BY request_id),
filled AS (SELECT *, (m0 AND c0 IS NOT NULL) AS ok, {_filled()} FROM wide)
SELECT request_id, CASE WHEN ok THEN 'OK' ELSE 'INSUFFICIENT_DATA' END AS status,
  """ + ", ".join(f"CASE WHEN ok THEN f_{n} END AS {n}" for n in _NAMES) + ", " + ", ".join(
    f"CASE WHEN ok THEN f_ocu - f_ocu_lag_{k} END AS ocu_trend_{k}" for k in (1, 2, 6, 12)
) + """,
  CASE WHEN ok THEN CASE WHEN c0 = 0 THEN 20 ELSE c0 END END AS capacity
FROM filled
"""


_WEATHER = ["temperature_2m", "rain", "surface_pressure", "cloud_cover", "wind_speed_10m", "relative_humidity_2m"]


def _strict(f: str) -> str:
    j, s = f"json_extract(b, '$.{f}')", f"json_extract_string(b, '$.{f}')"
    return (
        f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) "
        f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"THEN CAST(trim({s}) AS DOUBLE) END"
    )


_VALIDATED = """
parsed AS (
  SELECT request_id, received_at, station_code,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS obj,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS b
  FROM forecast_requests
), fields AS (
  SELECT request_id, received_at, station_code, obj, """ + ", ".join(f"{_strict(f)} AS w_{f}" for f in _WEATHER) + """,
    CASE WHEN json_extract(b, '$.model') IS NULL THEN 'm1'
         WHEN json_type(json_extract(b, '$.model')) = 'VARCHAR' AND json_extract_string(b, '$.model') IN ('m1', 'm2')
         THEN json_extract_string(b, '$.model') END AS w_model
  FROM parsed
), validated AS (
  SELECT request_id, received_at, station_code, reason IS NULL AS ok, reason,
    """ + ", ".join(f"CASE WHEN reason IS NULL THEN w_{f} END AS {f}" for f in _WEATHER) + """,
    CASE WHEN reason IS NULL THEN w_model END AS model
  FROM (SELECT *, CASE WHEN NOT obj THEN 'bad_json' """ + " ".join(
    f"WHEN w_{f} IS NULL THEN 'missing_or_invalid_{f}'" for f in _WEATHER
) + """ WHEN w_model IS NULL THEN 'invalid_model' END AS reason FROM fields)
)"""

VALIDATE_FORECAST_REQUESTS_SQL = "WITH " + _VALIDATED + """
SELECT request_id, received_at, station_code, """ + ", ".join(_WEATHER) + """, model, reason AS reject_reason FROM validated
"""

_POI = ["commerce", "finance", "culture", "education", "sport_recreation", "hotels", "food", "health", "drink"]
_STATIC = [f"{k}_pois_300m" for k in _POI] + [
    "transit_nearest_station_m", "transit_stations_300m", "ids_population_300m", "ids_300m", "utm_x", "utm_y"
]
_STATIC_DEFAULT = {**{f"{k}_pois_300m": 0.0 for k in _POI}, "transit_nearest_station_m": 500.0, "transit_stations_300m": 1.0,
                   "ids_population_300m": 10000.0, "ids_300m": 0.5, "utm_x": 485000.0, "utm_y": 2150000.0}
_TRENDS = [f"ocu_trend_{k}" for k in (1, 2, 6, 12)]

_LAG_ROWS = "WITH " + _LAGS + f""",
wide AS (SELECT request_id, {_pivot()} FROM lags GROUP BY request_id),
filled AS (SELECT *, (m0 AND c0 IS NOT NULL) AS ok, {_filled()} FROM wide),
olf AS (
  SELECT request_id, CASE WHEN ok THEN 'OK' ELSE 'INSUFFICIENT_DATA' END AS status,
    """ + ", ".join(f"CASE WHEN ok THEN f_{n} END AS {n}" for n in _NAMES) + ", " + ", ".join(
    f"CASE WHEN ok THEN f_ocu - f_ocu_lag_{k} END AS ocu_trend_{k}" for k in (1, 2, 6, 12)
) + """,
    CASE WHEN ok THEN CASE WHEN c0 = 0 THEN 20 ELSE c0 END END AS capacity
  FROM filled
), ok_rows AS (
  SELECT o.*, r.station_code AS code, r.received_at, timezone('America/Mexico_City', r.received_at) AS lt
  FROM olf o JOIN resolved r USING (request_id) WHERE o.status = 'OK'
), sf AS (SELECT *, true AS hit FROM station_features),
act AS (SELECT station_code, weekday, hour, any_value(station_netflow_rate) AS net, any_value(station_turnover_rate) AS turn
        FROM station_activity GROUP BY ALL),
featured AS (
  SELECT k.*, coalesce(sf.hit, false) AS matched, coalesce(sf.capacity, CAST(k.capacity AS DOUBLE)) AS capacity_feature,
    """ + ", ".join(f"coalesce(sf.{c}, {_STATIC_DEFAULT[c]}) AS {c}" for c in _STATIC) + """,
    CASE WHEN a.station_code IS NULL THEN 0.0 ELSE a.net END AS station_netflow_rate,
    CASE WHEN a.station_code IS NULL THEN 0.0 ELSE a.turn END AS station_turnover_rate,
    sin(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24) AS time_sin, cos(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24) AS time_cos,
    sin(2 * pi() * (isodow(lt) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(lt) - 1) / 7) AS day_cos,
    CASE WHEN isodow(lt) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
    CASE WHEN CAST(lt AS DATE) IN (SELECT holiday_date FROM holidays) THEN 1.0 ELSE 0.0 END AS is_holiday,
    CASE WHEN hour(lt) >= 5 OR (hour(lt) = 0 AND minute(lt) <= 30) THEN 1.0 ELSE 0.0 END AS is_operating
  FROM ok_rows k
  LEFT JOIN sf ON sf.station_code = k.code
  LEFT JOIN act a ON a.station_code = k.code AND a.weekday = isodow(k.lt) - 1 AND a.hour = hour(k.lt)
)"""

ATTACH_STATION_FEATURES_SQL = _LAG_ROWS + """
SELECT request_id, matched, capacity_feature, """ + ", ".join(_STATIC) + """ FROM featured
"""

ATTACH_STATION_ACTIVITY_SQL = _LAG_ROWS + """
SELECT request_id, station_netflow_rate, station_turnover_rate FROM featured
"""

_VECTOR = "[" + ", ".join(
    [*_NAMES, *_TRENDS, "time_sin", "time_cos", "day_sin", "day_cos", "is_weekend", "is_holiday", "capacity_feature",
     "is_operating", *_STATIC, "station_netflow_rate", "station_turnover_rate"]
    + [f"v.{w}" for w in _WEATHER]
) + "]"

_ASSEMBLED = _LAG_ROWS + ", " + _VALIDATED + f""",
vectors AS (
  SELECT f.request_id, CAST({_VECTOR} AS DOUBLE[]) AS features
  FROM featured f JOIN validated v USING (request_id) WHERE v.ok
), assembled AS (
  SELECT request_id, CASE WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'INVALID_FEATURES' ELSE 'SUCCESS' END AS status,
         features
  FROM vectors
)"""

ASSEMBLE_FEATURES_SQL = _ASSEMBLED + " SELECT * FROM assembled"

_STATUS = _ASSEMBLED + """,
days AS (SELECT DISTINCT station_code, CAST(timezone('America/Mexico_City', snapshot_time) AS DATE) AS d FROM snapshots),
base AS (
  SELECT r.request_id, r.station_code, CAST(timezone('America/Mexico_City', r.received_at) AS DATE) AS d, r.received_at
  FROM resolved r JOIN validated v USING (request_id) WHERE v.ok AND r.station_code IS NOT NULL
), statuses AS (
  SELECT b.request_id, b.received_at, b.station_code,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM days x WHERE x.d IN (b.d, b.d - 1)) THEN 'INSUFFICIENT_DATA'
      WHEN NOT EXISTS (SELECT 1 FROM days x WHERE x.d IN (b.d, b.d - 1) AND x.station_code = b.station_code) THEN 'STATION_NOT_FOUND'
      WHEN coalesce(o.status, 'INSUFFICIENT_DATA') = 'INSUFFICIENT_DATA' THEN 'INSUFFICIENT_DATA'
      WHEN a.status = 'INVALID_FEATURES' THEN 'INVALID_FEATURES'
      ELSE 'SUCCESS'
    END AS status,
    o.ocu, o.capacity, o.ocu_trend_1, o.ocu_trend_6
  FROM base b LEFT JOIN olf o USING (request_id) LEFT JOIN assembled a USING (request_id)
)"""

FORECAST_STATUS_SQL = _STATUS + """
SELECT request_id, CAST(CASE status WHEN 'SUCCESS' THEN 0 WHEN 'STATION_NOT_FOUND' THEN 1 WHEN 'INSUFFICIENT_DATA' THEN 2
                                    WHEN 'INVALID_FEATURES' THEN 4 END AS INTEGER) AS status_code, status
FROM statuses
"""


FORECAST_REQUEST_LATENCY_BY_STATUS_SQL = _STATUS + """,
calls AS (
  SELECT coalesce(s.status, 'NO_FORECAST') AS status, (epoch_us(c.ended_at) - epoch_us(c.started_at)) / 1000.0 AS ms
  FROM forecast_calls c LEFT JOIN statuses s ON s.request_id = c.request_id
)
SELECT status, count(*) AS n, avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms,
       quantile_cont(ms, 0.99) AS p99_ms
FROM calls GROUP BY status
"""


def _bikes(occ: str) -> str:
    x = f"round_even(({occ}) * capacity, 0)"
    return f"CASE WHEN ({occ}) IS NULL THEN NULL ELSE CAST(least(greatest({x}, 0), capacity) AS BIGINT) END"


POSTPROCESS_FORECAST_SQL = _STATUS + """,
h AS (
  SELECT s.*, CAST(hz.h AS INTEGER) AS horizon_minutes,
         make_timestamptz(epoch_us(s.received_at) + CAST(hz.h AS BIGINT) * 60000000) AS forecast_time,
         CASE hz.h WHEN 20 THEN ocu_trend_1 WHEN 40 THEN -ocu_trend_6 END AS delta, hz.h <> 60 AS has_model
  FROM statuses s, (VALUES (20), (40), (60)) hz(h) WHERE s.status = 'SUCCESS'
), o AS (
  SELECT *, hour(timezone('America/Mexico_City', forecast_time)) >= 5
            OR (hour(timezone('America/Mexico_City', forecast_time)) = 0 AND minute(timezone('America/Mexico_City', forecast_time)) <= 30) AS open
  FROM h
), occ AS (
  SELECT *, CASE WHEN NOT open THEN 0.0
                 WHEN has_model THEN CASE WHEN ocu + delta IS NULL THEN NULL ELSE least(greatest(ocu + delta, 0.0), 1.0) END
                 ELSE ocu END AS occupancy_predicted
  FROM o
)
SELECT request_id, horizon_minutes, forecast_time, occupancy_predicted,
       CASE WHEN NOT open THEN 0 ELSE """ + _bikes("occupancy_predicted") + """ END AS bikes_predicted,
       """ + _bikes("ocu") + """ AS current_bikes
FROM occ
"""

NO_CHANGE_BASELINE_MAE_SQL = _STATUS + """,
h AS (
  SELECT s.request_id, s.station_code, CAST(hz.h AS INTEGER) AS horizon_minutes,
         epoch_us(s.received_at) + CAST(hz.h AS BIGINT) * 60000000 AS target, """ + _bikes("ocu") + """ AS forecast
  FROM statuses s, (VALUES (20), (40), (60)) hz(h) WHERE s.status = 'SUCCESS'
), near AS (
  SELECT h.*, r.bikes_available,
         row_number() OVER (PARTITION BY h.request_id, h.horizon_minutes
                            ORDER BY abs(epoch_us(r.snapshot_time) - h.target), r.snapshot_time) AS rn
  FROM h JOIN reduced r ON r.station_code = h.station_code AND abs(epoch_us(r.snapshot_time) - h.target) <= 300000000
), used AS (SELECT * FROM near WHERE rn = 1 AND bikes_available IS NOT NULL)
SELECT CAST(hz.h AS INTEGER) AS horizon_minutes, count(u.request_id) AS n, avg(abs(u.forecast - u.bikes_available)) AS mae
FROM (VALUES (20), (40), (60)) hz(h) LEFT JOIN used u ON u.horizon_minutes = hz.h
GROUP BY hz.h
"""
