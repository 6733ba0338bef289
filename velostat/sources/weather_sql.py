"""Reference SQL (DuckDB dialect) for the weather parsers and the weather attached to requests."""

_VARS = ["temperature_2m", "apparent_temperature", "rain", "surface_pressure", "cloud_cover", "wind_speed_10m", "relative_humidity_2m"]
_FAILED = {"temperature_2m": 20.0, "apparent_temperature": 20.0, "rain": 0.0, "surface_pressure": 1013.0,
           "cloud_cover": 50.0, "wind_speed_10m": 5.0, "relative_humidity_2m": 50.0}
_ABSENT = {**_FAILED, "cloud_cover": 0.0, "wind_speed_10m": 0.0}


def _current_value(v: str) -> str:
    j = f"json_extract(body, '$.current.{v}')"
    return (
        f"CASE WHEN NOT ok THEN {_FAILED[v]} WHEN {j} IS NULL THEN {_ABSENT[v]} "
        f"ELSE TRY_CAST(json_extract_string(body, '$.current.{v}') AS DOUBLE) END AS {v}"
    )


PARSE_CURRENT_WEATHER_SQL = "SELECT doc_id, fetched_at, ok AS fetch_ok, " + ", ".join(_current_value(v) for v in _VARS) + """
FROM (
  SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.current')) = 'OBJECT', false) AS ok
  FROM weather_docs WHERE kind = 'current'
)"""


def _hourly_value(v: str) -> str:
    j = f"json_extract(body, '$.hourly.{v}[' || (position - 1) || ']')"
    return f"CASE WHEN {j} IS NULL THEN {_FAILED[v]} ELSE TRY_CAST(json_extract_string(body, '$.hourly.{v}[' || (position - 1) || ']') AS DOUBLE) END AS {v}"


PARSE_HOURLY_FORECAST_SQL = """
WITH ok AS (
  SELECT doc_id, body, json_array_length(json_extract(body, '$.hourly.time')) AS n FROM weather_docs
  WHERE kind = 'hourly' AND http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.hourly.time')) = 'ARRAY'
), rows AS (
  SELECT doc_id, body, CAST(p.position AS INTEGER) AS position FROM ok, range(1, 3) p(position) WHERE p.position <= n
)
SELECT doc_id, position,
  timezone('America/Mexico_City', strptime(json_extract_string(body, '$.hourly.time[' || (position - 1) || ']'), '%Y-%m-%dT%H:%M')) AS forecast_time,
  """ + ", ".join(_hourly_value(v) for v in _VARS) + """
FROM rows
"""

_FIELDS = ["temperature_2m", "rain", "surface_pressure", "cloud_cover", "wind_speed_10m", "relative_humidity_2m"]


def _request_value(f: str) -> str:
    j = f"json_extract(body, '$.{f}')"
    s = f"json_extract_string(body, '$.{f}')"
    return (
        f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) "
        f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"THEN CAST(trim({s}) AS DOUBLE) END AS {f}"
    )


ATTACH_WEATHER_SQL = "WITH req AS (SELECT request_id, received_at, " + ", ".join(
    _request_value(f).replace("body", "b") for f in _FIELDS
) + """ FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM forecast_requests)),
obs AS (""" + PARSE_CURRENT_WEATHER_SQL + """),
picked AS (
  SELECT r.*, (SELECT o.doc_id FROM obs o WHERE o.fetch_ok AND o.fetched_at <= r.received_at
               AND epoch_us(r.received_at) - epoch_us(o.fetched_at) < 300000000
               ORDER BY o.fetched_at DESC, o.doc_id DESC LIMIT 1) AS obs_doc
  FROM req r
)
SELECT p.request_id,
  CASE WHEN p.temperature_2m IS NOT NULL THEN 'request' WHEN p.obs_doc IS NOT NULL THEN 'observation' ELSE 'default' END AS source,
  """ + ", ".join(
    f"CASE WHEN p.{f} IS NOT NULL THEN p.{f} WHEN p.obs_doc IS NOT NULL THEN o.{f} ELSE {_FAILED[f]} END AS {f}" for f in _FIELDS
) + """
FROM picked p LEFT JOIN obs o ON o.doc_id = p.obs_doc
"""
