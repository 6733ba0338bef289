"""Reference SQL (DuckDB dialect) for the feed parsers, used to test them.

DuckDB's JSON functions tell an absent key (SQL NULL from ``json_extract``)
from an explicit ``null`` (JSON type ``NULL``), as the parsers must.
"""

_ENTRIES = """
docs AS (
  SELECT * FROM {table}
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data.stations')) = 'ARRAY'
), entries AS (
  SELECT d.*, CAST(e.key AS INTEGER) AS pos, e.value AS e, json_extract_string(e.value, '$.station_id') AS station_id
  FROM docs d, json_each(json_extract(d.body, '$.data.stations')) AS e
), last_entries AS (
  SELECT * FROM entries WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id, station_id ORDER BY pos DESC) = 1
)"""


def _count(field: str, name: str, default: str = "0") -> str:
    """A count or flag: absent gives the default, JSON null gives NULL, booleans give 1/0."""
    j = f"json_extract(e, '$.{field}')"
    return (
        f"CASE WHEN {j} IS NULL THEN {default} WHEN json_type({j}) = 'NULL' THEN NULL "
        f"WHEN json_type({j}) = 'BOOLEAN' THEN CASE WHEN json_extract_string(e, '$.{field}') = 'true' THEN 1 ELSE 0 END "
        f"ELSE TRY_CAST(json_extract_string(e, '$.{field}') AS BIGINT) END AS {name}"
    )


PARSE_STATION_INFORMATION_SQL = "WITH " + _ENTRIES.format(table="info_docs") + f"""
SELECT doc_id, fetched_at, station_id,
  json_extract_string(e, '$.short_name') AS station_code,
  CASE WHEN json_extract(e, '$.name') IS NULL THEN '' ELSE json_extract_string(e, '$.name') END AS name,
  TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude,
  {_count("capacity", "capacity")}
FROM last_entries
"""

PARSE_STATION_STATUS_SQL = "WITH " + _ENTRIES.format(table="status_docs") + f"""
SELECT doc_id, to_timestamp(floor(epoch_us(fetched_at) / 1000000)) AS snapshot_time, station_id,
  {{status_fields}}
FROM last_entries
"""


def _status_fields() -> str:
    return ",\n  ".join(
        [_count(src, dst) for src, dst in [
            ("num_bikes_available", "bikes_available"), ("num_bikes_disabled", "bikes_disabled"),
            ("num_docks_available", "docks_available"), ("num_docks_disabled", "docks_disabled"),
            ("is_installed", "is_installed"), ("is_renting", "is_renting"), ("is_returning", "is_returning"),
        ]]
        + ["CASE WHEN TRY_CAST(json_extract_string(e, '$.last_reported') AS BIGINT) <> 0 "
           "THEN to_timestamp(TRY_CAST(json_extract_string(e, '$.last_reported') AS BIGINT)) END AS last_reported"]
    )


# The archive minute is the local wall time in the path's YYYYMMDD_HHMM folder.
_ARCHIVE = (
    "WITH " + _ENTRIES.format(
        table="(SELECT *, timezone('America/Mexico_City', strptime(regexp_extract(path, "
        "'^raw/\\d{4}/\\d{2}/\\d{2}/(\\d{8}_\\d{4})/station_status\\.json$', 1), '%Y%m%d_%H%M')) AS minute_time "
        "FROM status_docs WHERE regexp_full_match(path, 'raw/\\d{4}/\\d{2}/\\d{2}/\\d{8}_\\d{4}/station_status\\.json'))"
    )
    + """, archive AS (
  SELECT minute_time, station_id, """ + _status_fields() + """
  FROM (SELECT * FROM last_entries QUALIFY doc_id = max(doc_id) OVER (PARTITION BY minute_time))
  QUALIFY row_number() OVER (PARTITION BY minute_time, station_id ORDER BY doc_id DESC) = 1
)"""
)

PARSE_STATION_STATUS_SQL = PARSE_STATION_STATUS_SQL.replace("{status_fields}", _status_fields())

READ_STATUS_ARCHIVE_SQL = _ARCHIVE + " SELECT * FROM archive"

RECENT_READINGS_SQL = _ARCHIVE + """
SELECT * FROM archive
WHERE minute_time > TIMESTAMPTZ '2025-03-11 00:00:00+00' - INTERVAL 24 HOUR AND minute_time <= TIMESTAMPTZ '2025-03-11 00:00:00+00'
"""

EXACT_MINUTE_LAGS_SQL = _ARCHIVE + """
SELECT a.minute_time, a.station_id, a.bikes_available AS current_bikes,
  """ + ",\n  ".join(
    f"CASE WHEN l{k}.station_id IS NULL THEN a.bikes_available ELSE l{k}.bikes_available END AS num_bikes_available_lag_{k}"
    for k in (1, 2, 3, 6, 12, 144)
) + """
FROM archive a
""" + "\n".join(
    f"LEFT JOIN archive l{k} ON l{k}.station_id = a.station_id AND l{k}.minute_time = a.minute_time - INTERVAL {10 * k} MINUTE"
    for k in (1, 2, 3, 6, 12, 144)
)
