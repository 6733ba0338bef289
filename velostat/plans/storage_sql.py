"""Reference SQL (DuckDB dialect) for the feed ingest merge and the flow rates, used to test them."""

from velostat.sources.feeds_sql import _ENTRIES, _count, _status_fields

REFRESH_STATION_ACTIVITY_SQL = """
WITH reduced AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
), changes AS (
  SELECT station_code, epoch_us(snapshot_time) // 3600000000 AS h,
         bikes_available - lag(bikes_available) OVER (
           PARTITION BY station_code, epoch_us(snapshot_time) // 3600000000 ORDER BY snapshot_time) AS change
  FROM reduced WHERE bikes_available IS NOT NULL
), hours AS (
  SELECT station_code, timezone('America/Mexico_City', make_timestamptz(h * 3600000000)) AS lt,
         sum(change) AS net, sum(abs(change)) AS turnover
  FROM changes GROUP BY station_code, h HAVING count(*) >= 2
)
SELECT station_code, CAST(isodow(lt) - 1 AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour,
       CAST(sum(net) AS DOUBLE) / count(*) AS station_netflow_rate, CAST(sum(turnover) AS DOUBLE) / count(*) AS station_turnover_rate
FROM hours GROUP BY station_code, isodow(lt), hour(lt)
"""

_INFO_FIELDS = """
  json_extract_string(e, '$.short_name') AS station_code,
  CASE WHEN json_extract(e, '$.name') IS NULL THEN '' ELSE json_extract_string(e, '$.name') END AS name,
  """ + _count("capacity", "capacity") + """,
  TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude"""

INGEST_FEED_SNAPSHOTS_SQL = (
    "WITH " + _ENTRIES.format(table="status_docs")
    + """, status_rows AS (
  SELECT doc_id, pos, to_timestamp(floor(epoch_us(fetched_at) / 1000000)) AS snapshot_time, station_id, """ + _status_fields() + """
  FROM last_entries
), info_usable AS (
  SELECT doc_id, fetched_at, body FROM info_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data.stations')) = 'ARRAY'
), info_e AS (
  SELECT d.doc_id, CAST(x.key AS INTEGER) AS pos, x.value AS e, json_extract_string(x.value, '$.station_id') AS station_id
  FROM info_usable d, json_each(json_extract(d.body, '$.data.stations')) AS x
), info_rows AS (
  SELECT doc_id, station_id, """ + _INFO_FIELDS + """
  FROM info_e WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id, station_id ORDER BY pos DESC) = 1
), polls AS (
  SELECT p.doc_id, (SELECT i.doc_id FROM info_usable i WHERE i.fetched_at <= p.snapshot_time
                    ORDER BY i.fetched_at DESC, i.doc_id DESC LIMIT 1) AS info_doc
  FROM (SELECT DISTINCT doc_id, snapshot_time FROM status_rows) p
), feed AS (
  SELECT s.snapshot_time, s.station_id, i.station_code, i.name, i.capacity, i.latitude, i.longitude,
         s.bikes_available, s.bikes_disabled, s.docks_available, s.docks_disabled, s.is_installed, s.is_renting, s.is_returning,
         s.last_reported, 1 AS src, s.doc_id AS seq, s.pos
  FROM status_rows s JOIN polls p USING (doc_id) JOIN info_rows i ON i.doc_id = p.info_doc AND i.station_id = s.station_id
  WHERE i.station_code IS NOT NULL
), stored AS (
  SELECT snapshot_time, station_id, station_code, name, capacity, latitude, longitude, bikes_available, bikes_disabled,
         docks_available, docks_disabled, is_installed, is_renting, is_returning, last_reported, 0 AS src, ingest_seq AS seq, 0 AS pos
  FROM snapshots
), merged AS (SELECT * FROM stored UNION ALL SELECT * FROM feed)
SELECT snapshot_time, station_id, station_code, name, capacity, latitude, longitude, bikes_available, bikes_disabled,
       docks_available, docks_disabled, is_installed, is_renting, is_returning, last_reported,
       CAST(timezone('America/Mexico_City', snapshot_time) AS DATE) AS local_date
FROM merged
QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY src DESC, seq DESC, pos DESC) = 1
"""
)
