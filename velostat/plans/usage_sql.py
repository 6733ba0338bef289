"""Reference SQL (DuckDB dialect) for the usage jobs, used to test them."""

from velostat.sources.weather_sql import PARSE_CURRENT_WEATHER_SQL

CHANCE_OF_BIKE_OR_DOCK_SQL = """
WITH reduced AS (
  SELECT station_code, snapshot_time AS t, bikes_available, docks_available FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
), aims AS (
  SELECT *, t + to_minutes(m) AS aim, timezone('America/Mexico_City', t + to_minutes(m)) AS lt
  FROM reduced, (VALUES (20), (40), (60)) AS h(m)
), arrivals AS (
  SELECT o.station_code, o.t, o.m, o.bikes_available AS b0, o.docks_available AS d0, a.bikes_available AS b1, a.docks_available AS d1
  FROM aims o JOIN reduced a ON a.station_code = o.station_code AND a.t BETWEEN o.aim - INTERVAL 5 MINUTE AND o.aim + INTERVAL 5 MINUTE
  WHERE hour(o.lt) >= 5 OR (hour(o.lt) = 0 AND minute(o.lt) <= 30)
  QUALIFY row_number() OVER (PARTITION BY o.station_code, o.t, o.m ORDER BY abs(epoch_us(a.t) - epoch_us(o.aim)), a.t) = 1
), cases AS (
  SELECT station_code, 'bike' AS item, t, m, b0 AS before, b1 AS later FROM arrivals
  UNION ALL
  SELECT station_code, 'dock', t, m, d0, d1 FROM arrivals
)
SELECT station_code, item, CAST(hour(timezone('America/Mexico_City', t)) AS INTEGER) AS hour, before AS available_now,
       m AS horizon_minutes, count(*) AS n, count(*) FILTER (later >= 1) AS found, count(*) FILTER (later >= 1) / count(*) AS chance
FROM cases WHERE before >= 0 AND later >= 0
GROUP BY ALL
"""

RAIN_EFFECT_ON_USAGE_SQL = f"""
WITH reduced AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, station_code ORDER BY ingest_seq DESC) = 1
), changes AS (
  SELECT station_code, epoch_us(snapshot_time) // 3600000000 AS h,
         abs(bikes_available - lag(bikes_available) OVER (
           PARTITION BY station_code, epoch_us(snapshot_time) // 3600000000 ORDER BY snapshot_time)) AS change
  FROM reduced WHERE bikes_available IS NOT NULL
), hours AS (
  SELECT station_code, h, sum(change) AS turnover FROM changes GROUP BY ALL HAVING count(*) >= 2
), weather AS (
  SELECT epoch_us(fetched_at) // 3600000000 AS h, bool_or(rain > 0) AS wet
  FROM ({PARSE_CURRENT_WEATHER_SQL}) WHERE fetch_ok AND rain IS NOT NULL GROUP BY ALL
), means AS (
  SELECT isodow(lt) >= 6 AS is_weekend, CAST(hour(lt) AS INTEGER) AS hour,
         count(*) FILTER (NOT wet) AS dry_hours, count(*) FILTER (wet) AS wet_hours,
         CAST(avg(turnover) FILTER (NOT wet) AS DOUBLE) AS dry_turnover, CAST(avg(turnover) FILTER (wet) AS DOUBLE) AS wet_turnover
  FROM (SELECT *, timezone('America/Mexico_City', make_timestamptz(h * 3600000000)) AS lt FROM hours JOIN weather USING (h))
  GROUP BY ALL
)
SELECT *, wet_turnover / nullif(dry_turnover, 0) - 1 AS rain_effect FROM means
"""
