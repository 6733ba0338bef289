"""Declared schemas for every input and stored table.

Reading with a declared schema keeps a job from depending on inference and
lets a scan of many files agree on one set of types.
"""

from pyspark.sql import types as T

_S, _L, _D, _TS, _B = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INFO_DOCS = _struct(("doc_id", _L), ("fetched_at", _TS), ("body", _S))
STATUS_DOCS = _struct(("doc_id", _L), ("fetched_at", _TS), ("path", _S), ("body", _S))

# Columns of a stored snapshot, in storage order (without partition columns).
SNAPSHOT_FIELDS = [
    ("snapshot_time", _TS), ("station_id", _S), ("station_code", _S), ("name", _S),
    ("capacity", _L), ("latitude", _D), ("longitude", _D),
    ("bikes_available", _L), ("bikes_disabled", _L), ("docks_available", _L), ("docks_disabled", _L),
    ("is_installed", _L), ("is_renting", _L), ("is_returning", _L), ("last_reported", _TS),
]
SNAPSHOT_COLUMNS = [n for n, _ in SNAPSHOT_FIELDS]
SNAPSHOTS = _struct(("ingest_seq", _L), *SNAPSHOT_FIELDS)

LEGACY_SNAPSHOTS = _struct(
    ("station_id", _S), ("num_bikes_available", _L), ("num_bikes_disabled", _L),
    ("num_docks_available", _L), ("num_docks_disabled", _L), ("is_installed", _L),
    ("is_renting", _L), ("is_returning", _L), ("last_reported", _L),
    ("eightd_has_available_keys", _B), ("is_charging", _B),
    ("Snapshot_Time", T.TimestampNTZType()), ("month", T.IntegerType()), ("year", T.IntegerType()),
)

POI_KINDS = ["commerce", "finance", "culture", "education", "sport_recreation", "hotels", "food", "health", "drink"]
STATION_FEATURE_COLUMNS = (
    [f"{k}_pois_300m" for k in POI_KINDS]
    + ["transit_nearest_station_m", "transit_stations_300m", "ids_population_300m", "ids_300m", "utm_x", "utm_y"]
)
STATION_FEATURES = _struct(("station_code", _S), ("capacity", _D), *[(c, _D) for c in STATION_FEATURE_COLUMNS])
STATION_ACTIVITY = _struct(
    ("station_code", _S), ("weekday", T.IntegerType()), ("hour", T.IntegerType()),
    ("station_netflow_rate", _D), ("station_turnover_rate", _D),
)
HOLIDAYS = _struct(("holiday_date", T.DateType()), ("kind", _S))
WEATHER_DOCS = _struct(
    ("doc_id", _L), ("fetched_at", _TS), ("kind", _S), ("latitude", _D), ("longitude", _D),
    ("http_status", _L), ("body", _S),
)
FORECAST_REQUESTS = _struct(("request_id", _L), ("received_at", _TS), ("station_code", _S), ("body", _S))
FORECAST_CALLS = _struct(("started_at", _TS), ("ended_at", _TS), ("request_id", _L), ("status_code", _L))
REQUEST_EVENTS = _struct(
    ("started_at", _TS), ("ended_at", _TS), ("method", _S), ("path", _S), ("status_code", _L),
    ("client_ip", _S), ("user_agent", _S),
)
FEEDBACK_EVENTS = _struct(("received_at", _TS), ("client_ip", _S), ("thumb", _S), ("text", _S))

REQUEST_LOG = _struct(
    ("timestamp", _TS), ("method", _S), ("path", _S), ("status_code", _L), ("response_time_ms", _D),
    ("client_ip", _S), ("user_agent", _S), ("station_code", _S), ("error_detail", _S),
)
FEEDBACK_LOG = _struct(("timestamp", _TS), ("thumb", _S), ("text", _S))

# Weather variables in the order the model reads them.
WEATHER_FIELDS = ["temperature_2m", "rain", "surface_pressure", "cloud_cover", "wind_speed_10m", "relative_humidity_2m"]

TABLES = {
    "info_docs": INFO_DOCS,
    "status_docs": STATUS_DOCS,
    "status_span_docs": STATUS_DOCS,
    "snapshots": SNAPSHOTS,
    "legacy_snapshots": LEGACY_SNAPSHOTS,
    "station_features": STATION_FEATURES,
    "station_activity": STATION_ACTIVITY,
    "holidays": HOLIDAYS,
    "weather_docs": WEATHER_DOCS,
    "forecast_requests": FORECAST_REQUESTS,
    "forecast_calls": FORECAST_CALLS,
    "request_events": REQUEST_EVENTS,
    "feedback_events": FEEDBACK_EVENTS,
}
