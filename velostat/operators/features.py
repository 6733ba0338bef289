"""Forecast features: calendar, nearest-lag occupancy, station dimensions and weather.

Every request is a row and every step is a join or a column expression, so
one job builds the feature vectors of any number of requests.  The
dimensions (station features, activity, holidays) are small tables keyed by
station; the planner broadcasts them when their measured size allows and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions import json as J
from velostat.functions.localtime import (
    MICROS_PER_SECOND,
    local_date,
    local_hour,
    local_minute,
    local_weekday,
)
from velostat.operators.asof import latest_at_or_before, nearest_within
from velostat.operators.stations import resolve_in_documents
from velostat.schemas import POI_KINDS, STATION_FEATURE_COLUMNS, WEATHER_FIELDS
from velostat.sources.feeds import information_fields, with_entries
from velostat.sources.weather import FAILED_FETCH_DEFAULTS

# Lag offsets in minutes and the feature each one fills (suffix = minutes / 10).
LAG_OFFSETS = [0, 10, 20, 60, 120, 1380, 1440]
LAG_NAMES = ["ocu", "ocu_lag_1", "ocu_lag_2", "ocu_lag_6", "ocu_lag_12", "ocu_lag_138", "ocu_lag_144"]
TREND_LAGS = [1, 2, 6, 12]
MATCH_TOLERANCE_SECONDS = 300
CAPACITY_WHEN_ZERO = 20

# Defaults for a station without a features row or with a NULL value.
STATION_FEATURE_DEFAULTS = {
    **{f"{k}_pois_300m": 0.0 for k in POI_KINDS},
    "transit_nearest_station_m": 500.0,
    "transit_stations_300m": 1.0,
    "ids_population_300m": 10000.0,
    "ids_300m": 0.5,
    "utm_x": 485000.0,
    "utm_y": 2150000.0,
}

# The model's input order: 42 values.
FEATURE_ORDER = (
    LAG_NAMES
    + [f"ocu_trend_{k}" for k in TREND_LAGS]
    + ["time_sin", "time_cos", "day_sin", "day_cos", "is_weekend", "is_holiday"]
    + ["capacity_feature", "is_operating"]
    + STATION_FEATURE_COLUMNS
    + ["station_netflow_rate", "station_turnover_rate"]
    + WEATHER_FIELDS
)
WEATHER_OBSERVATION_MAX_AGE_SECONDS = 300


def is_operating(hour: Column, minute: Column) -> Column:
    """Service runs from 05:00 through 00:30 local: ``hour >= 5 or (hour == 0 and minute <= 30)``."""
    return (hour >= 5) | ((hour == 0) & (minute <= 30))


def calendar_features(requests: DataFrame, holidays: DataFrame, time_col: str = "received_at", tz: str = LOCAL_TZ) -> DataFrame:
    """Cyclic time of day and weekday, weekend, holiday and operating flags of each request's local time."""
    h = local_hour(time_col, tz)
    m = local_minute(time_col, tz)
    w = local_weekday(time_col, tz)
    angle = 2 * math.pi * (h + m / 60.0) / 24.0
    day_angle = 2 * math.pi * w / 7.0
    dates = holidays.select(F.col("holiday_date").alias("_d")).distinct().withColumn("_holiday", F.lit(1.0))
    with_time = requests.select(
        "*",
        F.sin(angle).alias("time_sin"), F.cos(angle).alias("time_cos"),
        F.sin(day_angle).alias("day_sin"), F.cos(day_angle).alias("day_cos"),
        F.when(w >= 5, 1.0).otherwise(0.0).alias("is_weekend"),
        F.when(is_operating(h, m), 1.0).otherwise(0.0).alias("is_operating"),
        local_date(time_col, tz).alias("_d"),
    )
    return with_time.join(dates, "_d", "left").withColumn("is_holiday", F.coalesce("_holiday", F.lit(0.0))).drop("_d", "_holiday")


def usable_documents(docs: DataFrame) -> DataFrame:
    """Id and time of every feed document that holds a station list, empty ones included."""
    return docs.where(J.stations_list(J.parse("body")).isNotNull()).select("doc_id", "fetched_at")


def resolve_at_request_time(requests: DataFrame, info_docs: DataFrame, code_col: str = "requested_code") -> DataFrame:
    """Resolve each request's typed code against the information document current at its ``received_at``.

    Adds ``station_id``, ``station_code`` and the feed's ``live_capacity``, all
    NULL when unresolved.
    """
    current = latest_at_or_before(requests, usable_documents(info_docs), "received_at", "fetched_at", ["doc_id"], "doc_id", "_info_doc")
    code, *_, capacity = information_fields(F.col("e"))
    stations = with_entries(info_docs).select("doc_id", F.inline("_entries")).select(
        F.col("doc_id").alias("_info_doc"), "station_id", "pos", code, capacity.alias("live_capacity")
    )
    return resolve_in_documents(current, code_col, stations, "_info_doc", ["live_capacity"]).drop("_info_doc")


def nearest_lag_join(resolved: DataFrame, snapshots: DataFrame, offsets: list[int] = LAG_OFFSETS, arrival: str | None = None) -> DataFrame:
    """For each resolved request and lag offset, the snapshot closest to ``received_at - offset`` within 5 minutes.

    ``resolved`` has ``request_id``, ``received_at`` and a non-NULL
    ``station_code``.  Rows after ``received_at`` may match; ties go to the
    earlier row.  ``ocu`` is bikes over capacity, NULL for a zero capacity.
    A negative offset looks ahead.  ``snapshots`` has one row per code and
    time, or names in ``arrival`` the column whose highest value counts.
    """
    each = F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset_minutes")
    targets = resolved.select("request_id", "station_code", each, "received_at").withColumn("_target", F.timestamp_micros(F.unix_micros("received_at") - F.col("offset_minutes").cast("bigint") * (60 * MICROS_PER_SECOND)))
    matched = nearest_within(
        targets, snapshots, "station_code", "_target", "snapshot_time", MATCH_TOLERANCE_SECONDS,
        ["request_id", "offset_minutes"], ["snapshot_time", "bikes_available", "capacity"], arrival,
    )
    ocu = F.when(F.col("capacity") != 0, F.col("bikes_available") / F.col("capacity"))
    return matched.select(
        "request_id", F.col("offset_minutes").cast("int").alias("offset_minutes"), "matched",
        "snapshot_time", "bikes_available", "capacity", ocu.alias("ocu"),
    )


def occupancy_lag_features(lags: DataFrame) -> DataFrame:
    """Occupancy, seven lags, four trends and model capacity per request.

    An unmatched lag copies the next shorter one, cascading down to offset 0;
    a matched lag with NULL occupancy stays NULL.  Without an offset-0 match,
    or with a NULL capacity there, the status is ``INSUFFICIENT_DATA``.
    """
    at = F.col("offset_minutes")
    # One row per (request, offset): each pivoted value is the only non-NULL input of its aggregate,
    # and fixed-width values keep the aggregate hash-based.
    by_request = lags.groupBy("request_id").agg(
        *[F.max(F.when(at == o, F.col("matched"))).alias(f"_m{o}") for o in LAG_OFFSETS],
        *[F.max(F.when(at == o, F.col("ocu"))).alias(f"_o{o}") for o in LAG_OFFSETS],
        F.max(F.when(at == 0, F.col("capacity"))).alias("_cap0"),
    )
    return fill_lags(by_request, ["request_id"])


def fill_lags(matches: DataFrame, keep: list[str]) -> DataFrame:
    """Turn a row's lag matches into status, lags, trends and capacity; see ``occupancy_lag_features``.

    ``matches`` has ``_m<offset>`` (matched) and ``_o<offset>`` (occupancy) for
    every lag offset, ``_cap0``, and the columns to ``keep``.
    """
    ok = F.coalesce(F.col("_m0"), F.lit(False)) & F.col("_cap0").isNotNull()
    filled: list[Column] = []
    for o in LAG_OFFSETS:
        here = F.col(f"_o{o}")
        filled.append(here if not filled else F.when(F.col(f"_m{o}"), here).otherwise(filled[-1]))
    out = [F.when(ok, "OK").otherwise("INSUFFICIENT_DATA").alias("status")]
    out += [F.when(ok, c).alias(n) for c, n in zip(filled, LAG_NAMES)]
    lags = matches.select(*keep, "_cap0", *out)
    trends = [(F.col("ocu") - F.col(f"ocu_lag_{k}")).alias(f"ocu_trend_{k}") for k in TREND_LAGS]
    cap = F.col("_cap0")
    capacity = F.when(F.col("status") == "OK", F.when(cap == 0, F.lit(CAPACITY_WHEN_ZERO).cast("bigint")).otherwise(cap))
    return lags.select(*keep, "status", *LAG_NAMES, *trends, capacity.alias("capacity"))


def attach_station_features(requests: DataFrame, station_features: DataFrame, lag_capacity: str = "capacity") -> DataFrame:
    """Static neighbourhood features by exact station code, with defaults for missing rows and values.

    ``capacity_feature`` is the features row's capacity when present, else
    the request's ``lag_capacity``.
    """
    feats = station_features.select(
        F.col("station_code").alias("_sf_code"), F.lit(True).alias("matched"),
        F.col("capacity").alias("_sf_capacity"), *[F.col(c).alias(f"_sf_{c}") for c in STATION_FEATURE_COLUMNS],
    )
    joined = requests.join(feats, requests["station_code"] == feats["_sf_code"], "left")
    return joined.select(
        *requests.columns,
        F.coalesce("matched", F.lit(False)).alias("matched"),
        F.coalesce(F.col("_sf_capacity"), F.col(lag_capacity).cast("double")).alias("capacity_feature"),
        *[F.coalesce(F.col(f"_sf_{c}"), F.lit(STATION_FEATURE_DEFAULTS[c])).alias(c) for c in STATION_FEATURE_COLUMNS],
    )


def attach_station_activity(requests: DataFrame, station_activity: DataFrame, time_col: str = "received_at", tz: str = LOCAL_TZ) -> DataFrame:
    """Flow rates for the request's station, local weekday and hour; 0.0 when there is no row."""
    act = station_activity.dropDuplicates(["station_code", "weekday", "hour"]).select(
        F.col("station_code").alias("_a_code"), F.col("weekday").alias("_a_wd"), F.col("hour").alias("_a_h"),
        F.col("station_netflow_rate").alias("_a_net"), F.col("station_turnover_rate").alias("_a_turn"),
        F.lit(True).alias("_a_hit"),
    )
    keyed = requests.withColumn("_wd", local_weekday(time_col, tz)).withColumn("_h", local_hour(time_col, tz))
    cond = (keyed["station_code"] == act["_a_code"]) & (keyed["_wd"] == act["_a_wd"]) & (keyed["_h"] == act["_a_h"])
    joined = keyed.join(act, cond, "left")
    hit = F.coalesce("_a_hit", F.lit(False))
    return joined.select(
        *requests.columns,
        F.when(hit, F.col("_a_net")).otherwise(F.lit(0.0)).alias("station_netflow_rate"),
        F.when(hit, F.col("_a_turn")).otherwise(F.lit(0.0)).alias("station_turnover_rate"),
    )


def attach_weather(requests: DataFrame, observations: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Weather to use per request: the request's own valid values, else the latest observation, else defaults.

    ``requests`` carries the six fields as read from the body (NULL when
    invalid).  An observation applies when fetched at or before the request
    and less than 5 minutes before it (ties to the higher ``doc_id``).  The
    weather is city-wide: observations are matched by time alone.
    """
    seen = observations.select("fetched_at", "doc_id", F.struct("fetched_at", *WEATHER_FIELDS).alias("_w"))
    joined = latest_at_or_before(requests, seen, time_col, "fetched_at", ["doc_id"], "_w", "_obs")
    age = F.unix_micros(F.col(time_col)) - F.unix_micros("_obs.fetched_at")
    joined = joined.withColumn("_obs", F.when(age < WEATHER_OBSERVATION_MAX_AGE_SECONDS * MICROS_PER_SECOND, F.col("_obs")))
    has_obs = F.col("_obs").isNotNull()
    values = []
    for name in WEATHER_FIELDS:
        values.append(
            F.when(F.col(name).isNotNull(), F.col(name))
            .when(has_obs, F.col(f"_obs.{name}"))
            .otherwise(F.lit(FAILED_FETCH_DEFAULTS[name]))
            .alias(name)
        )
    source = (
        F.when(F.col("temperature_2m").isNotNull(), "request").when(has_obs, "observation").otherwise("default").alias("source")
    )
    return joined.select(*[c for c in requests.columns if c not in WEATHER_FIELDS], source, *values)


def assemble_features(frame: DataFrame) -> DataFrame:
    """The 42-value vector in model order; ``INVALID_FEATURES`` when any value is NULL or NaN."""
    vec = F.array(*[F.col(c).cast("double") for c in FEATURE_ORDER])
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x))
    return frame.withColumn("features", vec).withColumn(
        "feature_status", F.when(bad, "INVALID_FEATURES").otherwise("SUCCESS")
    )


def request_weather(requests: DataFrame) -> DataFrame:
    """The six weather fields of each request body, per field as the validator reads them."""
    v = J.parse("body")
    return requests.select("*", *[J.strict_number(v, f"$.{f}").alias(f) for f in WEATHER_FIELDS])
