"""Parsing landed weather fetches: current observations and hourly forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions import json as J
from velostat.functions.localtime import local_text_to_instant

WEATHER_VARIABLES = [
    "temperature_2m", "apparent_temperature", "rain", "surface_pressure",
    "cloud_cover", "wind_speed_10m", "relative_humidity_2m",
]
# Values used when a fetch failed (and for hourly variables that are missing).
FAILED_FETCH_DEFAULTS = {
    "temperature_2m": 20.0, "apparent_temperature": 20.0, "rain": 0.0, "surface_pressure": 1013.0,
    "cloud_cover": 50.0, "wind_speed_10m": 5.0, "relative_humidity_2m": 50.0,
}
# Values used when a successful current fetch lacks a key.
ABSENT_KEY_DEFAULTS = {
    "temperature_2m": 20.0, "apparent_temperature": 20.0, "rain": 0.0, "surface_pressure": 1013.0,
    "cloud_cover": 0.0, "wind_speed_10m": 0.0, "relative_humidity_2m": 50.0,
}


def parse_current_weather(weather_docs: DataFrame) -> DataFrame:
    """Seven current variables per fetch; failed fetches and absent keys take their own defaults."""
    docs = weather_docs.where(F.col("kind") == "current").withColumn("_v", J.parse("body"))
    current = J.field(F.col("_v"), "$.current")
    ok = F.coalesce((F.col("http_status") == 200) & J.is_object(current), F.lit(False))
    docs = docs.withColumn("fetch_ok", ok).withColumn("_c", current)
    values = [
        F.when(F.col("fetch_ok"), J.typed_or_default(F.col("_c"), f"$.{name}", "double", ABSENT_KEY_DEFAULTS[name]))
        .otherwise(F.lit(FAILED_FETCH_DEFAULTS[name]))
        .alias(name)
        for name in WEATHER_VARIABLES
    ]
    return docs.select("doc_id", "fetched_at", "fetch_ok", *values)


def parse_hourly_forecast(weather_docs: DataFrame, hours: int = 2, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per successful hourly fetch and forecast hour, for the first ``hours`` hours.

    Forecast times are local wall times turned into UTC instants; a missing
    variable or a list shorter than the position gives the failed-fetch default.
    """
    docs = weather_docs.where((F.col("kind") == "hourly") & (F.col("http_status") == 200)).withColumn("_v", J.parse("body"))
    times = F.try_variant_get(F.col("_v"), "$.hourly.time", "array<string>")
    docs = docs.withColumn("_times", times).where(F.col("_times").isNotNull())
    rows = docs.select(
        "doc_id", "_v", "_times",
        F.explode(F.transform(F.slice("_times", 1, max(0, hours)), lambda _, i: i + 1)).alias("position"),
    )
    values = []
    for name in WEATHER_VARIABLES:
        arr = F.try_variant_get(F.col("_v"), f"$.hourly.{name}", "array<double>")
        short = arr.isNull() | (F.size(arr) < F.col("position"))
        values.append(F.when(short, F.lit(FAILED_FETCH_DEFAULTS[name])).otherwise(F.get(arr, F.col("position") - 1)).alias(name))
    return rows.select(
        "doc_id", F.col("position").cast("int").alias("position"),
        local_text_to_instant(F.get(F.col("_times"), F.col("position") - 1), tz).alias("forecast_time"), *values,
    )
