"""Queries over the per-minute status archive: exact-minute lags and recent readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions.localtime import MICROS_PER_HOUR, MICROS_PER_MINUTE, instant, truncate_micros

# Lag number k means exactly 10 * k minutes earlier.
EXACT_LAGS = [1, 2, 3, 6, 12, 144]


def exact_minute_lags(archive: DataFrame) -> DataFrame:
    """Bikes of the same station exactly 10, 20, 30, 60, 120 and 1440 minutes earlier.

    Each reading is emitted once as itself and once per lag, shifted forward
    to the minute it serves; one grouped pass on ``(station_id, minute)``
    then lines them up, with no self-join.  A missing earlier reading falls
    back to the current count; an existing one with a NULL count stays NULL.
    """
    shifts = F.array(
        F.lit(0).alias("k"),
        *[F.lit(k) for k in EXACT_LAGS],
    )
    rows = archive.select("station_id", "minute_time", "bikes_available", F.explode(shifts).alias("k")).select(
        "station_id", "k", "bikes_available",
        F.timestamp_micros(F.unix_micros("minute_time") + F.col("k").cast("bigint") * (10 * MICROS_PER_MINUTE)).alias("minute_time"),
    )
    grouped = rows.groupBy("station_id", "minute_time").agg(
        F.max(F.col("k") == 0).alias("_current"),
        F.first(F.when(F.col("k") == 0, F.struct("bikes_available")), ignorenulls=True).alias("_c"),
        *[F.first(F.when(F.col("k") == k, F.struct("bikes_available")), ignorenulls=True).alias(f"_l{k}") for k in EXACT_LAGS],
    )
    current = F.col("_c.bikes_available")
    return grouped.where(F.col("_current")).select(
        "minute_time", "station_id", current.alias("current_bikes"),
        *[
            F.when(F.col(f"_l{k}").isNotNull(), F.col(f"_l{k}.bikes_available")).otherwise(current).alias(f"num_bikes_available_lag_{k}")
            for k in EXACT_LAGS
        ],
    )


def recent_readings(archive: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Archive readings with minute after ``m - hours`` and at or before ``m``, ``m`` being ``as_of`` cut to the minute."""
    m = truncate_micros(instant(as_of), MICROS_PER_MINUTE)
    lo = F.timestamp_micros(F.unix_micros(m) - hours * MICROS_PER_HOUR)
    return archive.where((F.col("minute_time") > lo) & (F.col("minute_time") <= m))
