"""Station flow rates: how many bikes come and go in an hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_HOUR, local_hour, local_weekday, truncate_micros


def observed_hours(reduced: DataFrame) -> DataFrame:
    """Net and total change of bikes in each clock hour of a station code, as ``_hour``, ``_net`` and ``_turnover``.

    Changes are taken between successive readings of one clock hour, so a group
    never holds more than an hour of one station.  Hours with a single reading
    say nothing about flow and are left out, as are readings without a count.
    """
    readings = reduced.where(F.col("bikes_available").isNotNull()).select(
        "station_code", "snapshot_time", "bikes_available", truncate_micros("snapshot_time", MICROS_PER_HOUR).alias("_hour")
    )
    in_hour = Window.partitionBy("station_code", "_hour").orderBy("snapshot_time")
    change = F.col("bikes_available") - F.lag("bikes_available").over(in_hour)
    return (
        readings.withColumn("_change", change)
        .groupBy("station_code", "_hour")
        .agg(F.count("*").alias("_n"), F.sum("_change").alias("_net"), F.sum(F.abs("_change")).alias("_turnover"))
        .where(F.col("_n") >= 2)
    )


def hourly_flow_rates(reduced: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean net and total change of bikes per station code, local weekday and hour, over observed hours."""
    hours = observed_hours(reduced)
    return hours.groupBy("station_code", local_weekday("_hour", tz).alias("weekday"), local_hour("_hour", tz).alias("hour")).agg(
        F.avg("_net").alias("station_netflow_rate"), F.avg("_turnover").alias("station_turnover_rate")
    )


def rain_effect(reduced: DataFrame, observations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Compare the turnover of wet and dry station hours at the same local hour, on weekdays and at weekends.

    ``observations`` are parsed current-weather fetches.  An hour is wet if any
    usable fetch in it reports rain; station hours without such a fetch are left
    out.  The effect is the relative change of the mean turnover, NULL where
    wet or dry hours are missing or nothing moves in dry ones.
    """
    weather = (
        observations.where(F.col("fetch_ok") & F.col("rain").isNotNull())
        .groupBy(truncate_micros("fetched_at", MICROS_PER_HOUR).alias("_hour"))
        .agg(F.max(F.col("rain") > 0).alias("_wet"))
    )
    is_weekend = local_weekday("_hour", tz) >= 5
    dry, wet = F.when(~F.col("_wet"), F.col("_turnover")), F.when(F.col("_wet"), F.col("_turnover"))
    means = observed_hours(reduced).join(weather, "_hour").groupBy(is_weekend.alias("is_weekend"), local_hour("_hour", tz).alias("hour")).agg(
        F.count(dry).alias("dry_hours"), F.count(wet).alias("wet_hours"), F.avg(dry).alias("dry_turnover"), F.avg(wet).alias("wet_turnover")
    )
    return means.withColumn("rain_effect", F.when(F.col("dry_turnover") != 0, F.col("wet_turnover") / F.col("dry_turnover") - 1))
