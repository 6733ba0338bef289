"""How often a station that has so many bikes or free docks still has one a little later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_DAY, MICROS_PER_MINUTE, MICROS_PER_SECOND, local_hour, local_minute
from velostat.operators.features import MATCH_TOLERANCE_SECONDS, is_operating
from velostat.operators.forecast import HORIZONS

ITEMS = {"bike": "bikes_available", "dock": "docks_available"}
_REACH = MATCH_TOLERANCE_SECONDS * MICROS_PER_SECOND


def nearest_reading(offset: int, day: Window, *fields: str) -> Column:
    """Time ``_t`` and ``fields`` of the reading nearest to ``offset`` minutes from the current one, within the tolerance; the earlier on ties."""
    target = offset * MICROS_PER_MINUTE
    reading = F.struct("_t", *fields)
    before = F.last(reading).over(day.rangeBetween(target - _REACH, target))
    after = F.first(reading).over(day.rangeBetween(target + 1, target + _REACH))
    closer = F.col("_t") + target - before["_t"] <= after["_t"] - F.col("_t") - target
    return F.when(after.isNull() | closer, before).otherwise(after)


def arrival_chances(snapshots: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Share of arrivals that find a bike or dock, by station code, local hour, count at the start and minutes ahead.

    Every reading is a start; its arrival is the reading nearest to the horizon,
    within five minutes.  Missing and negative counts and arrivals while the
    system is closed are no cases, nor are readings without a station code.
    Readings are dealt by station and UTC day; those early in a day also go to
    the day before, where late starts look for them.  Tables of cases stay
    small: they are added up before they are shuffled.
    """
    t = F.unix_micros("snapshot_time")
    ahead = max(HORIZONS) * MICROS_PER_MINUTE + _REACH
    rows = snapshots.where(F.col("station_code").isNotNull()).select(
        "ingest_seq", "station_code", *ITEMS.values(), t.alias("_t"), F.floor(t / MICROS_PER_DAY).alias("_own")
    )
    early = F.col("_t") - F.col("_own") * MICROS_PER_DAY <= ahead
    dealt = rows.withColumn("_day", F.explode(F.array_compact(F.array("_own", F.when(early, F.col("_own") - 1))))).repartition("station_code", "_day")
    versions = Window.partitionBy("station_code", "_day", "_t").orderBy(F.col("ingest_seq").desc())
    day = Window.partitionBy("station_code", "_day").orderBy("_t")
    known = dealt.withColumn("_nth", F.row_number().over(versions)).where("_nth = 1")
    starts = known.select("*", *[nearest_reading(h, day, *ITEMS.values()).alias(f"_a{h}") for h in HORIZONS]).where("_day = _own")

    cases = []
    for h in HORIZONS:
        at = F.timestamp_micros(F.col("_t") + h * MICROS_PER_MINUTE)
        is_open = is_operating(local_hour(at, tz), local_minute(at, tz))
        for item, count in ITEMS.items():
            later = F.when(is_open, F.col(f"_a{h}")[count])
            cases.append(F.struct(F.lit(item).alias("item"), F.col(count).alias("available_now"), F.lit(h).alias("horizon_minutes"), later.alias("_later")))
    return (
        starts.select("station_code", local_hour(F.timestamp_micros("_t"), tz).alias("hour"), F.inline(F.array(*cases)))
        .where("available_now >= 0 and _later >= 0")
        .groupBy("station_code", "item", "hour", "available_now", "horizon_minutes")
        .agg(F.count("*").alias("n"), F.count_if(F.col("_later") >= 1).alias("found"))
        .withColumn("chance", F.col("found") / F.col("n"))
    )
