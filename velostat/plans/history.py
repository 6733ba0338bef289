"""History jobs: daily series, today's and yesterday's series, the 30-day profile.

Each day selection becomes a literal range on ``snapshot_time`` that reaches
the Parquet scan, and the reduction to one row per key runs only over the
selected days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import date_lit, instant, local_date
from velostat.functions.params import DEFAULT_AS_OF, day_range_bounds, local_day
from velostat.operators.anomalies import availability_anomalies
from velostat.operators.series import COUNT_COLUMNS, SERIES_COLUMNS, daily_series, time_of_day_profile
from velostat.operators.snapshots import in_local_days, reduce_snapshots
from velostat.operators.stations import resolve_station_codes
from velostat.sources.tables import read_table


def _only_codes(spark: SparkSession, data_dir: str, df: DataFrame, codes, as_of) -> DataFrame:
    """Keep stations whose id a requested code resolves to (all stations when ``codes`` is None)."""
    if codes is None:
        return df
    requested = spark.createDataFrame([(c,) for c in codes], "station_code string")
    ids = resolve_station_codes(requested, read_table(spark, data_dir, "info_docs"), as_of).where(
        F.col("station_id").isNotNull()
    ).select("station_id").distinct()
    return df.join(ids, "station_id", "left_semi")


SERIES_INPUT = ["ingest_seq", "snapshot_time", "station_id", "station_code", "capacity", *COUNT_COLUMNS]
PROFILE_INPUT = ["ingest_seq", "snapshot_time", "station_id", "station_code", "bikes_available"]


def _snapshots(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "snapshots").select(*columns)


def daily_series_all_days(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Every station's gap-filled 10-minute series for every local day in the snapshot table."""
    snaps = _snapshots(spark, data_dir, SERIES_INPUT)
    return daily_series(reduce_snapshots(snaps), tz).select(*SERIES_COLUMNS)


def history_today(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, codes=None, tz: str = LOCAL_TZ) -> DataFrame:
    """Every station's series for the local day of ``as_of``, up to ``as_of``."""
    d = local_day(as_of, tz)
    snaps = _snapshots(spark, data_dir, SERIES_INPUT)
    day = in_local_days(snaps, d, d, tz).where(F.col("snapshot_time") <= instant(as_of)).drop("local_date")
    series = daily_series(reduce_snapshots(day), tz).select(*SERIES_COLUMNS)
    return _only_codes(spark, data_dir, series, codes, as_of)


def latest_day(snapshots: DataFrame, as_of, tz: str = LOCAL_TZ) -> DataFrame:
    """One row: ``as_of_date`` and the newest local day with any row in ``[D-7, D-1]`` (NULL if none)."""
    d = local_day(as_of, tz)
    week = in_local_days(snapshots.select("snapshot_time"), d - _dt.timedelta(days=7), d - _dt.timedelta(days=1), tz)
    return week.agg(F.max("local_date").alias("latest_day")).select(
        date_lit(d).alias("as_of_date"), "latest_day"
    )


def latest_available_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    """The newest local day with data in the week before ``as_of``, chosen for the whole table."""
    return latest_day(read_table(spark, data_dir, "snapshots"), as_of, tz)


def history_yesterday(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, codes=None, tz: str = LOCAL_TZ) -> DataFrame:
    """Every station's series for the latest day with data in the week before ``as_of``.

    The day is one value for the whole table; it is a one-row result joined
    back by broadcast, so the choice never goes through the driver.
    """
    d = local_day(as_of, tz)
    snaps = _snapshots(spark, data_dir, SERIES_INPUT)
    chosen = latest_day(snaps, as_of, tz).select(F.col("latest_day").alias("local_date"))
    week = in_local_days(snaps, d - _dt.timedelta(days=7), d - _dt.timedelta(days=1), tz)
    day = week.join(F.broadcast(chosen), "local_date", "left_semi").drop("local_date")
    series = daily_series(reduce_snapshots(day), tz).select(*SERIES_COLUMNS)
    return _only_codes(spark, data_dir, series, codes, as_of)


def history_average(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, codes=None, tz: str = LOCAL_TZ) -> DataFrame:
    """Every station's time-of-day profile over the ``days`` local days before ``as_of``."""
    d = local_day(as_of, tz)
    snaps = _snapshots(spark, data_dir, PROFILE_INPUT)
    window = in_local_days(snaps, d - _dt.timedelta(days=days), d - _dt.timedelta(days=1), tz).drop("local_date")
    profile = time_of_day_profile(reduce_snapshots(window), tz)
    return _only_codes(spark, data_dir, profile, codes, as_of)


def station_availability_anomalies(
    spark: SparkSession, data_dir: str, days: int = 30, threshold: float = 3.0, min_buckets: int = 6, tz: str = LOCAL_TZ
) -> DataFrame:
    """Every station-day, marked where its series departs from the station's profile of the ``days`` days before."""
    return availability_anomalies(reduce_snapshots(_snapshots(spark, data_dir, PROFILE_INPUT)), days, threshold, min_buckets, tz)


def station_empty_full_buckets(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per station and local day: observed buckets, and those empty of bikes or without free docks."""
    series = daily_series_all_days(spark, data_dir, tz).where(~F.col("is_gap"))
    return series.groupBy("station_id", "local_date").agg(
        F.max_by("station_code", "snapshot_time").alias("station_code"),
        F.count("*").alias("observed"),
        F.count_if(F.col("bikes_available") == 0).alias("empty_buckets"),
        F.count_if((F.col("docks_available") == 0) & (F.col("capacity") > 0)).alias("full_buckets"),
    ).select("station_id", "station_code", "local_date", "observed", "empty_buckets", "full_buckets")
