"""Operators on the stored snapshot table: de-duplication and day selection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import instant, local_date
from velostat.functions.params import day_range_bounds
from velostat.schemas import SNAPSHOT_COLUMNS


def reduce_snapshots(snapshots: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """One row per ``(snapshot_time, station_code)``: the last arrival wins whole.

    Nearly every key is unique (re-sent keys and copies are rare), so a
    partial aggregate would not shrink the data before the shuffle; a
    ``row_number`` over the key costs one shuffle and one sort, where a
    struct-valued ``max_by`` would sort on both sides of the shuffle.
    Callers select the columns they need first, so the scan reads only those.
    Rows that share ``order`` are copies, so the winner is well defined.
    """
    key = Window.partitionBy("snapshot_time", "station_code").orderBy(F.col(order).desc())
    return snapshots.withColumn("_rn", F.row_number().over(key)).where(F.col("_rn") == 1).drop("_rn")


def with_local_date(df: DataFrame, tz: str = LOCAL_TZ, time_col: str = "snapshot_time") -> DataFrame:
    return df.withColumn("local_date", local_date(time_col, tz))


def in_local_days(snapshots: DataFrame, first: _dt.date, last: _dt.date, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows whose local date is ``first`` through ``last``, tagged with ``local_date``.

    The day range becomes an instant range on ``snapshot_time`` that Parquet
    pushes into the scan (or partition filters on a partitioned table).
    """
    start, end = day_range_bounds(first, last, tz)
    return with_local_date(
        snapshots.where((F.col("snapshot_time") >= instant(start)) & (F.col("snapshot_time") < instant(end))), tz
    )


def snapshots_in_days(snapshots: DataFrame, first_day, last_day, tz: str = LOCAL_TZ) -> DataFrame:
    """Every stored row of the local days ``first_day`` through ``last_day``, as stored, with ``local_date``."""
    first = _dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day
    last = _dt.date.fromisoformat(last_day) if isinstance(last_day, str) else last_day
    cols = ["ingest_seq", *SNAPSHOT_COLUMNS]
    return in_local_days(snapshots.select(*cols), first, last, tz)
