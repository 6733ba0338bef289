"""Ten-minute availability series and time-of-day profiles.

A series row is the last reading in a tumbling 10-minute bucket of a
station's local day.  Buckets missing between a station-day's first and last
bucket are added as gap rows.  Both steps work per station-day, a group whose
size is bounded by the clock (at most 144 buckets), so a station that reports
far more often than others never makes a task larger than one day's buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_MINUTE, local_date, local_weekday, time_of_day_label, truncate_micros

COUNT_COLUMNS = ["bikes_available", "bikes_disabled", "docks_available", "docks_disabled"]
SERIES_COLUMNS = [
    "station_id", "station_code", "local_date", "snapshot_time", "capacity", *COUNT_COLUMNS, "is_gap",
]
BUCKET_MICROS = 10 * MICROS_PER_MINUTE


def rint1(c: Column) -> Column:
    """Round to one decimal, halves to even."""
    return F.rint(c * 10) / 10


def bucket_rows(reduced: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows ready for bucketing: local date, bucket start (epoch microseconds) and NULLs turned into 0."""
    return reduced.select(
        "station_id", "station_code", "snapshot_time", "ingest_seq",
        local_date("snapshot_time", tz).alias("local_date"),
        F.unix_micros(truncate_micros("snapshot_time", BUCKET_MICROS)).alias("bucket"),
        F.coalesce("capacity", F.lit(0)).alias("capacity"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNT_COLUMNS],
    )


def last_in_bucket_aggs() -> list[Column]:
    """Aggregates of one bucket: values and code of its latest row, and that row's order key."""
    order = F.struct("snapshot_time", "ingest_seq")
    return [
        F.max_by(F.struct("capacity", *COUNT_COLUMNS), order).alias("v"),
        F.max_by("station_code", order).alias("code"),
        F.max(order).alias("last"),
    ]


def fill_gaps(buckets: DataFrame) -> DataFrame:
    """Series rows from per-bucket values, adding the missing buckets between a station-day's first and last.

    ``buckets`` has ``station_id``, ``local_date``, ``bucket``, ``v`` (values),
    ``code`` and ``last`` (order of the bucket's latest row).  Gap rows carry
    the previous bucket's capacity and zero counts; ``station_code`` is the
    station-day's latest code.
    """
    day = Window.partitionBy("station_id", "local_date")
    nxt = F.lead("bucket").over(day.orderBy("bucket"))
    gap_starts = F.when(
        nxt - F.col("bucket") > BUCKET_MICROS,
        F.sequence(F.col("bucket") + BUCKET_MICROS, nxt - BUCKET_MICROS, F.lit(BUCKET_MICROS)),
    ).otherwise(F.array().cast("array<bigint>"))
    framed = buckets.select(
        "station_id", "local_date", "bucket", "v",
        F.max_by("code", "last").over(day).alias("station_code"),
        gap_starts.alias("gaps"),
    )
    points = F.concat(
        F.array(F.struct(F.col("bucket").alias("t"), F.lit(False).alias("is_gap"))),
        F.transform("gaps", lambda g: F.struct(g.alias("t"), F.lit(True).alias("is_gap"))),
    )
    exploded = framed.select("station_id", "station_code", "local_date", "v", F.inline(points))
    zero = F.lit(0).cast("bigint")
    return exploded.select(
        "station_id", "station_code", "local_date",
        F.timestamp_micros("t").alias("snapshot_time"),
        F.col("v.capacity").alias("capacity"),
        *[F.when(F.col("is_gap"), zero).otherwise(F.col(f"v.{c}")).alias(c) for c in COUNT_COLUMNS],
        "is_gap",
    )


def daily_series(reduced: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Gap-filled 10-minute series per station and local day.

    ``reduced`` holds de-duplicated snapshot rows.  NULL capacity and counts
    become 0 before bucketing; a bucket takes its latest row (ties to the
    higher ``ingest_seq``); gap rows carry the previous bucket's capacity and
    zero counts; ``station_code`` is the station-day's latest code.
    """
    rows = bucket_rows(reduced, tz)
    # One sort per station-day by (bucket, newest first) finds each bucket's latest row, and the
    # gap-filling window below reuses that partitioning and order: no further exchange or sort.
    newest = Window.partitionBy("station_id", "local_date").orderBy(
        "bucket", F.col("snapshot_time").desc(), F.col("ingest_seq").desc()
    )
    marked = rows.withColumn("_prev_bucket", F.lag("bucket").over(newest))
    latest = marked.where(F.coalesce(F.col("_prev_bucket") != F.col("bucket"), F.lit(True)))
    buckets = latest.select(
        "station_id", "local_date", "bucket",
        F.struct("capacity", *COUNT_COLUMNS).alias("v"),
        F.col("station_code").alias("code"),
        F.struct("snapshot_time", "ingest_seq").alias("last"),
    )
    return fill_gaps(buckets)


def time_of_day_profile(reduced: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per station and local 10-minute slot: weekday and weekend statistics of available bikes.

    Raw rows, no bucketing or filling.  Per side: mean and sample standard
    deviation rounded to one decimal (halves to even), min, max and the
    count of non-null values.  A side without rows in the slot is all NULL.
    One conditional aggregate computes both sides in a single pass.
    """
    rows = reduced.select(
        "station_id", "station_code", "snapshot_time", "ingest_seq", "bikes_available",
        time_of_day_label("snapshot_time", tz).alias("time_of_day"),
        (local_weekday("snapshot_time", tz) >= 5).alias("_weekend"),
    )
    aggs = []
    for side, is_weekend in (("weekday", False), ("weekend", True)):
        on = F.col("_weekend") == F.lit(is_weekend)
        bikes = F.when(on, F.col("bikes_available").cast("double"))
        has_rows = F.max(on.cast("int")) == 1
        aggs += [
            rint1(F.avg(bikes)).alias(f"avg_bikes_{side}"),
            rint1(F.stddev_samp(bikes)).alias(f"std_bikes_{side}"),
            F.min(bikes).alias(f"min_bikes_{side}"),
            F.max(bikes).alias(f"max_bikes_{side}"),
            F.when(has_rows, F.count(bikes)).alias(f"sample_count_{side}"),
        ]
    order = F.struct("snapshot_time", "ingest_seq")
    slots = rows.groupBy("station_id", "time_of_day").agg(
        *aggs, F.max_by("station_code", order).alias("_code"), F.max(order).alias("_last")
    )
    station = Window.partitionBy("station_id")
    return slots.select(
        "station_id", F.max_by("_code", "_last").over(station).alias("station_code"), "time_of_day",
        *[c for c in slots.columns if c.endswith("_weekday")],
        *[c for c in slots.columns if c.endswith("_weekend")],
    )
