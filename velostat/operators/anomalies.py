"""Station-days that depart from the station's usual time-of-day profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_MINUTE, local_date, time_of_day_label, truncate_micros, weekday_of_date

#: Deviations this close to the threshold count as equal to it.
_EPSILON = 1e-9


def availability_anomalies(
    reduced: DataFrame, days: int = 30, threshold: float = 3.0, min_buckets: int = 6, tz: str = LOCAL_TZ
) -> DataFrame:
    """Per station and local day, how many 10-minute buckets lie beyond ``threshold`` standard deviations.

    A bucket's latest count is compared with all counts of the same station,
    time of day and day type (weekday or weekend) in the ``days`` days before.
    Readings are first summed per bucket; the profile is a running window over
    those sums, so no reading is visited once per day that looks back on it.
    The sums are whole numbers, so equal counts give a deviation of exactly 0
    and the bucket isn't compared.  A day with ``min_buckets`` buckets beyond
    the threshold is an anomaly.
    """
    bikes, order = F.col("bikes_available"), F.struct("snapshot_time", "ingest_seq")
    buckets = (
        reduced.withColumn("local_date", local_date("snapshot_time", tz))
        .groupBy("station_id", "local_date", truncate_micros("snapshot_time", 10 * MICROS_PER_MINUTE).alias("_bucket"))
        .agg(
            F.count(bikes).alias("_n"), F.sum(bikes).alias("_sum"), F.sum(bikes * bikes).alias("_squares"),
            F.max_by(F.struct("station_code", "bikes_available"), order).alias("_latest"), F.max(order).alias("_last"),
        )
    )
    profile = (
        Window.partitionBy("station_id", "_slot", "_weekend").orderBy(F.unix_date("local_date")).rangeBetween(-days, -1)
    )
    compared = buckets.withColumn("_slot", time_of_day_label("_bucket", tz)).withColumn(
        "_weekend", weekday_of_date("local_date") >= 5
    ).select(
        "station_id", "local_date", "_latest", "_last",
        F.sum("_n").over(profile).alias("n"), F.sum("_sum").over(profile).alias("s"), F.sum("_squares").over(profile).alias("q"),
    )
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    spread = F.when((n > 1) & (n * q > s * s), F.sqrt((n * q - s * s) / (n * (n - 1))))
    deviation = F.abs(F.col("_latest.bikes_available") - s / n) / spread
    beyond = F.count_if(F.col("_deviation") > threshold + _EPSILON)
    return compared.withColumn("_deviation", F.when(n > 0, deviation)).groupBy("station_id", "local_date").agg(
        F.max_by("_latest.station_code", "_last").alias("station_code"),
        F.count("_deviation").alias("buckets_compared"),
        beyond.alias("buckets_beyond"),
        F.max("_deviation").alias("max_deviation"),
        (beyond >= min_buckets).alias("is_anomaly"),
    ).select("station_id", "station_code", "local_date", "buckets_compared", "buckets_beyond", "max_deviation", "is_anomaly")
