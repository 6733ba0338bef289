"""Usage jobs: what riders can expect to find, and what changes how much they ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat import LOCAL_TZ
from velostat.operators.activity import rain_effect
from velostat.operators.chances import arrival_chances
from velostat.operators.snapshots import reduce_snapshots
from velostat.sources.tables import read_table
from velostat.sources.weather import parse_current_weather


def chance_of_bike_or_dock(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """For trip planners: how often a bike or dock was left 20, 40 and 60 minutes after a given count."""
    return arrival_chances(read_table(spark, data_dir, "snapshots"), tz)


def rain_effect_on_usage(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """How much rain changes the bikes that come and go, hour by hour, on weekdays and at weekends."""
    snapshots = read_table(spark, data_dir, "snapshots").select("ingest_seq", "snapshot_time", "station_code", "bikes_available")
    return rain_effect(reduce_snapshots(snapshots), parse_current_weather(read_table(spark, data_dir, "weather_docs")), tz)
