"""Feed, archive, log, feedback and quality jobs over a data folder.

Each function reads the tables it needs with their declared schemas and
returns one DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import wall_to_instant
from velostat.functions.params import DEFAULT_AS_OF
from velostat.operators import archive as AR
from velostat.operators import feedback as FB
from velostat.operators import logs as LG
from velostat.operators import quality as QA
from velostat.operators import stations as ST
from velostat.operators.snapshots import reduce_snapshots, snapshots_in_days as _snapshots_in_days
from velostat.sources import feeds as FD
from velostat.sources.tables import read_table
from velostat.sources.weather import parse_hourly_forecast as _parse_hourly_forecast


def parse_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per information document and station."""
    return FD.parse_station_information(read_table(spark, data_dir, "info_docs"))


def parse_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status document and station, defaults and epoch conversion applied."""
    return FD.parse_station_status(read_table(spark, data_dir, "status_docs"))


def read_status_archive(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Archive readings timed by the local minute in each file's path."""
    return FD.read_status_archive(read_table(spark, data_dir, "status_docs"), tz)


def recent_readings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Every station's archived readings of the ``hours`` before ``as_of``."""
    return AR.recent_readings(read_status_archive(spark, data_dir), as_of, hours)


def exact_minute_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-minute bike lags of every archived reading."""
    return AR.exact_minute_lags(read_status_archive(spark, data_dir))


def current_feed_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each station's current information and status as of ``as_of``."""
    return ST.current_feed_state(read_table(spark, data_dir, "info_docs"), read_table(spark, data_dir, "status_docs"), as_of)


def list_stations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stations of the current information feed with current bikes and docks."""
    return ST.list_stations(read_table(spark, data_dir, "info_docs"), read_table(spark, data_dir, "status_docs"), as_of)


def active_stations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stations the nightly jobs work on."""
    return ST.active_stations(read_table(spark, data_dir, "info_docs"), read_table(spark, data_dir, "status_docs"), as_of)


def resolve_station_codes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every distinct requested station code resolved to a feed station."""
    return ST.resolve_station_codes(read_table(spark, data_dir, "forecast_requests"), read_table(spark, data_dir, "info_docs"), as_of)


def station_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current information and status of every distinct requested station code."""
    return ST.station_state(
        read_table(spark, data_dir, "forecast_requests"), read_table(spark, data_dir, "info_docs"),
        read_table(spark, data_dir, "status_docs"), as_of,
    )


def parse_hourly_forecast(spark: SparkSession, data_dir: str, hours: int = 2, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly weather forecast rows for the first ``hours`` hours of every successful fetch."""
    return _parse_hourly_forecast(read_table(spark, data_dir, "weather_docs"), hours, tz)


def legacy_wall_times(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Every distinct legacy wall-clock time and the UTC instant it stands for."""
    legacy = read_table(spark, data_dir, "legacy_snapshots").select("Snapshot_Time").distinct()
    return legacy.select(F.col("Snapshot_Time").alias("wall_time"), wall_to_instant("Snapshot_Time", tz).alias("snapshot_time"))


def snapshots_in_days(spark: SparkSession, data_dir: str, first_day="2025-02-08", last_day="2025-03-09", tz: str = LOCAL_TZ) -> DataFrame:
    """Stored snapshot rows of local days ``first_day`` through ``last_day``, as stored."""
    return _snapshots_in_days(read_table(spark, data_dir, "snapshots"), first_day, last_day, tz)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.enrich_request_log(read_table(spark, data_dir, "request_events"))


def enrich_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-log rows of every logged API request."""
    return _log(spark, data_dir)


def request_latency_daily(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Exact response-time percentiles per local day."""
    return LG.latency_daily(_log(spark, data_dir), tz)


def request_latency_hourly_approx(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Approximate 95th-percentile response time per local hour and route."""
    return LG.latency_hourly_approx(_log(spark, data_dir), tz)


def endpoint_daily_stats(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Traffic and error counts per local day, method and route."""
    return LG.endpoint_daily_stats(_log(spark, data_dir), tz)


def top_requested_stations(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """The ten most requested station codes per local day."""
    return LG.top_requested_stations(_log(spark, data_dir), 10, tz)


def top_clients_daily(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """The five busiest client addresses per local day."""
    return LG.top_clients_daily(_log(spark, data_dir), 5, tz)


def distinct_clients_daily_approx(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Estimated distinct client addresses per local day."""
    return LG.distinct_clients_daily_approx(_log(spark, data_dir), tz)


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feedback submission with its validation outcome."""
    return FB.validate_feedback(read_table(spark, data_dir, "feedback_events"))


def rate_limit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid feedback submission with its rate-limit decision."""
    return FB.rate_limit_feedback(read_table(spark, data_dir, "feedback_events"))


def feedback_daily_summary(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Daily summary of the stored feedback."""
    return FB.feedback_daily_summary(FB.stored_feedback_rows(read_table(spark, data_dir, "feedback_events"), tz))


def capture_rate(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Share of expected one-minute polls captured per local day."""
    return QA.capture_rate(read_table(spark, data_dir, "snapshots").select("snapshot_time"), tz)


def snapshot_quality_report(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per-day dirtiness of the stored snapshots."""
    return QA.snapshot_quality_report(read_table(spark, data_dir, "snapshots"), tz)


def station_service_outages(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Periods in which each station stopped renting bikes."""
    snaps = read_table(spark, data_dir, "snapshots").select("snapshot_time", "station_code", "ingest_seq", "is_renting")
    return QA.service_outages(reduce_snapshots(snaps), tz)


def station_info_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each station's published attributes."""
    return QA.station_info_changes(read_table(spark, data_dir, "info_docs"))
