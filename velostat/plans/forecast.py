"""Forecast jobs: request validation, lag features, feature vectors, status and forecasts.

A ``ForecastInputs`` object holds the DataFrames one job shares: the
validated requests, their resolution against the information feed, the lag
matches and the feature frame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_MINUTE, MICROS_PER_SECOND, local_date
from velostat.operators import features as FT
from velostat.operators.forecast import HORIZONS, STATUS_CODES, occupancy_to_bikes, postprocess_forecast, stand_in_models
from velostat.operators.quantiles import exact_percentiles
from velostat.operators.requests import validate_forecast_requests as _validate
from velostat.session import staged
from velostat.sources.tables import read_table
from velostat.sources.weather import parse_current_weather as _parse_current_weather


class ForecastInputs:
    """The shared DataFrames of one forecast job over a data folder.

    Each request stays one wide row from validation to forecast.  Requests are
    written once after their codes are resolved, and so are the days that each
    station has data for; every input table is read at most twice.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ):
        self.spark, self.data_dir, self.tz = spark, data_dir, tz

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("forecast_requests")

    @cached_property
    def validated(self) -> DataFrame:
        return _validate(self.requests)

    @cached_property
    def observations(self) -> DataFrame:
        return _parse_current_weather(self.table("weather_docs")).where(F.col("fetch_ok"))

    @cached_property
    def resolved(self) -> DataFrame:
        """Every request with the station its code resolves to at ``received_at`` (NULL if none)."""
        req = self.validated.withColumnRenamed("station_code", "requested_code")
        return staged(FT.resolve_at_request_time(req, self.table("info_docs")), "forecast-requests")

    def matches(self, offsets: list[int]) -> DataFrame:
        """The stored snapshot nearest to each resolved request less each offset; only the time they span is read."""
        first, last = self.resolved.agg(F.min("received_at"), F.max("received_at")).select(
            F.unix_micros("min(received_at)"), F.unix_micros("max(received_at)")
        ).first()
        reach = FT.MATCH_TOLERANCE_SECONDS * MICROS_PER_SECOND
        since, until = (first or 0) - max(offsets) * MICROS_PER_MINUTE - reach, (last or 0) - min(offsets) * MICROS_PER_MINUTE + reach
        near = F.col("snapshot_time").between(F.timestamp_micros(F.lit(since)), F.timestamp_micros(F.lit(until)))
        rows = self.table("snapshots").select("ingest_seq", "snapshot_time", "station_code", "bikes_available", "capacity").where(near)
        return FT.nearest_lag_join(self.resolved.where(F.col("station_code").isNotNull()), rows, offsets, "ingest_seq")

    @cached_property
    def lags(self) -> DataFrame:
        return self.matches(FT.LAG_OFFSETS)

    @cached_property
    def lag_features(self) -> DataFrame:
        return FT.occupancy_lag_features(self.lags)

    @cached_property
    def lag_frame(self) -> DataFrame:
        """Resolved requests with their lag status, lags, trends and model capacity."""
        return self.resolved.join(self.lag_features, "request_id")

    @cached_property
    def feature_frame(self) -> DataFrame:
        """``lag_frame`` with calendar, station and activity features and the assembled vector."""
        return attach_features(self.lag_frame, self.table, self.tz)

    @cached_property
    def status_frame(self) -> DataFrame:
        """Forecast status of every valid request whose code resolves, with its features.

        Checks, in order: no snapshot of any station on the local day or the
        day before; none of this station on those days; no usable current
        lag; a NULL or NaN feature.
        """
        day = local_date("snapshot_time", self.tz)
        seen = self.table("snapshots").select("station_code", day.alias("_day")).distinct()
        # A day with data also serves requests of the day after.
        days = staged(seen.select("station_code", F.explode(F.array("_day", F.date_add("_day", 1))).alias("_day")).distinct(), "station-days")
        mine = days.withColumn("_mine", F.lit(True))
        any_station = days.select("_day").distinct().withColumn("_any", F.lit(True))
        frame = self.feature_frame.where(F.col("reject_reason").isNull()).withColumn("_day", local_date("received_at", self.tz))
        joined = frame.join(any_station, "_day", "left").join(mine, ["station_code", "_day"], "left")
        status = (
            F.when(F.col("_any").isNull(), "INSUFFICIENT_DATA")
            .when(F.col("_mine").isNull(), "STATION_NOT_FOUND")
            .when(F.col("status") == "INSUFFICIENT_DATA", "INSUFFICIENT_DATA")
            .when(F.col("feature_status") == "INVALID_FEATURES", "INVALID_FEATURES")
            .otherwise("SUCCESS")
        )
        code = F.create_map(*[x for k, v in STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
        return (
            joined.withColumn("forecast_status", status)
            .withColumn("status_code", F.element_at(code, F.col("forecast_status")).cast("int"))
            .drop("_any", "_mine", "_day")
        )

    @cached_property
    def success(self) -> DataFrame:
        return self.status_frame.where(F.col("forecast_status") == "SUCCESS")

    def with_outcomes(self) -> tuple[DataFrame, DataFrame]:
        """Requests with status SUCCESS, and the bikes there really were at each horizon that has a reading.

        Lags and outcomes are matched together, so the snapshots are searched once.
        """
        matches = staged(self.matches([*FT.LAG_OFFSETS, *[-h for h in HORIZONS]]), "forecast-matches")
        self.__dict__["lags"] = matches.where(F.col("offset_minutes") >= 0)
        actual = matches.where((F.col("offset_minutes") < 0) & F.col("matched") & F.col("bikes_available").isNotNull())
        return self.success, actual.select("request_id", (-F.col("offset_minutes")).alias("horizon_minutes"), F.col("bikes_available").alias("actual"))


def attach_features(frame: DataFrame, table: Callable[[str], DataFrame], tz: str = LOCAL_TZ) -> DataFrame:
    """Add calendar, station and activity features to rows with lags, and assemble the vector."""
    frame = FT.calendar_features(frame, table("holidays"), tz=tz)
    frame = FT.attach_station_features(frame, table("station_features"))
    frame = FT.attach_station_activity(frame, table("station_activity"), tz=tz)
    return FT.assemble_features(frame)


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast request with its parsed weather and model, or a reject reason."""
    return ForecastInputs(spark, data_dir).validated


def calendar_features(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Local calendar features of every forecast request time."""
    job = ForecastInputs(spark, data_dir, tz)
    cal = FT.calendar_features(job.requests.select("request_id", "received_at"), job.table("holidays"), tz=tz)
    return cal.select("request_id", "time_sin", "time_cos", "day_sin", "day_cos", "is_weekend", "is_holiday", "is_operating")


def nearest_lag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored snapshot within 5 minutes for every resolved request and lag offset."""
    return ForecastInputs(spark, data_dir).lags


def occupancy_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy, filled lags, trends and model capacity of every resolved request."""
    return ForecastInputs(spark, data_dir).lag_features


def attach_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static station features of every request whose lag features are usable."""
    job = ForecastInputs(spark, data_dir)
    out = FT.attach_station_features(job.lag_frame.where(F.col("status") == "OK"), job.table("station_features"))
    return out.select("request_id", "matched", "capacity_feature", *FT.STATION_FEATURE_COLUMNS)


def attach_station_activity(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Station flow rates for the local weekday and hour of every request whose lag features are usable."""
    job = ForecastInputs(spark, data_dir, tz)
    out = FT.attach_station_activity(job.lag_frame.where(F.col("status") == "OK"), job.table("station_activity"), tz=tz)
    return out.select("request_id", "station_netflow_rate", "station_turnover_rate")


def parse_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current weather variables of every fetch."""
    return _parse_current_weather(read_table(spark, data_dir, "weather_docs"))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather each forecast request uses, and where it came from."""
    job = ForecastInputs(spark, data_dir)
    req = FT.request_weather(job.requests).select("request_id", "received_at", *FT.WEATHER_FIELDS)
    out = FT.attach_weather(req, job.observations)
    return out.select("request_id", "source", *FT.WEATHER_FIELDS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42-value feature vector of every valid request with usable lag features."""
    frame = ForecastInputs(spark, data_dir).feature_frame
    frame = frame.where((F.col("status") == "OK") & F.col("reject_reason").isNull())
    return frame.select("request_id", F.col("feature_status").alias("status"), "features")


def forecast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status code of every valid forecast request whose station code resolves."""
    return ForecastInputs(spark, data_dir).status_frame.select("request_id", "status_code", F.col("forecast_status").alias("status"))


def forecast_request_latency_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response time of all forecast calls per forecast status: count, mean and exact percentiles.

    Calls whose request got no forecast count as ``NO_FORECAST``.  The labelled
    calls are written once, since finding exact percentiles reads them twice.
    """
    status = forecast_status(spark, data_dir).select("request_id", "status")
    took = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000.0
    calls = read_table(spark, data_dir, "forecast_calls").select("request_id", took.alias("response_time_ms"))
    labelled = calls.join(status, "request_id", "left").select(F.coalesce("status", F.lit("NO_FORECAST")).alias("status"), "response_time_ms")
    rows = staged(labelled, "forecast-call-latency")
    percentiles = exact_percentiles(rows, ["status"], "response_time_ms", [0.5, 0.95, 0.99], ["p50_ms", "p95_ms", "p99_ms"])
    means = rows.groupBy("status").agg(F.avg("response_time_ms").alias("avg_ms"))
    return percentiles.join(means, "status").select("status", "n", "avg_ms", "p50_ms", "p95_ms", "p99_ms")


def postprocess(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    """Per-horizon predicted occupancy and bikes for every request with status SUCCESS."""
    frame = ForecastInputs(spark, data_dir).success
    out = postprocess_forecast(frame, models if models is not None else stand_in_models())
    return out.select("request_id", "horizon_minutes", "forecast_time", "occupancy_predicted", "bikes_predicted", "current_bikes")


def no_change_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error in bikes of the no-change forecast, per horizon."""
    frame, actual = ForecastInputs(spark, data_dir).with_outcomes()
    current = frame.select("request_id", occupancy_to_bikes(F.col("ocu"), F.col("capacity")).alias("forecast"))
    per_h = actual.join(current, "request_id").groupBy("horizon_minutes").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae")
    )
    horizons = spark.createDataFrame([(h,) for h in HORIZONS], "horizon_minutes int")
    return horizons.join(per_h, "horizon_minutes", "left").select(
        "horizon_minutes", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae"
    )
