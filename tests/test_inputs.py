"""Inputs stored as folders, missing feature tables, and single clauses of the feed readers; all documents are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from velostat.operators.stations import list_stations
from velostat.plans import storage
from velostat.schemas import TABLES
from velostat.sources.feeds import read_status_archive
from velostat.sources.tables import read_table
from velostat.sources.weather import parse_hourly_forecast
from velostat.streaming import jobs

T = dt.datetime(2025, 3, 1, 12)


def body(*stations):
    return json.dumps({"data": {"stations": list(stations)}})


def test_stream_reads_a_table_of_part_files(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "request_events").limit(500)
    events.repartition(3).write.parquet(str(tmp_path / "request_events.parquet"))
    stored = storage.store_request_log(spark, str(tmp_path))
    streamed = jobs.stream_request_log(spark, str(tmp_path))
    assert streamed.count() == stored.count() > 0
    assert streamed.select(*stored.columns).exceptAll(stored).count() == 0


def test_missing_feature_table_is_empty(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "holidays").count() == 0


def test_absent_station_name_is_null(spark):
    info = spark.createDataFrame([(1, T, body({"station_id": "1"}, {"station_id": "2", "name": ""}))], "doc_id long, fetched_at timestamp, body string")
    listed = list_stations(info, info, T + dt.timedelta(hours=1)).collect()
    assert {r.station_id: r.name for r in listed} == {"1": None, "2": ""}


def test_later_archive_file_replaces_the_minute(spark):
    path = "raw/2025/03/01/20250301_0600/station_status.json"
    docs = [(1, T, path, body({"station_id": "1"}, {"station_id": "2"})), (2, T, path, body({"station_id": "2"})), (3, T, path, "{broken")]
    df = spark.createDataFrame(docs, TABLES["status_docs"])
    assert [r.station_id for r in read_status_archive(df).collect()] == ["2"]


def test_no_forecast_hours_give_no_rows(spark, sf001):
    weather = read_table(spark, sf001, "weather_docs")
    assert parse_hourly_forecast(weather, 0).count() == 0
    assert parse_hourly_forecast(weather, 2).agg(F.max("position")).first()[0] == 2


def test_failed_result_is_reported(spark, sf001, tmp_path):
    (tmp_path / "average").write_text("in the way")
    summary = {r.result: r for r in storage.materialize(spark, sf001, str(tmp_path)).summary.collect()}
    assert summary["average"].stations_failed > 0 and summary["average"].stations_written == 0
    assert summary["yesterday"].stations_failed == 0 and summary["yesterday"].stations_written > 0
