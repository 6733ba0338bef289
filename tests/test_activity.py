"""Flow rates, availability anomalies and call latency against reference SQL and worked examples."""

import datetime as dt

import pytest

from tests.compare import assert_same
from velostat.operators.activity import hourly_flow_rates
from velostat.operators.anomalies import availability_anomalies
from velostat.plans import forecast, forecast_sql, history, history_sql, storage, storage_sql

CASES = [
    (storage.refresh_station_activity, storage_sql.REFRESH_STATION_ACTIVITY_SQL),
    (history.station_availability_anomalies, history_sql.STATION_AVAILABILITY_ANOMALIES_SQL),
    (forecast.forecast_request_latency_by_status, forecast_sql.FORECAST_REQUEST_LATENCY_BY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_flow_rates_average_over_observed_hours(spark):
    start = dt.datetime(2025, 3, 3, 18, tzinfo=dt.timezone.utc)  # Monday noon in Mexico City
    week = dt.timedelta(days=7)
    minute = dt.timedelta(minutes=1)
    rows = [("001", start + i * minute, b) for i, b in enumerate([5, 8, None, 6])]
    rows += [("001", start + week, 4), ("001", start + week + minute, 4), ("002", start, 9)]  # 002: one reading only
    frame = spark.createDataFrame(rows, "station_code string, snapshot_time timestamp, bikes_available long")
    assert [tuple(r) for r in hourly_flow_rates(frame, "America/Mexico_City").collect()] == [("001", 0, 12, 0.5, 2.5)]


def test_a_day_far_from_its_profile_is_an_anomaly(spark):
    monday = dt.datetime(2025, 3, 3, 18, tzinfo=dt.timezone.utc)
    bikes = {0: 9, 1: 10, 2: 11, 3: 30}
    rows = [
        (100 * day + i, monday + dt.timedelta(days=day, minutes=10 * i), "a", "001", b)
        for day, b in bikes.items() for i in range(6)
    ]
    frame = spark.createDataFrame(
        rows, "ingest_seq long, snapshot_time timestamp, station_id string, station_code string, bikes_available long"
    )
    got = {r.local_date.day: (r.buckets_compared, r.buckets_beyond, r.max_deviation, r.is_anomaly)
           for r in availability_anomalies(frame).collect()}
    assert got[3] == got[4] == (0, 0, None, False)  # fewer than two earlier counts
    assert got[6] == (6, 6, 20.0, True)
    assert not any(r.is_anomaly for r in availability_anomalies(frame, min_buckets=7).collect())
