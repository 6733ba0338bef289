import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from velostat.plans import forecast as P
from velostat.plans import reports as R
from velostat.plans import reports_sql as Q
from velostat.plans import storage as S

CASES = [
    (R.capture_rate, Q.CAPTURE_RATE_SQL),
    (R.snapshot_quality_report, Q.SNAPSHOT_QUALITY_REPORT_SQL),
    (R.snapshots_in_days, Q.SNAPSHOTS_IN_DAYS_SQL),
    (R.station_service_outages, Q.STATION_SERVICE_OUTAGES_SQL),
    (R.enrich_request_log, Q.ENRICH_REQUEST_LOG_SQL),
    (R.request_latency_daily, Q.REQUEST_LATENCY_DAILY_SQL),
    (R.endpoint_daily_stats, Q.ENDPOINT_DAILY_STATS_SQL),
    (R.top_requested_stations, Q.TOP_REQUESTED_STATIONS_SQL),
    (R.top_clients_daily, Q.TOP_CLIENTS_DAILY_SQL),
    (R.validate_feedback, Q.VALIDATE_FEEDBACK_SQL),
    (P.calendar_features, Q.CALENDAR_FEATURES_SQL),
    (S.compact_snapshot_days, Q.COMPACT_SNAPSHOT_DAYS_SQL),
    (S.store_request_log, Q.STORE_REQUEST_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_distinct_clients_estimate_within_five_percent(spark, sf001):
    est = R.distinct_clients_daily_approx(spark, sf001)
    log = R.enrich_request_log(spark, sf001)
    exact = log.groupBy(F.to_date(F.from_utc_timestamp("timestamp", "America/Mexico_City")).alias("local_date")).agg(
        F.count_distinct("client_ip").alias("exact"), F.count("*").alias("n")
    )
    rows = est.join(exact, "local_date").collect()
    assert rows
    for r in rows:
        assert r.requests == r.n
        assert abs(r.clients_estimate - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_parsers_match_reference(spark, data_root, folder):
    from velostat.sources import feeds_sql as FQ

    d = f"{data_root}/{folder}"
    assert_same(R.parse_station_information(spark, d), d, FQ.PARSE_STATION_INFORMATION_SQL)
    assert_same(R.parse_station_status(spark, d), d, FQ.PARSE_STATION_STATUS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_queries_match_reference(spark, data_root, folder):
    from velostat.sources import feeds_sql as FQ

    d = f"{data_root}/{folder}"
    assert_same(R.parse_station_status(spark, d), d, FQ.PARSE_STATION_STATUS_SQL)
    assert_same(R.read_status_archive(spark, d), d, FQ.READ_STATUS_ARCHIVE_SQL)
    assert_same(R.recent_readings(spark, d), d, FQ.RECENT_READINGS_SQL)
    assert_same(R.exact_minute_lags(spark, d), d, FQ.EXACT_MINUTE_LAGS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_chain_matches_brute_force_reference(spark, data_root, folder):
    from velostat.plans import forecast_sql as FS

    d = f"{data_root}/{folder}"
    assert_same(P.nearest_lag_join(spark, d), d, FS.NEAREST_LAG_JOIN_SQL)
    assert_same(P.occupancy_lag_features(spark, d), d, FS.OCCUPANCY_LAG_FEATURES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_state_queries_match_reference(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(R.current_feed_state(spark, d), d, Q.CURRENT_FEED_STATE_SQL)
    assert_same(R.list_stations(spark, d), d, Q.LIST_STATIONS_SQL)
    assert_same(R.active_stations(spark, d), d, Q.ACTIVE_STATIONS_SQL)
    assert_same(R.resolve_station_codes(spark, d), d, Q.RESOLVE_STATION_CODES_SQL)
    assert_same(R.station_state(spark, d), d, Q.STATION_STATE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_matches_reference(spark, data_root, folder):
    from velostat.sources import weather_sql as WQ

    d = f"{data_root}/{folder}"
    assert_same(P.parse_current_weather(spark, d), d, WQ.PARSE_CURRENT_WEATHER_SQL)
    assert_same(R.parse_hourly_forecast(spark, d), d, WQ.PARSE_HOURLY_FORECAST_SQL)
    assert_same(P.attach_weather(spark, d), d, WQ.ATTACH_WEATHER_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_chain_matches_reference(spark, data_root, folder):
    from velostat.plans import forecast_sql as FS

    d = f"{data_root}/{folder}"
    assert_same(P.validate_forecast_requests(spark, d), d, FS.VALIDATE_FORECAST_REQUESTS_SQL)
    assert_same(P.attach_station_features(spark, d), d, FS.ATTACH_STATION_FEATURES_SQL)
    assert_same(P.attach_station_activity(spark, d), d, FS.ATTACH_STATION_ACTIVITY_SQL)
    assert_same(P.assemble_features(spark, d), d, FS.ASSEMBLE_FEATURES_SQL)
    assert_same(P.forecast_status(spark, d), d, FS.FORECAST_STATUS_SQL)
    assert_same(P.postprocess(spark, d), d, FS.POSTPROCESS_FORECAST_SQL)
    assert_same(P.no_change_baseline_mae(spark, d), d, FS.NO_CHANGE_BASELINE_MAE_SQL)
