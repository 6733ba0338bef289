"""Physical-plan checks: pushed filters, pruned scans, no pairwise joins, Python only where needed."""

import os

import pytest

from velostat.plans import forecast as P
from velostat.plans import history as H
from velostat.plans import reports as R


def plan(df) -> str:
    """The formatted physical plan (full scan schemas and pushed filters included)."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_profile_scan_is_pushed_down_and_pruned(spark, sf001):
    text = plan(H.history_average(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_time), GreaterThanOrEqual(snapshot_time" in text
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "bikes_available" in schema and "latitude" not in schema and "name" not in schema


@pytest.mark.parametrize("job", [P.nearest_lag_join, P.attach_weather, R.exact_minute_lags, H.daily_series_all_days])
def test_as_of_and_sequence_jobs_have_no_pairwise_joins(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize(
    "job", [H.history_average, H.daily_series_all_days, P.forecast_status, R.request_latency_daily, R.snapshot_quality_report]
)
def test_no_python_in_jvm_jobs(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_rate_limit_runs_python_only_in_its_ordered_pass(spark, sf001):
    text = plan(R.rate_limit_feedback(spark, sf001))
    assert "MapInPandas" in text and "BatchEvalPython" not in text


def test_data_folder_comes_from_environment(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))
