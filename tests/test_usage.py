"""Chances of finding a bike and the effect of rain, against reference SQL and worked examples."""

import datetime as dt

import pytest

from tests.compare import assert_same
from velostat.operators.activity import rain_effect
from velostat.operators.chances import arrival_chances
from velostat.plans import usage, usage_sql

CASES = [
    (usage.chance_of_bike_or_dock, usage_sql.CHANCE_OF_BIKE_OR_DOCK_SQL),
    (usage.rain_effect_on_usage, usage_sql.RAIN_EFFECT_ON_USAGE_SQL),
]
NOON = dt.datetime(2025, 3, 3, 18, tzinfo=dt.timezone.utc)  # a Monday in Mexico City


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_chance_counts_starts_with_the_same_number_of_bikes(spark):
    hours = [(0, 2, 0), (24, 2, 1), (48, 2, 5), (72, 2, None), (96, 2, -1)]
    # Six in the evening is midnight in UTC, so the last start looks into the next UTC day.
    late = dt.timedelta(hours=5, minutes=50)
    rows = []
    for h, before, later in hours:
        start = NOON + dt.timedelta(hours=h) + late
        rows += [("001", start, before, None), ("001", start + dt.timedelta(minutes=23), later, 4)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    found = arrival_chances(spark.createDataFrame(rows, "ingest_seq long, station_code string, snapshot_time timestamp, bikes_available long, docks_available long"))
    assert [tuple(r) for r in found.collect()] == [("001", "bike", 17, 2, 20, 3, 2, 2 / 3)]


def test_rain_effect_compares_mean_turnovers(spark):
    readings, fetches = [], []
    for week, (turnover, rain) in enumerate([(4, 0.0), (6, 0.0), (2, 0.3)]):
        start = NOON + dt.timedelta(weeks=week)
        readings += [("001", start, 10), ("001", start + dt.timedelta(minutes=30), 10 - turnover)]
        fetches += [(start + dt.timedelta(minutes=5), True, rain), (start + dt.timedelta(minutes=9), False, 9.0), (start, True, None)]
    reduced = spark.createDataFrame(readings, "station_code string, snapshot_time timestamp, bikes_available long")
    weather = spark.createDataFrame(fetches, "fetched_at timestamp, fetch_ok boolean, rain double")
    (row,) = rain_effect(reduced, weather).collect()
    assert (row.is_weekend, row.hour, row.dry_hours, row.wet_hours, row.dry_turnover, row.wet_turnover) == (False, 12, 2, 1, 5.0, 2.0)
    assert row.rain_effect == pytest.approx(-0.6)
