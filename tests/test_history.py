import pytest

from tests.compare import assert_same
from velostat.plans import history as H
from velostat.plans import history_sql as Q

CASES = [
    (H.history_average, Q.HISTORY_AVERAGE_SQL),
    (H.daily_series_all_days, Q.DAILY_SERIES_ALL_DAYS_SQL),
    (H.history_today, Q.HISTORY_TODAY_SQL),
    (H.history_yesterday, Q.HISTORY_YESTERDAY_SQL),
    (H.latest_available_day, Q.LATEST_AVAILABLE_DAY_SQL),
    (H.station_empty_full_buckets, Q.STATION_EMPTY_FULL_BUCKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_history_for_typed_codes(spark, sf001):
    from tests.compare import assert_same_frames

    # "1" is typed without padding and resolves to "001"; "99999" resolves to nothing.
    only = H.history_today(spark, sf001, codes=["1", "99999"])
    full = H.history_today(spark, sf001)
    ids = {r.station_id for r in only.select("station_id").distinct().collect()}
    assert ids == {r.station_id for r in full.where("station_code = '001'").select("station_id").distinct().collect()}
    assert_same_frames(only, full.where(full.station_id.isin(*ids)))
