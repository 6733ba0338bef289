"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velostat.operators import features as FT
from velostat.operators import feedback as FB
from velostat.operators import forecast as FC
from velostat.operators import series as SR
from velostat.operators import stations as STN
from velostat.functions.localtime import wall_to_instant
from velostat.sources import feeds as FD

UTC = dt.timezone.utc
SNAP_SCHEMA = (
    "ingest_seq bigint, snapshot_time timestamp, station_id string, station_code string, capacity bigint, "
    "bikes_available bigint, bikes_disabled bigint, docks_available bigint, docks_disabled bigint"
)


def local(h, m, s=0, day=15):
    """A local time on 2024-01-<day> (UTC-6) as a UTC instant."""
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC) + dt.timedelta(hours=6)


def test_series_buckets_and_gaps(spark):
    rows = [(8, 1, 20, 5), (8, 9, 20, 7), (8, 30, 22, None), (8, 41, None, 3), (9, 0, 22, 4)]
    df = spark.createDataFrame(
        [(i, local(h, m), "1", "001", cap, b, 0, 0, 0) for i, (h, m, cap, b) in enumerate(rows)], SNAP_SCHEMA
    )
    out = SR.daily_series(df).orderBy("snapshot_time").collect()
    got = [(r.snapshot_time.replace(tzinfo=None), r.capacity, r.bikes_available, r.is_gap) for r in out]
    want = [(8, 0, 20, 7, False), (8, 10, 20, 0, True), (8, 20, 20, 0, True), (8, 30, 22, 0, False),
            (8, 40, 0, 3, False), (8, 50, 0, 0, True), (9, 0, 22, 4, False)]
    assert got == [(local(h, m).replace(tzinfo=None), c, b, g) for h, m, c, b, g in want]


def test_profile_weekday_and_weekend(spark):
    # 2024-01-15 is a Monday, 2024-01-13 a Saturday.
    rows = [(local(8, 1), 2), (local(8, 2), 4), (local(8, 3), 9), (local(8, 4), None), (local(8, 12, day=13), 6)]
    df = spark.createDataFrame(
        [(i, t, "1", "001", 20, b, 0, 0, 0) for i, (t, b) in enumerate(rows)], SNAP_SCHEMA
    )
    out = {r.time_of_day: r for r in SR.time_of_day_profile(df).collect()}
    a = out["08:00:00"]
    assert (a.avg_bikes_weekday, a.std_bikes_weekday, a.min_bikes_weekday, a.max_bikes_weekday, a.sample_count_weekday) == (5.0, 3.6, 2.0, 9.0, 3)
    assert a.avg_bikes_weekend is None and a.sample_count_weekend is None
    b = out["08:10:00"]
    assert (b.avg_bikes_weekend, b.std_bikes_weekend, b.sample_count_weekend) == (6.0, None, 1)
    assert b.sample_count_weekday is None


def test_code_resolution_forms(spark):
    index = spark.createDataFrame(
        [(1, "a", "001", 0), (1, "b", "7", 1), (1, "c", "0", 2), (1, "d", "123", 3)], "_doc int, station_id string, station_code string, pos int"
    )
    idx = STN.code_index(index, ["_doc"])
    asked = spark.createDataFrame([(c, 1) for c in ["1", "007", "000", "1234", "0001", " 7"]], "code string, _doc int")
    got = {r.code: r.station_code for r in STN.resolve_codes(asked, "code", idx, ["_doc"]).collect()}
    assert got == {"1": "001", "007": "7", "000": "0", "1234": None, "0001": None, " 7": None}


def _lag_case(spark, bikes_1055=4):
    snaps = [(local(12, 0), 10), (local(11, 48), 8), (local(11, 52), 12), (local(10, 55), bikes_1055), (local(9, 54, 59), 2)]
    rows = spark.createDataFrame(
        [(i, t, "1", "001", 20, b, 0, 0, 0) for i, (t, b) in enumerate(snaps)], SNAP_SCHEMA
    )
    req = spark.createDataFrame([(1, local(12, 0), "001")], "request_id bigint, received_at timestamp, station_code string")
    return FT.occupancy_lag_features(FT.nearest_lag_join(req, rows)).collect()[0]


def test_nearest_lags_fill_and_trends(spark):
    r = _lag_case(spark)
    assert r.status == "OK" and r.capacity == 20
    assert [r.ocu, r.ocu_lag_1, r.ocu_lag_2, r.ocu_lag_6, r.ocu_lag_12, r.ocu_lag_138, r.ocu_lag_144] == [0.5, 0.4, 0.4, 0.2, 0.2, 0.2, 0.2]
    assert [round(x, 9) for x in (r.ocu_trend_1, r.ocu_trend_2, r.ocu_trend_6, r.ocu_trend_12)] == [0.1, 0.1, 0.3, 0.3]


def test_matched_null_lag_is_not_filled(spark):
    r = _lag_case(spark, bikes_1055=None)
    assert r.ocu_lag_6 is None and r.ocu_lag_12 is None


def test_nearest_join_matches_brute_force(spark):
    rnd = random.Random(7)
    base = local(12, 0)
    snaps = [(i, base + dt.timedelta(seconds=rnd.randrange(-4000, 4000)), "1", "001", 20, rnd.randrange(0, 21), 0, 0, 0) for i in range(300)]
    snaps = list({s[1]: s for s in snaps}.values())
    rows = spark.createDataFrame(snaps, SNAP_SCHEMA)
    reqs = [(j, base + dt.timedelta(seconds=rnd.randrange(-3000, 3000)), "001") for j in range(40)]
    req = spark.createDataFrame(reqs, "request_id bigint, received_at timestamp, station_code string")
    got = {(r.request_id, r.offset_minutes): (r.snapshot_time, r.bikes_available) for r in FT.nearest_lag_join(req, rows).collect()}
    for rid, t, _ in reqs:
        for off in FT.LAG_OFFSETS:
            target = t - dt.timedelta(minutes=off)
            cands = [(abs((s[1] - target).total_seconds()), s[1], s[5]) for s in snaps if abs((s[1] - target).total_seconds()) <= 300]
            want = (None, None) if not cands else min(cands)[1:]
            g = got[(rid, off)]
            g = (g[0].replace(tzinfo=UTC) if g[0] else None, g[1])
            assert g == want


def test_calendar_examples(spark):
    req = spark.createDataFrame([(1, local(8, 30)), (2, local(18, 0, day=13))], "request_id bigint, received_at timestamp")
    hol = spark.createDataFrame([(dt.date(2024, 1, 13), "x"), (dt.date(2024, 1, 13), "x")], "holiday_date date, kind string")
    out = {r.request_id: r for r in FT.calendar_features(req, hol).collect()}
    a, b = out[1], out[2]
    assert [round(x, 6) for x in (a.time_sin, a.time_cos, a.day_sin, a.day_cos)] == [0.793353, -0.608761, 0.0, 1.0]
    assert [round(x, 6) for x in (b.time_sin, b.time_cos, b.day_sin, b.day_cos)] == [-1.0, 0.0, -0.974928, -0.222521]
    assert (a.is_weekend, a.is_holiday, b.is_weekend, b.is_holiday) == (0.0, 0.0, 1.0, 1.0)


def test_operating_hours_boundaries(spark):
    times = [local(0, 30, 59), local(0, 31, 0), local(4, 59, 59), local(5, 0, 0)]
    req = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "request_id bigint, received_at timestamp")
    hol = spark.createDataFrame([], "holiday_date date, kind string")
    out = sorted((r.request_id, r.is_operating) for r in FT.calendar_features(req, hol).collect())
    assert [x for _, x in out] == [1.0, 0.0, 0.0, 1.0]


def test_postprocess_examples(spark):
    frame = spark.createDataFrame(
        [(1, local(12, 0), 0.5, 20, 0.125, 0.9, -0.9), (2, local(0, 0, day=16), 0.5, 20, 0.1, 0.1, 0.1)],
        "request_id bigint, received_at timestamp, ocu double, capacity bigint, d20 double, d40 double, d60 double",
    )
    models = {20: lambda: F.col("d20"), 40: lambda: F.col("d40"), 60: lambda: F.col("d60")}
    out = {(r.request_id, r.horizon_minutes): r for r in FC.postprocess_forecast(frame, models).collect()}
    assert [out[(1, h)].bikes_predicted for h in (20, 40, 60)] == [12, 20, 0]
    assert out[(1, 20)].current_bikes == 10
    no20 = {20: None, 40: lambda: F.col("d40"), 60: lambda: F.col("d60")}
    late = {(r.request_id, r.horizon_minutes): r for r in FC.postprocess_forecast(frame, no20).collect()}
    assert [late[(2, h)].bikes_predicted for h in (20, 40, 60)] == [10, 0, 0]


def test_wall_clock_repair(spark):
    walls = ["2024-01-15 08:00:00", "2022-07-01 12:00:00", "2022-10-30 01:30:00", "2022-04-03 02:30:00"]
    df = spark.createDataFrame([(w,) for w in walls], "w string").select(F.col("w").cast("timestamp_ntz").alias("w"))
    got = [r.t.replace(tzinfo=None) for r in df.select(wall_to_instant("w", "America/Mexico_City").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 15, 14), dt.datetime(2022, 7, 1, 17), dt.datetime(2022, 10, 30, 6, 30), dt.datetime(2022, 4, 3, 8, 30)]


def test_feedback_text_limit(spark):
    # Made-up feedback texts for the test.
    rows = [("a" * 250,), ("a" * 251,), (None,), ("\U0001F600" * 250,), ("   ",)]
    df = spark.createDataFrame([(dt.datetime(2025, 2, 1, tzinfo=UTC), None, None, t) for (t,) in rows], "received_at timestamp, client_ip string, thumb string, text string")
    got = [(r.accepted, r.reject_reason) for r in FB.validate_feedback(df).collect()]
    assert got == [(True, None), (False, "text_too_long"), (True, None), (True, None), (True, None)]


def _admissions(times):
    admitted, out = [], []
    for t in times:
        recent = [a for a in admitted if t - a < 60]
        ok = len(recent) < 5
        out.append(ok)
        if ok:
            admitted.append(t)
    return out


def test_rate_limit_example(spark):
    secs = [0, 1, 2, 3, 4, 5, 59, 60, 61]
    base = dt.datetime(2025, 2, 1, tzinfo=UTC)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s), "10.0.0.1", None, str(s)) for s in secs], "received_at timestamp, client_ip string, thumb string, text string")
    got = sorted((int(r.text), r.admitted) for r in FB.rate_limit(df).collect())
    assert [s for s, ok in got if ok] == [0, 1, 2, 3, 4, 60, 61]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400)), min_size=1, max_size=60))
def test_rate_limit_matches_brute_force(spark, events):
    base = dt.datetime(2025, 2, 1, tzinfo=UTC)
    rows = [(base + dt.timedelta(seconds=s), None if k == 0 else f"ip{k}", None, f"{i:03d}") for i, (k, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "received_at timestamp, client_ip string, thumb string, text string")
    got = {r.text: r.admitted for r in FB.rate_limit(df, partitions=3).collect()}
    for k in (0, 1, 2):
        mine = sorted(((s, f"{i:03d}") for i, (kk, s) in enumerate(events) if kk == k))
        for (s, text), ok in zip(mine, _admissions([s for s, _ in mine])):
            assert got[text] == ok


def test_status_parse_absent_null_and_booleans(spark):
    # Made-up feed documents for the test, including a truncated one and an empty list.
    body = (
        '{"data":{"stations":['
        '{"station_id":"1","num_docks_available":3,"is_renting":true,"last_reported":0},'
        '{"station_id":"2","num_bikes_available":null,"is_renting":false,"last_reported":1705327200},'
        '{"station_id":"1","num_bikes_available":9,"is_renting":1}]}}'
    )
    docs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 15, 14, 0, 0, 700000, tzinfo=UTC), "p", body), (2, dt.datetime(2024, 1, 15, tzinfo=UTC), "p", '{"data":{"stati'),
         (3, dt.datetime(2024, 1, 15, tzinfo=UTC), "p", '{"data":{"stations":[]}}')],
        "doc_id bigint, fetched_at timestamp, path string, body string",
    )
    out = {r.station_id: r for r in FD.parse_station_status(docs).collect()}
    assert set(out) == {"1", "2"}
    assert (out["1"].bikes_available, out["1"].docks_available, out["1"].is_renting, out["1"].last_reported) == (9, 0, 1, None)
    assert (out["2"].bikes_available, out["2"].is_renting) == (None, 0)
    assert out["2"].last_reported.replace(tzinfo=None) == dt.datetime(2024, 1, 15, 14)
    assert out["1"].snapshot_time.replace(tzinfo=None) == dt.datetime(2024, 1, 15, 14)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from([0.0, 1.0, 1.5, 2.0, 7.25, 100.0, 1e6, -3.0])), min_size=1, max_size=80))
def test_exact_percentiles_match_interpolated_ranks(spark, rows):
    from velostat.operators.quantiles import exact_percentiles

    df = spark.createDataFrame([(g, v) for g, v in rows], "g int, v double")
    out = {r.g: r for r in exact_percentiles(df, ["g"], "v", [0.0, 0.5, 0.95, 1.0], ["p0", "p50", "p95", "p100"]).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        for q, name in [(0.0, "p0"), (0.5, "p50"), (0.95, "p95"), (1.0, "p100")]:
            pos = q * (n - 1)
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            want = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
            assert abs(getattr(out[g], name) - want) < 1e-9
        assert out[g].n == n


def test_top_k_over_slices_equals_full_ranking(spark):
    from velostat.operators.topk import top_k

    rnd = random.Random(3)
    # One group holds most entities, as a busy day would; ties are broken by the entity.
    rows = [(("busy" if i % 10 else "quiet"), f"e{i:04d}", rnd.randrange(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, entity string, n bigint")
    got = {(r.g, r.place): (r.entity, r.n) for r in top_k(df, ["g"], [F.col("n").desc(), F.col("entity").asc()], 7, ["entity"], spread=8).collect()}
    for g in ("busy", "quiet"):
        ranked = sorted(((-n, e) for gg, e, n in rows if gg == g))[:7]
        assert [got[(g, p)] for p in range(1, 8)] == [(e, -negn) for negn, e in ranked]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 4 * 3600)), min_size=1, max_size=80),
       st.lists(st.integers(0, 400), min_size=0, max_size=30))
def test_rate_limit_runs_across_hour_boundaries(spark, events, busy):
    # Rows spread over four hours, plus a burst straddling the 01:00 boundary for key 0.
    base = dt.datetime(2025, 2, 1, tzinfo=UTC)
    pts = list(events) + [(0, 3600 - 200 + s) for s in busy]
    rows = [(base + dt.timedelta(seconds=s), None if k == 0 else "ip1", None, f"{i:03d}") for i, (k, s) in enumerate(pts)]
    df = spark.createDataFrame(rows, "received_at timestamp, client_ip string, thumb string, text string")
    got = {r.text: r.admitted for r in FB.rate_limit(df, partitions=4).collect()}
    for k in (0, 1):
        mine = sorted((s, f"{i:03d}") for i, (kk, s) in enumerate(pts) if kk == k)
        for (s, text), ok in zip(mine, _admissions([s for s, _ in mine])):
            assert got[text] == ok
