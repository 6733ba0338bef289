"""Jobs without a SQL statement, checked against brute-force Python over the same tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import duckdb
import pytest

from tests.compare import _norm, assert_same, spark_rows
from velostat.plans import reports as R
from velostat.plans import reports_sql as Q
from velostat.operators.stations import current_information
from velostat.plans import storage as S
from velostat.sources.tables import read_table
from velostat.streaming import jobs as SJ

TZ = ZoneInfo("America/Mexico_City")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_info_changes_match_reference(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(R.station_info_changes(spark, d), d, Q.STATION_INFO_CHANGES_SQL)


def _brute_force_limit(events):
    """Admission per row, walking each key's accepted rows in (time, text, thumb) order."""
    keyed = defaultdict(list)
    for i, (t, ip, thumb, text) in enumerate(events):
        if text is not None and len(text) > 250:
            continue
        keyed[ip if ip is not None else "unknown"].append((t, text is not None, text or "", thumb is not None, thumb or "", i))
    decision = {}
    for rows in keyed.values():
        admitted = []
        for t, *_, i in sorted(rows):
            recent = [a for a in admitted if (t - a).total_seconds() < 60]
            decision[i] = len(recent) < 5
            if decision[i]:
                admitted.append(t)
    return decision


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_limit_on_tables_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    events = duckdb.connect().sql(
        f"SELECT received_at, client_ip, thumb, text FROM read_parquet('{d}/feedback_events.parquet')"
    ).fetchall()
    decision = _brute_force_limit(events)
    want = Counter((_norm(events[i][0]), events[i][1], events[i][2], events[i][3], ok) for i, ok in decision.items())
    _, got_rows = spark_rows(R.rate_limit_feedback(spark, d))
    got = Counter((_norm(dt.datetime.fromtimestamp(r[0][1] / 1e6, dt.timezone.utc)), r[1], r[2], r[3], r[4]) for r in got_rows)
    assert got == want


def test_legacy_migration_matches_brute_force(spark, sf001):
    con = duckdb.connect()
    legacy = con.sql(
        f"SELECT station_id, num_bikes_available, Snapshot_Time, last_reported, row_number() OVER () AS rn FROM read_parquet('{sf001}/legacy_snapshots.parquet')"
    ).fetchall()
    info = read_table(spark, sf001, "info_docs")
    stations = {r.station_id: r.station_code for r in current_information(info, "9999-12-31T00:00:00Z").collect()}
    want = {}
    for sid, bikes, wall, reported, rn in legacy:
        code = stations.get(sid)
        if sid not in stations or code is None:
            continue
        utc = wall.replace(tzinfo=TZ, fold=0).astimezone(dt.timezone.utc)
        key = (utc, code)
        if key not in want or want[key][0] < rn:
            want[key] = (rn, bikes, reported)
    got = {}
    for r in S.migrate_legacy_snapshots(spark, sf001).select("snapshot_time", "station_code", "bikes_available", "last_reported").collect():
        got[(r.snapshot_time.replace(tzinfo=dt.timezone.utc), r.station_code)] = (
            r.bikes_available, None if r.last_reported is None else int(r.last_reported.replace(tzinfo=dt.timezone.utc).timestamp())
        )
    assert got == {k: (v[1], v[2]) for k, v in want.items()}


def test_capture_monitor_stream_matches_batch_count(spark, sf001):
    import json

    docs = duckdb.connect().sql(f"SELECT fetched_at, body FROM read_parquet('{sf001}/status_docs.parquet')").fetchall()
    polls, bad = defaultdict(set), Counter()
    for fetched, body in docs:
        start = fetched.replace(minute=fetched.minute // 10 * 10, second=0, microsecond=0)
        try:
            stations = json.loads(body)["data"]["stations"]
            usable = isinstance(stations, list) and len(stations) > 0
        except (ValueError, KeyError, TypeError):
            usable = False
        if usable:
            polls[start].add(fetched.replace(second=0, microsecond=0))
        else:
            bad[start] += 1
            polls.setdefault(start, set())
    want = {_norm(k): (len(v), bad[k]) for k, v in polls.items()}
    got = {("ts", r[0][1]): (r[1], r[2]) for r in spark_rows(SJ.stream_capture_monitor(spark, sf001))[1]}
    assert got == want


def test_feedback_summary_matches_brute_force(spark, sf001):
    events = duckdb.connect().sql(
        f"SELECT received_at, client_ip, thumb, text FROM read_parquet('{sf001}/feedback_events.parquet')"
    ).fetchall()
    decision = _brute_force_limit(events)
    want = defaultdict(Counter)
    for i, ok in decision.items():
        if not ok:
            continue
        t, _, thumb, text = events[i]
        day = t.astimezone(TZ).date()
        c = want[day]
        c["total"] += 1
        norm = thumb.strip().lower() if thumb is not None else None
        c["thumbs_up" if norm == "up" else "thumbs_down" if norm == "down" else "no_thumb" if thumb is None else "other_thumb"] += 1
        c["with_text"] += int(text is not None and text.strip() != "")
    got = {r.local_date: r for r in R.feedback_daily_summary(spark, sf001).collect()}
    assert set(got) == set(want)
    for day, c in want.items():
        r = got[day]
        assert (r.total, r.thumbs_up, r.thumbs_down, r.other_thumb, r.no_thumb, r.with_text) == (
            c["total"], c["thumbs_up"], c["thumbs_down"], c["other_thumb"], c["no_thumb"], c["with_text"]
        )


def test_materialized_outcomes_match_history(spark, sf001):
    from velostat.plans import history as H

    outcomes = {(r.station_code, r.result): r for r in S.materialize_history(spark, sf001).collect()}
    active = {r.station_code for r in R.active_stations(spark, sf001).collect()}
    assert {code for code, _ in outcomes} == active
    series = {r.station_code: r["count"] for r in H.history_yesterday(spark, sf001).groupBy("station_code").count().collect()}
    profile = {r.station_code: r["count"] for r in H.history_average(spark, sf001).groupBy("station_code").count().collect()}
    for code in active:
        for result, counts in (("yesterday", series), ("average", profile)):
            r = outcomes[(code, result)]
            assert r.rows_written == counts.get(code, 0)
            assert r.outcome == ("written" if r.rows_written > 0 else "no_data")
