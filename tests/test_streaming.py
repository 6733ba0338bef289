"""Streams against their batch jobs, over whole tables and across stops and restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_frames
from velostat.functions.localtime import local_date
from velostat.operators.quality import service_outages
from velostat.operators.series import SERIES_COLUMNS, daily_series
from velostat.operators.snapshots import reduce_snapshots
from velostat.plans import history as H
from velostat.plans import reports as R
from velostat.plans import storage as S
from velostat.sources.tables import read_table
from velostat.schemas import TABLES
from velostat.streaming import jobs as SJ
from velostat.streaming import parts as parts_module


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_equal_batch(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_frames(SJ.stream_series(spark, d), H.daily_series_all_days(spark, d))
    assert_same_frames(SJ.stream_request_log(spark, d), S.store_request_log(spark, d))
    assert_same_frames(SJ.stream_station_outages(spark, d), R.station_service_outages(spark, d))
    assert_same_frames(SJ.stream_current_feed_state(spark, d), R.current_feed_state(spark, d, "9999-01-01T00:00:00Z"))


def test_stream_snapshots_equal_ingest(spark, sf001, monkeypatch):
    monkeypatch.setattr(parts_module, "MERGE_AT", 2)
    assert_same_frames(SJ.stream_snapshots(spark, sf001), S.ingest_feed_snapshots(spark, sf001))


def _land_in_parts(spark, data_dir, name, order_col, parts, folder):
    """Split a table into ``parts`` files by ``order_col`` ranges, as if they had landed one after another."""
    df = read_table(spark, data_dir, name).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_series_stream_resumes_from_checkpoint(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="series-")
    landed = os.path.join(scratch, "landed")
    parts = _land_in_parts(spark, sf001, "snapshots", "ingest_seq", 3, os.path.join(scratch, "parts"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.makedirs(landed)
    for i, p in enumerate(parts):
        # Each run sees one more landed file, then stops; the next run resumes from the checkpoint.
        os.symlink(p, os.path.join(landed, f"batch{i}"))
        stream = spark.readStream.schema(read_table(spark, sf001, "snapshots").schema).option("recursiveFileLookup", "true").parquet(landed)
        SJ.start_series(stream, out, ckpt)
    assert_same_frames(SJ.read_series(spark, out), H.daily_series_all_days(spark, sf001))


def test_resent_keys_move_between_stations(spark, monkeypatch):
    """A re-sent key retracts what it changed earlier, also for another station, over restarts and merged parts."""
    monkeypatch.setattr(parts_module, "MERGE_AT", 2)
    scratch = tempfile.mkdtemp(prefix="resent-")
    landed, out, ckpt = (os.path.join(scratch, n) for n in ("landed", "out", "ckpt"))
    at = lambda minute: dt.datetime(2025, 2, 3, 18, minute, tzinfo=dt.timezone.utc)
    # Made-up readings; three stations share the empty code, as some do in real feeds.
    arrivals = [
        [(at(1), "a", "", 5), (at(2), "b", "", 6), (at(31), "a", "", 7)],
        [(at(1), "b", "", 8), (at(1), "c", "", 9)],
        [(at(31), "c", "", 1), (at(2), "b", "007", 2)],
        [(at(2), "a", "", 3)],
        [(at(12), "c", "", 4), (at(1), "a", "", None)],
    ]
    schema = TABLES["snapshots"]
    rows, n = [], 0
    for file, some in enumerate(arrivals):
        for time, station, code, bikes in some:
            rows.append({"ingest_seq": n, "snapshot_time": time, "station_id": station, "station_code": code, "capacity": 10, "bikes_available": bikes})
            n += 1
        batch = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows[-len(some):]], schema)
        batch.coalesce(1).write.parquet(f"{landed}/file={file}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landed)
        SJ.start_series(stream, out, ckpt)
        so_far = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landed)
        assert_same_frames(SJ.read_series(spark, out), daily_series(reduce_snapshots(so_far)).select(*SERIES_COLUMNS))


def test_outage_stream_resumes_and_replay_is_idempotent(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="outages-")
    landed = os.path.join(scratch, "landed")
    parts = _land_in_parts(spark, sf001, "snapshots", "ingest_seq", 2, os.path.join(scratch, "parts"))
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    os.makedirs(landed)
    schema = read_table(spark, sf001, "snapshots").schema
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(landed, f"batch{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landed)
        SJ.start_reading_store(stream, store, ckpt)
    want = service_outages(reduce_snapshots(read_table(spark, sf001, "snapshots")))
    assert_same_frames(SJ.read_outages(spark, store), want)
    # A batch applied again changes nothing, whether it is known as processed or not.
    again = spark.read.parquet(parts[-1]).withColumn("local_date", local_date("snapshot_time", "America/Mexico_City"))
    readings = SJ.read_readings(spark, store).collect()
    for batch in (1, 99):
        SJ.append_readings(spark, store, again, batch)
        assert sorted(SJ.read_readings(spark, store).collect(), key=str) == sorted(readings, key=str)
    assert_same_frames(SJ.read_outages(spark, store), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feedback_stream_equals_batch_store(spark, data_root, folder):
    from velostat.streaming.feedback import stream_feedback

    d = f"{data_root}/{folder}"
    assert_same_frames(stream_feedback(spark, d), S.store_feedback(spark, d))


def test_feedback_stream_late_rows_across_restarts(spark, sf001, monkeypatch):
    from velostat.streaming.feedback import flush_undecided, read_feedback, start_feedback

    monkeypatch.setattr(parts_module, "MERGE_AT", 2)
    scratch = tempfile.mkdtemp(prefix="feedback-")
    events = read_table(spark, sf001, "feedback_events")
    # Land the rows in three files in stored order, so late rows arrive after newer ones.
    parts = _land_in_parts(spark, sf001, "feedback_events", F.monotonically_increasing_id(), 3, os.path.join(scratch, "parts"))
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(landed, f"batch{i}"))
        stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").parquet(landed)
        start_feedback(stream, table, ckpt)
        # Between a run and its flush, rows shown for the time being and final ones must not overlap.
        landed_so_far = spark.read.schema(events.schema).option("recursiveFileLookup", "true").parquet(landed)
        sent = Counter(tuple(r) for r in landed_so_far.select("received_at", "thumb", "text").collect())
        shown = Counter(tuple(r)[:3] for r in read_feedback(spark, table).collect())
        assert not shown - sent and (i == 0 or sum(shown.values()) > 20)
        flush_undecided(spark, landed_so_far, table, ckpt)
    ips = {r.client_ip for r in events.select("client_ip").distinct().collect() if r.client_ip}
    written = [open(os.path.join(d, f), "rb").read() for root in (table, ckpt) for d, _, files in os.walk(root) for f in files]
    assert written and not any(ip.encode() in data for ip in ips for data in written)
    assert_same_frames(read_feedback(spark, table), S.store_feedback(spark, sf001))


def test_capture_monitor_resumes_with_late_documents(spark, sf001):
    from velostat.streaming.common import latest_versions

    scratch = tempfile.mkdtemp(prefix="capture-")
    # Land the documents in doc_id order (some are late in fetch time) over three runs.
    parts = _land_in_parts(spark, sf001, "status_docs", "doc_id", 3, os.path.join(scratch, "parts"))
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = read_table(spark, sf001, "status_docs").schema
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(landed, f"batch{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landed)
        SJ.start_capture_monitor(stream, out, ckpt)
    assert_same_frames(latest_versions(spark, out, ["window_start"]), SJ.stream_capture_monitor(spark, sf001))


def test_request_log_and_endpoint_streams_resume_exactly_once(spark, sf001):
    from velostat.streaming.common import latest_versions

    scratch = tempfile.mkdtemp(prefix="requests-")
    events = read_table(spark, sf001, "request_events")
    # Land the events in their stored order over three runs.
    parts = _land_in_parts(spark, sf001, "request_events", F.monotonically_increasing_id(), 3, os.path.join(scratch, "parts"))
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)
    table, stats = os.path.join(scratch, "table"), os.path.join(scratch, "stats")
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(landed, f"batch{i}"))
        stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").parquet(landed)
        SJ.start_request_log(stream, table, os.path.join(scratch, "ckpt-log"))
        SJ.start_endpoint_stats(stream, stats, os.path.join(scratch, "ckpt-stats"))
    stored = spark.read.parquet(table).select(*S.store_request_log(spark, sf001).columns)
    assert_same_frames(stored, S.store_request_log(spark, sf001))
    resumed = latest_versions(spark, stats, ["window_start", "route"]).select("window_start", "route", "requests", "server_errors")
    single = SJ.stream_endpoint_stats(spark, sf001).select("window_start", "route", "requests", "server_errors")
    assert_same_frames(resumed, single)


def test_feed_state_stream_ignores_older_documents_landing_later(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="feedstate-")
    info_parts = _land_in_parts(spark, sf001, "info_docs", F.col("fetched_at").desc(), 2, os.path.join(scratch, "info"))
    status_parts = _land_in_parts(spark, sf001, "status_docs", F.col("fetched_at").desc(), 2, os.path.join(scratch, "status"))
    info_landed, status_landed = os.path.join(scratch, "li"), os.path.join(scratch, "ls")
    os.makedirs(info_landed)
    os.makedirs(status_landed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(2):
        # Newest documents land first; the older ones that land afterwards must change nothing.
        os.symlink(info_parts[i], os.path.join(info_landed, f"batch{i}"))
        os.symlink(status_parts[i], os.path.join(status_landed, f"batch{i}"))
        info = spark.readStream.schema(read_table(spark, sf001, "info_docs").schema).option("recursiveFileLookup", "true").parquet(info_landed)
        status = spark.readStream.schema(read_table(spark, sf001, "status_docs").schema).option("recursiveFileLookup", "true").parquet(status_landed)
        SJ.start_feed_state(info, status, out, ckpt)
    assert_same_frames(SJ.read_feed_state(spark, out), R.current_feed_state(spark, sf001, "9999-01-01T00:00:00Z"))
