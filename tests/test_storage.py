"""Storage jobs: reference SQL for ingest, idempotence of compaction, ingest and migration."""

import os
import tempfile

import pytest

from tests.compare import assert_same, assert_same_frames
from velostat.operators.ingest import build_snapshots, stored_snapshots, upsert_snapshots
from velostat.plans import storage as S
from velostat.plans import storage_sql as Q
from velostat.sources.store import read_store, store_view
from velostat.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_reference(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(S.ingest_feed_snapshots(spark, d), d, Q.INGEST_FEED_SNAPSHOTS_SQL)


def test_replayed_ingest_and_recompaction_change_nothing(spark, odd):
    scratch = tempfile.mkdtemp(prefix="store-")
    store = os.path.join(scratch, "store")
    S.compact_snapshots(read_table(spark, odd, "snapshots"), store)
    rows = build_snapshots(read_table(spark, odd, "status_docs"), read_table(spark, odd, "info_docs"))
    upsert_snapshots(spark, rows, store, os.path.join(scratch, "stage1"))
    current = stored_snapshots(spark, store)
    first = spark.createDataFrame(current.collect(), current.schema)
    upsert_snapshots(spark, rows, store, os.path.join(scratch, "stage2"))
    assert_same_frames(stored_snapshots(spark, store), first)
    again = os.path.join(scratch, "again")
    S.compact_snapshots(read_store(spark, store).drop("year", "month", "local_date"), again)
    assert_same_frames(store_view(read_store(spark, again)), first)


def test_migration_is_repeatable_and_counts_rows(spark, odd):
    scratch = tempfile.mkdtemp(prefix="migrate-")
    legacy, info = read_table(spark, odd, "legacy_snapshots"), read_table(spark, odd, "info_docs")
    a = S.migrate_legacy(legacy, info, os.path.join(scratch, "a"))
    b = S.migrate_legacy(legacy, info, os.path.join(scratch, "b"))
    assert_same_frames(a.table, b.table)
    counts = a.counts.collect()[0]
    assert counts.rows_migrated + counts.rows_skipped_unknown_station + counts.rows_skipped_null_code == legacy.count()
    assert counts.rows_skipped_unknown_station > 0
    assert not S.is_legacy_schema(read_table(spark, odd, "snapshots").columns)
    assert S.is_legacy_schema(legacy.columns)


def test_store_day_reads_prune_partitions(spark, sf001):
    from tests.test_plans import plan
    from velostat.sources.store import read_days

    store = os.path.join(tempfile.mkdtemp(prefix="days-"), "store")
    S.compact_snapshots(read_table(spark, sf001, "snapshots"), store)
    days = read_days(spark, store, "2025-02-08", "2025-02-09")
    assert "PartitionFilters: [isnotnull(local_date" in plan(days)
    got = {r.local_date.isoformat() for r in days.select("local_date").distinct().collect()}
    assert got == {"2025-02-08", "2025-02-09"}
    full = store_view(read_store(spark, store)).where("local_date between '2025-02-08' and '2025-02-09'")
    assert_same_frames(days, full)
