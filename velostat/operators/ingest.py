"""Turning landed feed documents into snapshot rows and merging them into the store.

Each status document is matched to the information document current at its
poll time with the hour-bucketed as-of join, then its entries join that
document's stations on ``station_id``.  The merge re-reads only the local
days the new rows touch, writes the merged days to a staging folder (which
also cuts the lineage, so a lost executor never replays the whole plan) and
then replaces exactly those days in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import local_date
from velostat.operators.asof import latest_at_or_before
from velostat.sources.feeds import STATUS_VALUE_COLUMNS, information_entry_rows, status_entry_rows, with_entries
from velostat.sources.store import merge_keep_last, read_store, store_view, write_days

INFO_ATTRIBUTES = ["station_code", "name", "capacity", "latitude", "longitude"]


def build_snapshots(status_docs: DataFrame, info_docs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Snapshot rows from status entries and the information document current at each poll time.

    Entries whose station is not in that document, or whose code is NULL,
    are dropped; an empty code is kept.  ``source_doc`` and ``source_pos``
    record the arrival order for the merge.
    """
    status = status_entry_rows(status_docs)
    polls = status.select("doc_id", "snapshot_time").distinct()
    info_docs_usable = with_entries(info_docs).select("doc_id", "fetched_at")
    current = latest_at_or_before(polls, info_docs_usable, "snapshot_time", "fetched_at", ["doc_id"], "doc_id", "_info_doc")
    info = information_entry_rows(info_docs).select(
        F.col("doc_id").alias("_info_doc"), "station_id", *INFO_ATTRIBUTES
    ).where(F.col("station_code").isNotNull())
    return (
        status.join(current.drop("snapshot_time"), "doc_id")
        .join(info, ["_info_doc", "station_id"])
        .select(
            "snapshot_time", "station_id", *INFO_ATTRIBUTES, *STATUS_VALUE_COLUMNS,
            F.col("doc_id").alias("source_doc"), F.col("pos").cast("bigint").alias("source_pos"),
            local_date("snapshot_time", tz).alias("local_date"),
        )
    )


def upsert_snapshots(spark: SparkSession, new_rows: DataFrame, store_path: str, staging_path: str) -> None:
    """Merge ``new_rows`` into the store at ``store_path``, rewriting only the days they touch.

    Replaying the same rows leaves the store unchanged: each key keeps its
    latest arrival, and a replayed row is identical to the stored one.
    """
    touched = new_rows.select("local_date").distinct()
    stored = read_store(spark, store_path)
    # The touched days are few (one row per day); the semi join prunes the store's day partitions.
    old = stored.join(F.broadcast(touched), "local_date", "left_semi").drop("year", "month")
    merged = merge_keep_last(old.unionByName(new_rows, allowMissingColumns=True))
    write_days(merged, staging_path)
    write_days(read_store(spark, staging_path).drop("year", "month"), store_path)


def stored_snapshots(spark: SparkSession, store_path: str) -> DataFrame:
    return store_view(read_store(spark, store_path))
