"""Storage jobs: compaction, feed ingest, legacy migration, log stores, nightly history.

Jobs that write take their output folder as an argument; when it is not
given, a new folder under the cluster's shared folder (``spark.checkpoint.dir``)
is used, so a run never writes to a machine-local path.  Each job returns
the stored table read back, so what it reports is what was written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import date_lit, local_date, wall_to_instant
from velostat.functions.params import DEFAULT_AS_OF, local_day
from velostat.operators import feedback as FB
from velostat.operators import logs as LG
from velostat.operators.activity import hourly_flow_rates
from velostat.operators.ingest import build_snapshots, stored_snapshots, upsert_snapshots
from velostat.operators.snapshots import reduce_snapshots
from velostat.operators.stations import active_stations, code_index, current_information, resolve_codes
from velostat.plans.history import history_average, history_yesterday
from velostat.schemas import FEEDBACK_LOG, REQUEST_LOG, STATION_ACTIVITY
from velostat.session import run_dir, staged
from velostat.sources.store import append_partitioned, read_store, store_view, write_days
from velostat.sources.tables import read_table, table_path


def compact_snapshots(snapshots: DataFrame, out_path: str, tz: str = LOCAL_TZ) -> None:
    """Write one row per ``(snapshot_time, station_code)`` (last arrival wins), partitioned and sorted by day."""
    reduced = reduce_snapshots(snapshots).withColumn("local_date", local_date("snapshot_time", tz))
    write_days(reduced, out_path)


def compact_snapshot_days(spark: SparkSession, data_dir: str, out_path: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Rewrite the snapshot table as a de-duplicated store partitioned by local day."""
    out = out_path or run_dir(spark, "snapshot_store")
    compact_snapshots(read_table(spark, data_dir, "snapshots"), out, tz)
    return stored_snapshots(spark, out)


def ingest_feed_snapshots(spark: SparkSession, data_dir: str, store_path: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Build snapshot rows from landed feed documents and merge them into the snapshot store.

    Without ``store_path`` the store is first created from the stored
    snapshot table in a new folder.
    """
    store = store_path
    if store is None:
        store = run_dir(spark, "snapshot_store")
        compact_snapshots(read_table(spark, data_dir, "snapshots"), store, tz)
    new_rows = build_snapshots(read_table(spark, data_dir, "status_docs"), read_table(spark, data_dir, "info_docs"), tz)
    upsert_snapshots(spark, new_rows, store, run_dir(spark, "ingest_staging"))
    return stored_snapshots(spark, store)


LEGACY_MARKER = "Snapshot_Time"


def is_legacy_schema(columns: list[str]) -> bool:
    """Legacy files have ``Snapshot_Time`` (exact case) and no ``station_code``."""
    return LEGACY_MARKER in columns and "station_code" not in columns


@dataclass
class MigrationResult:
    table: DataFrame
    counts: DataFrame


def migrate_legacy(legacy: DataFrame, info_docs: DataFrame, out_path: str, tz: str = LOCAL_TZ) -> MigrationResult:
    """Convert legacy rows to the store layout at ``out_path``.

    Stations come from the latest usable information document; rows of
    unknown stations or with a NULL code are skipped.  Wall times are read
    as local time.  Within one ``(snapshot_time, station_code)`` the row
    later in the table's stored order wins (file, then row position).
    """
    stations = current_information(info_docs, "9999-12-31T00:00:00Z").select(
        "station_id", "station_code", "name", "capacity", "latitude", "longitude", F.lit(True).alias("_listed")
    )
    rows = legacy.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    joined = rows.join(stations, "station_id", "left")
    known = F.col("station_code").isNotNull()
    converted = joined.where(known).select(
        wall_to_instant(LEGACY_MARKER, tz).alias("snapshot_time"),
        "station_id", "station_code", "name", "capacity", "latitude", "longitude",
        F.col("num_bikes_available").alias("bikes_available"), F.col("num_bikes_disabled").alias("bikes_disabled"),
        F.col("num_docks_available").alias("docks_available"), F.col("num_docks_disabled").alias("docks_disabled"),
        "is_installed", "is_renting", "is_returning",
        F.timestamp_seconds("last_reported").alias("last_reported"),
        F.struct("_file", "_row").alias("_order"),
    ).withColumn("local_date", local_date("snapshot_time", tz))
    later_first = Window.partitionBy("local_date", "snapshot_time", "station_code").orderBy(F.col("_order").desc())
    best = converted.withColumn("_rn", F.row_number().over(later_first)).where(F.col("_rn") == 1).drop("_rn", "_order")
    write_days(best, out_path)
    counts = joined.agg(
        F.count_if(known).alias("rows_migrated"),
        F.count_if(F.col("_listed").isNull()).alias("rows_skipped_unknown_station"),
        F.count_if(F.col("_listed") & ~known).alias("rows_skipped_null_code"),
    )
    return MigrationResult(store_view(read_store(legacy.sparkSession, out_path)), counts)


def migrate_legacy_snapshots(spark: SparkSession, data_dir: str, out_path: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Convert the legacy snapshot table to the current layout in a new location."""
    path = table_path(data_dir, "legacy_snapshots")
    columns = spark.read.parquet(path).schema.fieldNames()
    if not is_legacy_schema(columns):
        raise ValueError(f"{path} is not in the legacy layout")
    legacy = read_table(spark, data_dir, "legacy_snapshots")
    out = out_path or run_dir(spark, "legacy_migration")
    return migrate_legacy(legacy, read_table(spark, data_dir, "info_docs"), out, tz).table


def refresh_station_activity(spark: SparkSession, data_dir: str, out_path: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Recompute the flow rates that forecasts read from the stored snapshots; writes a new table and returns it."""
    path = out_path or f"{run_dir(spark, 'station_activity')}/station_activity.parquet"
    readings = read_table(spark, data_dir, "snapshots").select("ingest_seq", "snapshot_time", "station_code", "bikes_available")
    hourly_flow_rates(reduce_snapshots(readings), tz).write.parquet(path)
    return spark.read.schema(STATION_ACTIVITY).parquet(path)


def store_request_log(spark: SparkSession, data_dir: str, table: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Append enriched request-log rows to a table partitioned by local day; returns the table."""
    path = table or run_dir(spark, "request_log")
    log = LG.with_local_date(LG.enrich_request_log(read_table(spark, data_dir, "request_events")), tz)
    append_partitioned(log, path, REQUEST_LOG)
    return spark.read.parquet(path).select(*REQUEST_LOG.fieldNames(), "local_date")


@dataclass
class FeedbackStoreResult:
    table: DataFrame
    counts: DataFrame


def store_feedback_rows(events: DataFrame, path: str, tz: str = LOCAL_TZ) -> FeedbackStoreResult:
    """Validate, rate-limit and append admitted feedback; report rejections by cause."""
    validated = FB.validate_feedback(events)
    limited = FB.rate_limit(validated.where(F.col("accepted")).drop("accepted", "reject_reason"))
    admitted = limited.where(F.col("admitted")).select(
        F.col("received_at").alias("timestamp"), "thumb", "text", local_date("received_at", tz).alias("local_date")
    )
    append_partitioned(admitted, path, FEEDBACK_LOG)
    counts = validated.agg(F.count_if(~F.col("accepted")).alias("rejected_by_validation")).crossJoin(
        limited.agg(F.count_if(~F.col("admitted")).alias("rejected_by_limit"))
    )
    table = events.sparkSession.read.parquet(path).select(*FEEDBACK_LOG.fieldNames(), "local_date")
    return FeedbackStoreResult(table, counts)


def store_feedback(spark: SparkSession, data_dir: str, table: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Store admitted feedback in a table partitioned by local day; returns the table."""
    path = table or run_dir(spark, "feedback")
    return store_feedback_rows(read_table(spark, data_dir, "feedback_events"), path, tz).table


@dataclass
class MaterializeResult:
    outcomes: DataFrame
    summary: DataFrame


def materialize(spark: SparkSession, data_dir: str, out_path: str, as_of=DEFAULT_AS_OF, tz: str = LOCAL_TZ) -> MaterializeResult:
    """Recompute yesterday's series and the 30-day profile of every active station and store them.

    The series is stored partitioned by ``local_date`` and ``station_code``,
    the profile by ``as_of_date`` and ``station_code``; only the partitions
    written are replaced.  Every active station gets one outcome row per
    result: ``written`` with the stored row count, ``no_data``, or ``failed``
    if the result could not be written; the other result is still stored.
    """
    info, status = read_table(spark, data_dir, "info_docs"), read_table(spark, data_dir, "status_docs")
    active = active_stations(info, status, as_of).select(F.col("station_code").alias("active_code")).distinct()
    index = code_index(current_information(info, as_of).withColumn("_doc", F.lit(1)), ["_doc"])
    targets = resolve_codes(active.withColumn("_doc", F.lit(1)), "active_code", F.broadcast(index), ["_doc"]).select(
        "active_code", "station_id"
    ).where(F.col("station_id").isNotNull())
    d = local_day(as_of, tz)
    series = history_yesterday(spark, data_dir, as_of, tz=tz).drop("station_code").join(targets, "station_id")
    series = series.withColumnRenamed("active_code", "station_code")
    profile = history_average(spark, data_dir, as_of, tz=tz).drop("station_code").join(targets, "station_id")
    profile = profile.withColumnRenamed("active_code", "station_code").withColumn("as_of_date", date_lit(d))
    outputs = {"yesterday": (series, "local_date"), "average": (profile, "as_of_date")}
    counts, failed = [], []
    for result, (rows, day_col) in outputs.items():
        path = f"{out_path}/{result}"
        try:
            rows = staged(rows, f"history-{result}")  # computed once, for the table and for the counts
            (
                rows.repartition(day_col, "station_code").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
                .partitionBy(day_col, "station_code").parquet(path)
            )
        except Exception:
            logging.getLogger(__name__).exception("could not write %s", path)
            failed.append(result)
            continue
        counts.append(rows.groupBy("station_code").agg(F.count("*").alias("rows_written")).withColumn("result", F.lit(result)))
    results = spark.createDataFrame([(r,) for r in outputs], "result string")
    nothing = spark.createDataFrame([], "station_code string, rows_written long, result string")
    per_station = active.withColumnRenamed("active_code", "station_code").crossJoin(F.broadcast(results))
    outcomes = per_station.join(reduce(DataFrame.unionByName, counts, nothing), ["station_code", "result"], "left").select(
        "station_code", "result",
        F.when(F.col("result").isin(failed), "failed")
        .when(F.coalesce("rows_written", F.lit(0)) > 0, "written").otherwise("no_data").alias("outcome"),
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
    )
    summary = outcomes.groupBy("result").agg(
        F.count_if(F.col("outcome") == "written").alias("stations_written"),
        F.count_if(F.col("outcome") == "no_data").alias("stations_without_data"),
        F.count_if(F.col("outcome") == "failed").alias("stations_failed"),
    )
    return MaterializeResult(outcomes, summary)


def materialize_history(spark: SparkSession, data_dir: str, out_path: str | None = None, as_of=DEFAULT_AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    """Nightly job: store yesterday's series and the profile of every active station; one outcome row each."""
    out = out_path or run_dir(spark, "history")
    return materialize(spark, data_dir, out, as_of, tz).outcomes
