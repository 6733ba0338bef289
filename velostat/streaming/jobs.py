"""Streaming jobs: snapshots, series, request log, capture, feed state, endpoint stats, outages, feedback.

Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint paths and returns the running query, so it can run with any
trigger.  The functions of ``(spark, data_dir)`` run one stream over the
landed tables of a data folder until it has caught up and return the
output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostat import LOCAL_TZ
from velostat.functions import json as J
from velostat.functions.localtime import MICROS_PER_MINUTE, local_date, truncate_micros
from velostat.operators import logs as LG
from velostat.operators.ingest import build_snapshots
from velostat.operators.quality import service_outages
from velostat.operators.series import COUNT_COLUMNS, SERIES_COLUMNS, bucket_rows, fill_gaps, last_in_bucket_aggs
from velostat.operators.snapshots import reduce_snapshots
from velostat.operators.stations import feed_state
from velostat.schemas import REQUEST_LOG
from velostat.session import run_dir
from velostat.sources.feeds import with_entries
from velostat.sources.store import PARTITIONS, STORE_SCHEMA, merge_keep_last, store_view, to_store_layout
from velostat.sources.tables import read_table
from velostat.streaming.common import latest_versions, run_available_now, stream_table, write_batch_versions
from velostat.streaming.parts import PartTable, Version


# Snapshots -----------------------------------------------------------------------------------

def _laid_out(rows: DataFrame) -> DataFrame:
    """The latest arrival of each poll time and station code, in the store's columns, sorted within each day."""
    order = ["year", "month", "local_date", "station_code", "snapshot_time"]
    return merge_keep_last(to_store_layout(rows)).repartitionByRange(*order).sortWithinPartitions(*order)


def append_readings(spark: SparkSession, store_path: str, rows: DataFrame, batch_id: int) -> None:
    """Add rows with their ``local_date`` to a store of readings, unless its last version has this batch already.

    Only the new rows are written.  Re-sent keys are settled when the store is
    read, and for good when small parts are merged, so a batch of one minute
    never rewrites a day.
    """
    store = PartTable(spark, store_path)
    seen = store.latest()
    if batch_id <= seen.batch and seen.number:
        return
    now = Version(parts={"readings": [*seen.of("readings"), store.write(_laid_out(rows), "readings", partition_by=tuple(PARTITIONS))]})
    store.publish(seen, batch_id, {"readings": store.merged(now, "readings", STORE_SCHEMA, _laid_out, tuple(PARTITIONS))})


def read_readings(spark: SparkSession, store_path: str) -> DataFrame:
    """The latest arrival of every poll time and station code in a store of readings."""
    store = PartTable(spark, store_path)
    return merge_keep_last(store.read(store.latest(), "readings", STORE_SCHEMA))


def start_snapshot_ingest(status_stream: DataFrame, info_docs: DataFrame, store_path: str, checkpoint: str,
                          tz: str = LOCAL_TZ, trigger: dict | None = None) -> StreamingQuery:
    """Add the snapshot rows of each micro-batch of status documents to a store of readings.

    Information documents are a static input.  A micro-batch that is processed
    again after a failure adds nothing.
    """
    spark = status_stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        append_readings(spark, store_path, build_snapshots(batch, info_docs, tz), batch_id)

    writer = status_stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def stream_snapshots(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Ingest the landed status documents as a stream into a new store that starts from the stored snapshots."""
    root = run_dir(spark, "stream_snapshots")
    store = f"{root}/store"
    stored = read_table(spark, data_dir, "snapshots").withColumn("local_date", local_date("snapshot_time", tz))
    append_readings(spark, store, stored, -1)
    start_snapshot_ingest(stream_table(spark, data_dir, "status_docs"), read_table(spark, data_dir, "info_docs"), store, f"{root}/checkpoint", tz)
    return store_view(read_readings(spark, store))


# Series ---------------------------------------------------------------------------------------

READINGS = (
    "station_id string, station_code string, snapshot_time timestamp, ingest_seq bigint, bucket bigint, capacity bigint, "
    + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS) + ", local_date date"
)
BUCKETS = (
    "bucket bigint, batch bigint, station_id string, local_date date, code string, last struct<snapshot_time:timestamp,ingest_seq:bigint>, v struct<capacity:bigint,"
    + ",".join(f"{c}:bigint" for c in COUNT_COLUMNS) + ">"
)


def _newest_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of each 10-minute bucket as the last micro-batch that touched it left them."""
    newest = buckets.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return buckets.join(newest, ["bucket", "batch"], "left_semi")


def start_series(snapshot_stream: DataFrame, out_path: str, checkpoint: str, tz: str = LOCAL_TZ, trigger: dict | None = None) -> StreamingQuery:
    """Keep each station's 10-minute buckets current as readings arrive, the open bucket included.

    A re-sent reading replaces the earlier one of its time and station code, and
    may take it from another station.  Both lie in one 10-minute bucket, so each
    micro-batch appends its readings, looks up only the buckets that it touches
    and replaces these for all stations in one step.  Readings are kept, so
    however late a row is, it updates its own day.
    """
    spark = snapshot_stream.sparkSession
    table = PartTable(spark, out_path)

    def update(batch: DataFrame, batch_id: int) -> None:
        seen = table.latest()
        if batch_id <= seen.batch:
            return  # processed before a restart
        added = table.write(bucket_rows(batch, tz).sortWithinPartitions("local_date", "bucket"), "readings", partition_by=("local_date",))
        now = Version(parts={"readings": [*seen.of("readings"), added]})
        new = table.read(Version(parts={"readings": [added]}), "readings", READINGS)
        touched = new.select("local_date", "bucket").distinct()
        readings = reduce_snapshots(table.read(now, "readings", READINGS).join(touched, ["local_date", "bucket"], "left_semi"))
        buckets = readings.groupBy("station_id", "local_date", "bucket").agg(*last_in_bucket_aggs()).withColumn("batch", F.lit(batch_id))
        part = table.write(buckets.select("bucket", "batch", "station_id", "local_date", "code", "last", "v"), "buckets")
        now.parts["buckets"] = [*seen.of("buckets"), part]
        parts = {
            "readings": table.merged(now, "readings", READINGS, reduce_snapshots, ("local_date",)),
            "buckets": table.merged(now, "buckets", BUCKETS, _newest_buckets),
        }
        table.publish(seen, batch_id, parts)

    writer = snapshot_stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def read_series(spark: SparkSession, out_path: str) -> DataFrame:
    """The series as of the last micro-batch, with gap rows derived on read."""
    table = PartTable(spark, out_path)
    return fill_gaps(_newest_buckets(table.read(table.latest(), "buckets", BUCKETS))).select(*SERIES_COLUMNS)


def stream_series(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Run the series stream over the landed snapshots and return the series it maintains."""
    root = run_dir(spark, "stream_series")
    start_series(stream_table(spark, data_dir, "snapshots"), f"{root}/series", f"{root}/checkpoint", tz)
    return read_series(spark, f"{root}/series")


# Request log ----------------------------------------------------------------------------------

def start_request_log(events: DataFrame, table: str, checkpoint: str, tz: str = LOCAL_TZ,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append enriched request-log rows to a table partitioned by local day.

    The file sink records committed files in its metadata log, so a replayed
    micro-batch is never written twice; rows that arrive late land in the
    day of their own timestamp.  With ``trigger`` of 60 seconds, rows become
    visible about a minute after they arrive.
    """
    log = LG.with_local_date(LG.enrich_request_log(events), tz)
    typed = log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_LOG.fields], "local_date")
    out = typed.withColumn("year", F.year("local_date")).withColumn("month", F.month("local_date"))
    writer = (
        out.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        .partitionBy("year", "month", "local_date").outputMode("append")
    )
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def stream_request_log(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Stream the landed request events into a new request-log table and return its contents."""
    root = run_dir(spark, "stream_request_log")
    start_request_log(stream_table(spark, data_dir, "request_events"), f"{root}/table", f"{root}/checkpoint", tz)
    return spark.read.parquet(f"{root}/table").select(*REQUEST_LOG.fieldNames(), "local_date")


# Capture monitor ------------------------------------------------------------------------------

def start_capture_monitor(status_stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "7 hours",
                          trigger: dict | None = None) -> StreamingQuery:
    """Per 10-minute window of poll time: usable polls (distinct minutes) and bad documents.

    The distinct minutes of a window are at most ten, so a set per window
    is a bounded state.  Documents up to ``lateness`` late still update
    their window.
    """
    stations = J.stations_list(J.parse("body"))
    docs = status_stream.withWatermark("fetched_at", lateness).select(
        "fetched_at", F.coalesce(F.size(stations) > 0, F.lit(False)).alias("_usable"),
        F.unix_micros(truncate_micros("fetched_at", MICROS_PER_MINUTE)).alias("_minute"),
    )
    per_window = docs.groupBy(F.window("fetched_at", "10 minutes").alias("w")).agg(
        F.size(F.collect_set(F.when(F.col("_usable"), F.col("_minute")))).cast("bigint").alias("polls"),
        F.count_if(~F.col("_usable")).alias("bad_docs"),
    ).select(F.col("w.start").alias("window_start"), "polls", "bad_docs")
    writer = (
        per_window.writeStream.outputMode("update").foreachBatch(write_batch_versions(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def stream_capture_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture monitor over the landed status documents and return the window counts."""
    root = run_dir(spark, "stream_capture_monitor")
    start_capture_monitor(stream_table(spark, data_dir, "status_docs"), f"{root}/windows", f"{root}/checkpoint")
    return latest_versions(spark, f"{root}/windows", ["window_start"])


# Endpoint statistics --------------------------------------------------------------------------

def start_endpoint_stats(events: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 hours 5 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Per 5-minute window and route: requests, server errors and an approximate 95th percentile."""
    log = LG.enrich_request_log(events).withWatermark("timestamp", lateness)
    rows = log.select("timestamp", LG.route_of(F.col("path")).alias("route"), "status_code", "response_time_ms")
    s = F.col("status_code")
    per_window = rows.groupBy(F.window("timestamp", "5 minutes").alias("w"), "route").agg(
        F.count("*").alias("requests"),
        F.count_if((s >= 500) & (s <= 599)).alias("server_errors"),
        F.percentile_approx("response_time_ms", 0.95, 10000).alias("p95_ms"),
    ).select(F.col("w.start").alias("window_start"), "route", "requests", "server_errors", "p95_ms")
    writer = (
        per_window.writeStream.outputMode("update").foreachBatch(write_batch_versions(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def stream_endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the endpoint statistics stream over the landed request events and return the windows."""
    root = run_dir(spark, "stream_endpoint_stats")
    start_endpoint_stats(stream_table(spark, data_dir, "request_events"), f"{root}/windows", f"{root}/checkpoint")
    return latest_versions(spark, f"{root}/windows", ["window_start", "route"])


# Current feed state ---------------------------------------------------------------------------

def start_feed_state(info_stream: DataFrame, status_stream: DataFrame, out_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the current document of each feed: the usable one with the greatest ``(fetched_at, doc_id)``.

    A keyless aggregate per feed kind keeps one document body as state, so a
    late document with an older fetch time can never replace a newer one.
    """
    def usable(docs: DataFrame, kind: str) -> DataFrame:
        return docs.where(J.stations_list(J.parse("body")).isNotNull()).select(
            F.lit(kind).alias("kind"), "doc_id", "fetched_at", "body"
        )

    both = usable(info_stream, "information").unionByName(usable(status_stream.drop("path"), "status"))
    current = both.groupBy("kind").agg(
        F.max_by(F.struct("doc_id", "fetched_at", "body"), F.struct("fetched_at", "doc_id")).alias("d")
    ).select("kind", "d.*")
    writer = (
        current.writeStream.outputMode("update").foreachBatch(write_batch_versions(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def read_feed_state(spark: SparkSession, out_path: str) -> DataFrame:
    """Each station's current information and status from the kept documents."""
    docs = latest_versions(spark, out_path, ["kind"])
    info = with_entries(docs.where(F.col("kind") == "information")).select("doc_id", "fetched_at", "_entries", "_n_stations")
    status = with_entries(docs.where(F.col("kind") == "status")).select("doc_id", "fetched_at", "_entries", "_n_stations")
    return feed_state(info, status)


def stream_current_feed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed-state stream over both landed document tables and return the current state."""
    root = run_dir(spark, "stream_current_feed_state")
    start_feed_state(
        stream_table(spark, data_dir, "info_docs"), stream_table(spark, data_dir, "status_docs"),
        f"{root}/documents", f"{root}/checkpoint",
    )
    return read_feed_state(spark, f"{root}/documents")


# Outages --------------------------------------------------------------------------------------

def start_reading_store(snapshot_stream: DataFrame, store_path: str, checkpoint: str, tz: str = LOCAL_TZ,
                        trigger: dict | None = None) -> StreamingQuery:
    """Add stored snapshot rows, as they arrive, to a store of readings (re-sent keys replace)."""
    spark = snapshot_stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("local_date", local_date("snapshot_time", tz))
        append_readings(spark, store_path, rows, batch_id)

    writer = snapshot_stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def read_outages(spark: SparkSession, store_path: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Outages over the readings kept so far; an outage still open has ``outage_end`` NULL."""
    readings = read_readings(spark, store_path).select("snapshot_time", "station_code", "is_renting")
    return service_outages(readings, tz)


def stream_station_outages(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Run the reading store stream over the landed snapshots and return the outages it implies."""
    root = run_dir(spark, "stream_station_outages")
    start_reading_store(stream_table(spark, data_dir, "snapshots"), f"{root}/store", f"{root}/checkpoint", tz)
    return read_outages(spark, f"{root}/store", tz)

