"""Data-quality and operations reports over snapshots and feed documents.

Sequence questions (outages, attribute versions) are answered with windows
whose partitions are bounded by the clock: per station and day for readings,
per station for documents, plus small per-day summaries that carry state
across day boundaries.  A station that reports far more than others thus
never puts its whole history into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_DAY, MICROS_PER_MINUTE, local_date, local_wall_micros_to_instant, truncate_micros
from velostat.sources.feeds import information_fields, with_entries


def capture_rate(snapshots: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Share of the local day's one-minute polls that left at least one stored row."""
    minutes = snapshots.select(
        local_date("snapshot_time", tz).alias("local_date"), truncate_micros("snapshot_time", MICROS_PER_MINUTE).alias("_m")
    ).distinct()
    per_day = minutes.groupBy("local_date").agg(F.count("*").alias("polls_captured"))
    start = F.unix_date("local_date").cast("bigint") * MICROS_PER_DAY
    day_minutes = (
        F.unix_micros(local_wall_micros_to_instant(start + MICROS_PER_DAY, tz)) - F.unix_micros(local_wall_micros_to_instant(start, tz))
    ) / MICROS_PER_MINUTE
    return per_day.select(
        "local_date", "polls_captured", day_minutes.cast("bigint").alias("polls_expected")
    ).withColumn("capture_rate", F.col("polls_captured") / F.col("polls_expected"))


def snapshot_quality_report(snapshots: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local day: rows, keys, repeated rows, re-sent keys, null bikes, zero capacities, impossible counts, empty codes.

    Three grouped passes (copy, key, day), each pre-aggregated before its
    shuffle, replace distinct counts over the raw rows.
    """
    b, cap = F.col("bikes_available"), F.col("capacity")
    copies = snapshots.groupBy(
        local_date("snapshot_time", tz).alias("local_date"), "snapshot_time", "station_code", "ingest_seq"
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(b.isNull()).alias("null_bikes"),
        F.count_if(cap == 0).alias("zero_capacity"),
        F.count_if((b < 0) | (cap.isNotNull() & (b > cap))).alias("impossible_bikes"),
        F.count_if(F.col("station_code") == "").alias("empty_codes"),
    )
    sums = ["rows", "null_bikes", "zero_capacity", "impossible_bikes", "empty_codes"]
    keys = copies.groupBy("local_date", "snapshot_time", "station_code").agg(
        F.count("*").alias("seqs"), *[F.sum(c).alias(c) for c in sums]
    )
    return keys.groupBy("local_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        (F.sum("rows") - F.sum("seqs")).alias("repeated_rows"),
        F.count_if(F.col("seqs") > 1).alias("resent_keys"),
        *[F.sum(c).alias(c) for c in ["null_bikes", "zero_capacity", "impossible_bikes", "empty_codes"]],
    )


def service_outages(reduced: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Maximal runs of consecutive readings with ``is_renting = 0`` per station code.

    Readings with NULL ``is_renting`` are ignored.  ``outage_end`` is the
    next reading's time (it rents again), NULL when the run ends the data.
    Each reading learns its neighbours inside its station-day; the first and
    last reading of a day learn theirs from a per-station-day summary.  A
    reading that continues a run begun on an earlier day takes that run's
    start from the same summary.
    """
    rows = reduced.where(F.col("is_renting").isNotNull()).select(
        "station_code", "snapshot_time", F.col("is_renting").alias("r"), local_date("snapshot_time", tz).alias("_day")
    )
    day = Window.partitionBy("station_code", "_day").orderBy("snapshot_time")
    inner = rows.select(
        "*",
        F.lag("r").over(day).alias("_prev_r"),
        F.lead("r").over(day).alias("_next_r"),
        F.lead("snapshot_time").over(day).alias("_next_t"),
    )
    # A run starts inside the day where a 0 follows a non-0 reading of the same day.
    in_day_start = (F.col("r") == 0) & F.col("_prev_r").isNotNull() & (F.col("_prev_r") != 0)
    summary = inner.groupBy("station_code", "_day").agg(
        F.min_by("r", "snapshot_time").alias("_first_r"),
        F.min("snapshot_time").alias("_first_t"),
        F.max_by("r", "snapshot_time").alias("_last_r"),
        F.max(F.when(in_day_start, F.col("snapshot_time"))).alias("_in_day_start"),
    )
    across = Window.partitionBy("station_code").orderBy("_day")
    linked = summary.select(
        "*",
        F.lag("_last_r").over(across).alias("_prev_day_last_r"),
        F.lead("_first_r").over(across).alias("_next_day_first_r"),
        F.lead("_first_t").over(across).alias("_next_day_first_t"),
    )
    # The day's first reading starts a run unless the previous day ended inside one.
    opens = (F.col("_first_r") == 0) & F.coalesce(F.col("_prev_day_last_r") != 0, F.lit(True))
    linked = linked.withColumn("_day_first_start", F.when(opens, F.col("_first_t")))
    latest = F.coalesce(F.col("_in_day_start"), F.col("_day_first_start"))
    # Runs never nest, so a run already open at a day's start began at the latest earlier start.
    linked = linked.withColumn(
        "_carry", F.last(latest, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select("station_code", "_day", "_day_first_start", "_carry", "_next_day_first_r", "_next_day_first_t")
    down = inner.where(F.col("r") == 0).join(linked, ["station_code", "_day"])
    start_here = F.when(in_day_start, F.col("snapshot_time")).when(F.col("_prev_r").isNull(), F.col("_day_first_start"))
    run_in_day = F.max(start_here).over(day.rowsBetween(Window.unboundedPreceding, 0))
    down = down.withColumn("_run_start", F.coalesce(run_in_day, F.col("_carry")))
    next_r = F.coalesce(F.col("_next_r"), F.col("_next_day_first_r"))
    next_t = F.coalesce(F.col("_next_t"), F.col("_next_day_first_t"))
    down = down.withColumn("_end_t", F.when(next_r.isNotNull(), next_t))
    return down.groupBy("station_code", F.col("_run_start").alias("outage_start")).agg(
        F.max("snapshot_time").alias("last_down"),
        F.max_by("_end_t", "snapshot_time").alias("outage_end"),
        F.count("*").alias("readings"),
    )


def station_info_changes(info_docs: DataFrame) -> DataFrame:
    """Versions of each station's published attributes, with the span each was in force.

    Documents are numbered in ``(fetched_at, doc_id)`` order; a version
    continues while consecutive documents list the station with equal
    attributes (NULLs equal).  ``valid_to`` is the fetch time of the first
    document after the version's last one.
    """
    usable = with_entries(info_docs)
    docs = usable.select("doc_id", "fetched_at")
    # One row per document (a few a day): a single ordered window is enough to number them.
    numbered = docs.withColumn("_seq", F.row_number().over(Window.orderBy("fetched_at", "doc_id")))
    nxt = numbered.select(
        (F.col("_seq") - 1).alias("_seq"), F.col("fetched_at").alias("_next_fetched")
    )
    entries = usable.select("doc_id", F.inline("_entries")).select(
        "doc_id", "station_id", *information_fields(F.col("e"))
    ).join(numbered, "doc_id")
    version = F.struct("station_code", "name", "capacity", "latitude", "longitude")
    st = Window.partitionBy("station_id").orderBy("_seq")
    marked = entries.select(
        "*", version.alias("_v"),
        F.lag("_seq").over(st).alias("_prev_seq"),
        F.lag(version).over(st).alias("_prev_v"),
    )
    new = (F.col("_prev_seq").isNull()) | (F.col("_prev_seq") != F.col("_seq") - 1) | ~F.col("_v").eqNullSafe(F.col("_prev_v"))
    marked = marked.withColumn("_start", F.when(new, F.col("_seq")))
    marked = marked.withColumn("_run", F.last("_start", ignorenulls=True).over(st.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy("station_id", "_run").agg(
        F.min_by("fetched_at", "_seq").alias("valid_from"),
        F.max("_seq").alias("_last_seq"),
        F.first("_v").alias("_v"),
    )
    return runs.join(nxt, runs["_last_seq"] == nxt["_seq"], "left").select(
        "station_id", "valid_from", F.col("_next_fetched").alias("valid_to"),
        "_v.station_code", "_v.name", "_v.capacity", "_v.latitude", "_v.longitude",
    )
