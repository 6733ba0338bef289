"""Parsing landed GBFS station-information and station-status documents.

A document is usable when its body is a JSON object with a list at
``data.stations``; anything else yields no rows instead of failing the job.
Within one document the last entry for a ``station_id`` wins whole.  That
de-duplication happens inside the document's own row with array functions,
so flattening never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions import json as J
from velostat.functions.localtime import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    local_wall_micros_to_instant,
    truncate_micros,
)

STATUS_COUNTS = [
    ("bikes_available", "num_bikes_available"),
    ("bikes_disabled", "num_bikes_disabled"),
    ("docks_available", "num_docks_available"),
    ("docks_disabled", "num_docks_disabled"),
]
STATUS_FLAGS = ["is_installed", "is_renting", "is_returning"]
STATUS_VALUE_COLUMNS = [c for c, _ in STATUS_COUNTS] + STATUS_FLAGS + ["last_reported"]


# Keys read from a feed entry, information and status together; each stays a variant so an
# absent key (SQL NULL) is kept apart from a JSON null (variant null).
ENTRY_KEYS = [
    "station_id", "short_name", "name", "lat", "lon", "capacity",
    "num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
    "is_installed", "is_renting", "is_returning", "last_reported",
]
ENTRY_TYPE = "struct<" + ", ".join(f"{k}: variant" for k in ENTRY_KEYS) + ">"


def with_entries(docs: DataFrame, body: str = "body") -> DataFrame:
    """Keep usable documents and add ``_entries``: the last entry per station id, in order.

    ``_entries`` is an array of ``struct<station_id, pos, e>`` where ``e`` is
    the entry cast once to a struct of variants (one lookup pass per entry).
    Entries that are not objects or lack a station id are dropped.  An empty
    station list gives an empty array (the document is still usable).
    ``_n_stations`` counts the raw list's entries.
    """
    parsed = (
        docs.withColumn("_stations", J.stations_list(J.parse(body)))
        .where(F.col("_stations").isNotNull())
        .withColumn("_n_stations", F.size("_stations"))
        .withColumn("_stations", F.transform("_stations", lambda e: F.try_variant_get(e, "$", ENTRY_TYPE)))
    )
    # Entries as (id, -position, entry), sorted by id then latest position first.  The lambdas
    # never reach outside their own arguments, so each document is parsed once, not once per entry.
    tagged = F.transform(
        "_stations",
        lambda e, i: F.struct(
            F.try_variant_get(e["station_id"], "$", "string").alias("station_id"), (-i).alias("neg_pos"), e.alias("e")
        ),
    )
    by_id = F.array_sort(
        F.filter(tagged, lambda k: k["station_id"].isNotNull()),
        lambda a, b: F.when(a["station_id"] < b["station_id"], -1)
        .when(a["station_id"] > b["station_id"], 1)
        .otherwise((a["neg_pos"] - b["neg_pos"]).cast("int")),
    )
    keyed = parsed.withColumn("_keys", by_id)
    # The first of each id is its last entry: compare each element with the one before it.
    previous = F.concat(F.array(F.lit(None).cast("string")), F.transform("_keys", lambda k: k["station_id"]))
    firsts = F.filter(
        F.zip_with("_keys", previous, lambda k, p: F.struct(k.alias("k"), (p.isNull() | (p != k["station_id"])).alias("first"))),
        lambda x: x["k"].isNotNull() & x["first"],
    )
    entries = F.transform(
        firsts,
        lambda x: F.struct(x["k"]["station_id"].alias("station_id"), (-x["k"]["neg_pos"]).alias("pos"), x["k"]["e"].alias("e")),
    )
    return keyed.withColumn("_entries", entries).drop("_keys", "_stations")


def information_fields(e: Column) -> list[Column]:
    """Station-information fields of one entry, with the feed's defaults."""
    return [
        J.value_or_default(e["short_name"], "string", None).alias("station_code"),
        J.value_or_default(e["name"], "string", "").alias("name"),
        J.value_or_default(e["lat"], "double", None).alias("latitude"),
        J.value_or_default(e["lon"], "double", None).alias("longitude"),
        J.value_or_default(e["capacity"], "bigint", 0).alias("capacity"),
    ]


def epoch_or_null(seconds: Column) -> Column:
    """Epoch seconds as an instant; 0 and NULL mean unknown."""
    return F.when(seconds.isNotNull() & (seconds != 0), F.timestamp_seconds(seconds))


def status_fields(e: Column) -> list[Column]:
    """Station-status fields of one entry: absent counts and flags are 0, JSON null stays NULL."""
    counts = [J.value_or_default(e[src], "bigint", 0).alias(dst) for dst, src in STATUS_COUNTS]
    flags = [J.value_or_default(e[f], "bigint", 0).alias(f) for f in STATUS_FLAGS]
    reported = epoch_or_null(F.try_variant_get(e["last_reported"], "$", "bigint")).alias("last_reported")
    return counts + flags + [reported]


def explode_entries(docs_with_entries: DataFrame, keep: list[str]) -> DataFrame:
    return docs_with_entries.select(*keep, F.inline("_entries"))


def parse_station_information(info_docs: DataFrame) -> DataFrame:
    """One row per usable information document and station id (last entry wins)."""
    rows = explode_entries(with_entries(info_docs), ["doc_id", "fetched_at"])
    return rows.select("doc_id", "fetched_at", "station_id", *information_fields(F.col("e")))


def parse_station_status(status_docs: DataFrame) -> DataFrame:
    """One row per usable status document and station id, stamped with the poll second."""
    rows = explode_entries(with_entries(status_docs), ["doc_id", "fetched_at"])
    return rows.select(
        "doc_id",
        truncate_micros("fetched_at", MICROS_PER_SECOND).alias("snapshot_time"),
        "station_id",
        *status_fields(F.col("e")),
    )


ARCHIVE_PATH = r"^raw/(\d{4})/(\d{2})/(\d{2})/(\d{8})_(\d{2})(\d{2})/station_status\.json$"


def archive_minute(path: Column, tz: str = LOCAL_TZ) -> Column:
    """The UTC instant of the local minute named by an archive path, or NULL if the path does not match."""
    ok = path.rlike(ARCHIVE_PATH)
    day = F.try_to_date(F.regexp_extract(path, ARCHIVE_PATH, 4), "yyyyMMdd")
    hh = F.regexp_extract(path, ARCHIVE_PATH, 5).try_cast("bigint")
    mm = F.regexp_extract(path, ARCHIVE_PATH, 6).try_cast("bigint")
    micros = F.unix_date(day).cast("bigint") * MICROS_PER_DAY + hh * MICROS_PER_HOUR + mm * MICROS_PER_MINUTE
    valid = ok & day.isNotNull() & (hh < 24) & (mm < 60)
    return F.when(valid, local_wall_micros_to_instant(micros, tz))


def read_status_archive(status_docs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Readings of the per-minute archive, timed by the local minute in each file's path.

    One row per (minute_time, station_id); when two usable files name the same
    minute the one landed later (higher ``doc_id``) replaces the other whole.
    """
    docs = status_docs.withColumn("minute_time", archive_minute(F.col("path"), tz)).where(F.col("minute_time").isNotNull())
    files = with_entries(docs)
    last = files.groupBy("minute_time").agg(F.max("doc_id").alias("doc_id"))
    rows = explode_entries(files.join(last, ["minute_time", "doc_id"], "left_semi"), ["doc_id", "minute_time"])
    values = rows.select("minute_time", "station_id", "doc_id", "pos", *status_fields(F.col("e")))
    best = values.groupBy("minute_time", "station_id").agg(
        F.max_by(F.struct(*STATUS_VALUE_COLUMNS), F.struct("doc_id", "pos")).alias("r")
    )
    return best.select("minute_time", "station_id", *[F.col(f"r.{c}").alias(c) for c in STATUS_VALUE_COLUMNS])


def status_entry_rows(status_docs: DataFrame) -> DataFrame:
    """As ``parse_station_status`` with the document's fetch time and each entry's position kept."""
    rows = explode_entries(with_entries(status_docs), ["doc_id", "fetched_at"])
    return rows.select(
        "doc_id", "fetched_at", "pos",
        truncate_micros("fetched_at", MICROS_PER_SECOND).alias("snapshot_time"),
        "station_id",
        *status_fields(F.col("e")),
    )


def information_entry_rows(info_docs: DataFrame) -> DataFrame:
    """Station rows of every usable information document with the entry's position kept."""
    rows = explode_entries(with_entries(info_docs), ["doc_id", "fetched_at"])
    return rows.select("doc_id", "fetched_at", "pos", "station_id", *information_fields(F.col("e")))
