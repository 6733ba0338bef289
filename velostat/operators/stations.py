"""The current station feed: current documents, station lists and code resolution.

The feed's current state is its latest usable document, replaced whole, so a
station that leaves the feed disappears.  Picking that document is a
``max_by`` aggregate over the documents at or before ``as_of``; the station
rows then come from that one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions import json as J
from velostat.functions.localtime import instant
from velostat.sources.feeds import STATUS_VALUE_COLUMNS, information_fields, status_fields, with_entries

INFO_COLUMNS = ["station_code", "name", "latitude", "longitude", "capacity"]


def current_document(docs: DataFrame, as_of) -> DataFrame:
    """The usable document with the greatest ``(fetched_at, doc_id)`` at or before ``as_of``.

    At most one row: ``doc_id``, ``fetched_at``, ``_entries``, ``_n_stations``.
    """
    usable = docs.where((F.col("fetched_at") <= instant(as_of)) & J.stations_list(J.parse("body")).isNotNull())
    best = usable.agg(F.max_by(F.struct("doc_id", "fetched_at", "body"), F.struct("fetched_at", "doc_id")).alias("d"))
    # Only the document that won is taken apart into its stations.
    return with_entries(best.where(F.col("d").isNotNull()).select("d.*")).select("doc_id", "fetched_at", "_entries", "_n_stations")


def information_of(doc: DataFrame) -> DataFrame:
    """Station rows of a one-row document frame (from ``current_document``), with the entry's position."""
    return doc.select(F.inline("_entries")).select(
        "station_id", "pos", *information_fields(F.col("e")),
        F.col("e.short_name").isNull().alias("_code_absent"),
        F.col("e.name").isNull().alias("_name_absent"),
    )


def status_of(doc: DataFrame) -> DataFrame:
    return doc.select("_n_stations", F.inline("_entries")).select("station_id", "_n_stations", *status_fields(F.col("e")))


def current_information(info_docs: DataFrame, as_of) -> DataFrame:
    """Station rows of the current information document, with the entry's position."""
    return information_of(current_document(info_docs, as_of))


def current_status(status_docs: DataFrame, as_of) -> DataFrame:
    return status_of(current_document(status_docs, as_of))


def feed_state(info_doc: DataFrame, status_doc: DataFrame) -> DataFrame:
    """Each station of two one-row document frames: current information and status side by side.

    ``feed_available`` says the status document lists any station.
    """
    info = information_of(info_doc).select("station_id", *INFO_COLUMNS, F.lit(True).alias("in_information"))
    status = status_of(status_doc).select("station_id", "bikes_available", "docks_available", F.lit(True).alias("in_status"))
    # The status document is one row; its flag joins on a constant key.
    flag = status_doc.select(F.lit(1).alias("_one"), (F.col("_n_stations") > 0).alias("feed_available"))
    return (
        info.join(status, "station_id", "full")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(flag), "_one", "left")
        .select(
            "station_id", "station_code", "name", "capacity", "bikes_available", "docks_available",
            F.coalesce("in_information", F.lit(False)).alias("in_information"),
            F.coalesce("in_status", F.lit(False)).alias("in_status"),
            F.coalesce("feed_available", F.lit(False)).alias("feed_available"),
        )
    )


def current_feed_state(info_docs: DataFrame, status_docs: DataFrame, as_of) -> DataFrame:
    """Each station's current information and status, each feed replaced whole by its latest poll."""
    return feed_state(current_document(info_docs, as_of), current_document(status_docs, as_of))


def list_stations(info_docs: DataFrame, status_docs: DataFrame, as_of) -> DataFrame:
    """Every station of the current information feed with its current bikes and docks.

    An absent ``short_name`` lists as ``""``, an absent name as NULL; a station without a status
    entry has 0 bikes and docks; an explicit null count stays NULL.
    """
    info = current_information(info_docs, as_of)
    status = current_status(status_docs, as_of).select(
        "station_id", "bikes_available", "docks_available", F.lit(True).alias("_has_status")
    )
    return info.join(status, "station_id", "left").select(
        "station_id",
        F.when(F.col("_code_absent"), F.lit("")).otherwise(F.col("station_code")).alias("station_code"),
        F.when(~F.col("_name_absent"), F.col("name")).alias("name"), "latitude", "longitude", "capacity",
        F.when(F.col("_has_status"), F.col("bikes_available")).otherwise(F.lit(0).cast("bigint")).alias("bikes_available"),
        F.when(F.col("_has_status"), F.col("docks_available")).otherwise(F.lit(0).cast("bigint")).alias("docks_available"),
    )


def active_stations(info_docs: DataFrame, status_docs: DataFrame, as_of) -> DataFrame:
    """Stations the nightly jobs work on: a non-empty code and a non-negative bike count."""
    return list_stations(info_docs, status_docs, as_of).where(
        F.col("station_code").isNotNull() & (F.col("station_code") != "") & (F.col("bikes_available") >= 0)
    ).select("station_id", "station_code", "name", "capacity", "bikes_available", "docks_available")


def code_index(stations: DataFrame, keys: list[str]) -> DataFrame:
    """Code lookup maps: one row per ``keys`` with ``map<code, station_id>``.

    ``stations`` has ``keys``, ``station_id``, ``station_code`` and ``pos``.
    Entries with a NULL or empty code are left out; when two entries share a
    code the later one wins.  A map holds one document's stations, so its
    size is bounded by the feed, not by the data.
    """
    latest = (
        stations.where(F.col("station_code").isNotNull() & (F.col("station_code") != ""))
        .groupBy(*keys, "station_code")
        .agg(F.max_by("station_id", "pos").alias("station_id"))
    )
    return latest.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("station_code", "station_id"))).alias("_codes")
    )


def code_forms(code: Column) -> list[Column]:
    """The forms tried in order: as typed; zero-padded to 3 if shorter; leading zeros stripped."""
    padded = F.when(F.length(code) < 3, F.lpad(code, 3, "0"))
    stripped = F.regexp_replace(code, "^0+", "")
    stripped = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    return [code, padded, stripped]


def resolve_codes(requests: DataFrame, code_col: str, index: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``station_id`` and ``station_code`` resolved from ``code_col``; the first form found wins.

    ``index`` comes from ``code_index``: one join on ``keys`` brings the
    lookup map, and each form is a map lookup.
    """
    joined = requests.join(index, keys, "left")
    codes = F.col("_codes")
    forms = code_forms(F.col(code_col))
    found = [F.when(f.isNotNull() & F.map_contains_key(codes, f), f) for f in forms]
    code = F.coalesce(*found)
    return joined.withColumn("station_code", code).withColumn(
        "station_id", F.when(F.col("station_code").isNotNull(), F.element_at(codes, F.col("station_code")))
    ).drop("_codes")


def bare_code(code: Column) -> Column:
    """A code without leading zeros, which all forms of a typed code share; ``"0"`` if nothing is left."""
    return code_forms(code)[2]


def resolve_in_documents(requests: DataFrame, code_col: str, stations: DataFrame, doc: str, fields: list[str]) -> DataFrame:
    """Add ``station_id``, ``station_code`` and ``fields`` of the station that ``code_col`` names in the request's document.

    ``stations`` has ``doc``, ``station_id``, ``station_code``, ``pos`` and
    ``fields``.  Requests meet only the few stations of their document whose
    codes differ from theirs in leading zeros at most.
    """
    named = stations.where(F.col("station_code").isNotNull() & (F.col("station_code") != ""))
    alike = named.groupBy(doc, bare_code(F.col("station_code")).alias("_bare")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "station_code", "station_id", *fields)), asc=False).alias("_alike")
    )
    joined = requests.withColumn("_bare", bare_code(F.col(code_col))).join(alike, [doc, "_bare"], "left")
    # Of entries with one code the later wins, which sorting put first.

    def named(form: Column) -> Column:
        return F.try_element_at(F.filter("_alike", lambda s: s["station_code"] == form), F.lit(1))

    hit = F.coalesce(*[named(form) for form in code_forms(F.col(code_col))])
    return joined.withColumn("_hit", hit).select(
        *requests.columns, *[F.col(f"_hit.{c}").alias(c) for c in ("station_id", "station_code", *fields)]
    )


def resolve_station_codes(requested: DataFrame, info_docs: DataFrame, as_of) -> DataFrame:
    """Resolve each distinct requested code against the information document current at ``as_of``."""
    stations = current_information(info_docs, as_of).withColumn("_doc", F.lit(1))
    index = code_index(stations, ["_doc"])
    codes = requested.select(F.col("station_code").alias("requested_code")).distinct().withColumn("_doc", F.lit(1))
    return resolve_codes(codes, "requested_code", F.broadcast(index), ["_doc"]).select(
        "requested_code", "station_id", "station_code"
    )


STATE_COLUMNS = [
    "station_id", "station_code", "name", "latitude", "longitude", "capacity",
    "bikes_available", "docks_available", "is_installed", "is_renting", "is_returning", "last_reported",
]


def combine_state(resolved: DataFrame, info: DataFrame, status: DataFrame, keys: list[str]) -> DataFrame:
    """Join resolved codes to information and status rows; ``found`` needs both.

    ``info`` and ``status`` carry ``keys`` and ``station_id``; presence is
    tracked by a marker column, never by values, since values may be NULL.
    """
    i = info.select(*keys, "station_id", *[F.col(c).alias(f"_i_{c}") for c in INFO_COLUMNS], F.lit(True).alias("_in_i"))
    s = status.select(*keys, "station_id", *[F.col(c).alias(f"_s_{c}") for c in STATUS_VALUE_COLUMNS], F.lit(True).alias("_in_s"))
    joined = resolved.join(i, [*keys, "station_id"], "left").join(s, [*keys, "station_id"], "left")
    found = F.coalesce(F.col("_in_i") & F.col("_in_s"), F.lit(False))

    def pick(c: Column) -> Column:
        return F.when(found, c)

    return joined.select(
        "*",
        found.alias("found"),
        *[pick(F.col(f"_i_{c}")).alias(f"state_{c}") for c in INFO_COLUMNS],
        *[pick(F.col(f"_s_{c}")).alias(f"state_{c}") for c in STATUS_VALUE_COLUMNS],
        pick(F.col("station_id")).alias("state_station_id"),
    ).drop(*[c for c in joined.columns if c.startswith("_i_") or c.startswith("_s_")], "_in_i", "_in_s")


def station_state(requested: DataFrame, info_docs: DataFrame, status_docs: DataFrame, as_of) -> DataFrame:
    """Current combined information and status for every distinct requested code."""
    resolved = resolve_station_codes(requested, info_docs, as_of).withColumn("_doc", F.lit(1)).drop("station_code")
    info = current_information(info_docs, as_of).withColumn("_doc", F.lit(1))
    status = current_status(status_docs, as_of).withColumn("_doc", F.lit(1))
    state = combine_state(resolved, info, status, ["_doc"])
    return state.select("requested_code", "found", *[F.col(f"state_{c}").alias(c) for c in STATE_COLUMNS])
