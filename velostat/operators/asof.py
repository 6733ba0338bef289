"""As-of joins written with equi-joins, windows and aggregates.

Spark has no as-of join.  Two shapes occur here:

* **nearest within a tolerance** (a lag of a forecast request): time is cut
  into bins twice the tolerance wide, so each target needs at most two bins;
  an equi-join on ``(key, bin)`` plus a range filter finds the candidates and
  ``min_by`` picks the closest.  Rows in bins that no target needs are dropped
  first, and everything that touches the rows is dealt by ``(key, bin)``, so
  they are shuffled once.
* **latest at or before** (the feed document current at a time): the versions
  of each hour become one short list that starts with the version carried over
  from before.  Each left row meets exactly one list, so it is joined once and
  never sorted, and the lists are copied a few times so that an hour with most
  of the left rows still spreads over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.localtime import MICROS_PER_HOUR, MICROS_PER_SECOND
from velostat.session import staged

#: Copies of each hour's versions, and so tasks that can share a busy hour.
HOUR_COPIES = 8


def nearest_within(
    targets: DataFrame,
    rows: DataFrame,
    key: str,
    target_time: str,
    row_time: str,
    tolerance_seconds: int,
    target_id: list[str],
    row_fields: list[str],
    arrival: str | None = None,
) -> DataFrame:
    """For each target, the row of the same ``key`` closest in time within the tolerance.

    Both ends are included; ties go to the earlier row.  Targets without a
    match keep ``matched = false`` and NULL fields.  ``target_id`` must
    identify a target row.  With ``arrival``, rows of one key and time are
    versions of each other and the one that arrived last counts.  Returns ``target_id`` columns, ``matched`` and
    ``row_fields`` (the row's time is included when listed).
    """
    width = 2 * tolerance_seconds * MICROS_PER_SECOND
    tol = tolerance_seconds * MICROS_PER_SECOND
    t_us = F.unix_micros(F.col(target_time))
    binned_targets = targets.select(
        *target_id, F.col(key).alias("_k"), t_us.alias("_t"),
        F.array_distinct(F.array(F.floor((t_us - tol) / width), F.floor((t_us + tol) / width))).alias("_bins"),
    ).select("*", F.explode("_bins").alias("_bin")).drop("_bins")
    r_us = F.unix_micros(F.col(row_time))
    binned_rows = rows.select(
        F.col(key).alias("_k"), F.floor(r_us / width).alias("_bin"), r_us.alias("_r"),
        *[F.col(f).alias(f"_f_{f}") for f in row_fields], *([F.col(arrival).alias("_arrival")] if arrival else []),
    ).join(binned_targets.select("_k", "_bin").distinct(), ["_k", "_bin"], "left_semi")
    if arrival:
        versions = Window.partitionBy("_k", "_bin", "_r").orderBy(F.col("_arrival").desc())
        binned_rows = binned_rows.withColumn("_nth", F.row_number().over(versions)).where("_nth = 1").drop("_nth", "_arrival")
    near = (F.col("_r").isNotNull()) & (F.abs(F.col("_r") - F.col("_t")) <= tol)
    # One long orders candidates by distance, then the earlier of two equally distant rows.
    rank = F.abs(F.col("_r") - F.col("_t")) * 2 + (F.col("_r") > F.col("_t")).cast("bigint")
    # A left join keeps targets without candidates; min_by skips rows whose ordering is NULL.
    # Each field is taken on its own, so fixed-width fields keep the aggregate hash-based.
    best = (
        binned_targets.join(binned_rows, ["_k", "_bin"], "left")
        .select(*target_id, F.when(near, rank).alias("_rank"), *[F.col(f"_f_{f}") for f in row_fields])
        .groupBy(*target_id)
        .agg(F.min("_rank").alias("_best"), *[F.min_by(f"_f_{f}", "_rank").alias(f) for f in row_fields])
    )
    return best.select(*target_id, F.col("_best").isNotNull().alias("matched"), *row_fields)


def latest_at_or_before(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    right_order: list[str],
    right_value: str,
    out: str,
) -> DataFrame:
    """Each left row with ``out``: ``right_value`` of the latest right row at or before its time.

    Right rows are ordered by ``right_time`` then ``right_order`` (all
    ascending; the last one wins).  Right rows at exactly the left time count.
    Left rows keep all their columns; ``out`` is NULL when no right row precedes.
    """
    version = F.struct(F.unix_micros(F.col(right_time)).alias("t"), *[F.col(c).alias(f"o{n}") for n, c in enumerate(right_order)], F.col(right_value).alias("v"))
    hour = F.floor(F.unix_micros(F.col(right_time)) / MICROS_PER_HOUR)
    # One row per hour with versions; an hour holds as many as the source publishes in it.
    hours = staged(right.groupBy(hour.alias("_hour")).agg(F.sort_array(F.collect_list(version)).alias("_versions")), "as-of-hours")
    last = F.element_at("_versions", -1)
    in_order = Window.orderBy("_hour")
    spans = hours.select("*", F.lag(last).over(in_order).alias("_before"), F.lead("_hour").over(in_order).alias("_next"))
    own = spans.select("_hour", F.concat(F.filter(F.array("_before"), lambda x: x.isNotNull()), "_versions").alias("_versions"))
    silent = spans.where(F.col("_next") > F.col("_hour") + 1).select(
        F.explode(F.sequence(F.col("_hour") + 1, F.col("_next") - 1)).alias("_hour"), F.array(last).alias("_versions")
    )
    copies = F.explode(F.sequence(F.lit(0), F.lit(HOUR_COPIES - 1))).alias("_copy")
    lists = own.unionByName(silent).select("*", copies)
    last_hour = hours.agg(F.max("_hour")).first()[0]  # its list holds for all times after it

    t = F.unix_micros(F.col(left_time))
    within = F.least(F.floor(t / MICROS_PER_HOUR), F.lit(last_hour).cast("long"))
    rows = left.select("*", t.alias("_t"), within.alias("_hour"), F.pmod(F.xxhash64(t), F.lit(HOUR_COPIES)).cast("int").alias("_copy"))
    found = F.try_element_at(F.filter("_versions", lambda x: x["t"] <= F.col("_t")), F.lit(-1))
    return rows.join(lists, ["_hour", "_copy"], "left").select(*left.columns, found["v"].alias(out))
