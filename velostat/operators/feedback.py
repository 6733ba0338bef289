"""Feedback submissions: validation, the per-client rate limit and the daily summary.

The rate limit is a recurrence: whether a submission is admitted depends on
which earlier ones were admitted, so it cannot be a sliding-window count.
Each key's rows are split into runs separated by pauses of 60 seconds or
more (the limit forgets everything over such a pause), the runs are
hash-partitioned and sorted, and a pass walks each run in order keeping only
the admitted times of the last 60 seconds (at most five).  A key that sends
a third of all rows thus spreads over many tasks, with constant memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import local_date

MAX_TEXT_CHARS = 250
LIMIT_COUNT = 5
LIMIT_WINDOW_SECONDS = 60
UNKNOWN_CLIENT = "unknown"


def validate_feedback(events: DataFrame) -> DataFrame:
    """Accept every submission except a text longer than 250 characters (code points)."""
    too_long = F.coalesce(F.char_length("text") > MAX_TEXT_CHARS, F.lit(False))
    return events.select(
        "received_at", "client_ip", "thumb", "text",
        (~too_long).alias("accepted"),
        F.when(too_long, F.lit("text_too_long")).alias("reject_reason"),
    )


WINDOW_MICROS = LIMIT_WINDOW_SECONDS * 1_000_000


def admit_in_order(times, admitted: deque, seeds=None) -> np.ndarray:
    """Decide rows of one key given in order; ``admitted`` holds earlier admitted times and is updated.

    ``seeds`` marks rows already known to be admitted (decided before); they
    enter the window without being judged again.
    """
    out = np.zeros(len(times), dtype=bool)
    for i, t in enumerate(times):
        while admitted and t - admitted[0] >= WINDOW_MICROS:
            admitted.popleft()
        if (seeds is not None and seeds[i]) or len(admitted) < LIMIT_COUNT:
            admitted.append(t)
            out[i] = True
    return out


def _admit_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk rows sorted by (key, time, text, thumb) and mark admissions; state survives across batches."""
    key = None
    admitted: deque = deque()
    for pdf in batches:
        keys = pdf["_key"].to_numpy()
        times = pdf["_t"].to_numpy(dtype=np.int64)
        seeds = pdf["_seed"].to_numpy(dtype=bool) if "_seed" in pdf else None
        out = np.zeros(len(pdf), dtype=bool)
        start = 0
        for i in range(1, len(pdf) + 1):
            if i == len(pdf) or keys[i] != keys[start]:
                if keys[start] != key:
                    key = keys[start]
                    admitted.clear()
                out[start:i] = admit_in_order(times[start:i], admitted, None if seeds is None else seeds[start:i])
                start = i
        yield pdf.drop(columns=["_key", "_t"]).assign(admitted=out)


def with_sessions(keyed: DataFrame) -> DataFrame:
    """Add ``_session``: the start time of the row's run of submissions without a 60-second pause.

    The limit's state is empty after any pause of 60 seconds or more, so runs
    are independent and a busy key is split into many of them.  Gaps are found
    inside (key, hour) windows; a row that opens an hour looks back through a
    per-key summary of earlier hours (one row per hour), so no window ever
    spans a key's whole history.
    """
    hour = 3600 * 1_000_000
    rows = keyed.withColumn("_h", F.floor(F.col("_t") / hour))
    in_hour = Window.partitionBy("_key", "_h").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_hour))
    hours = rows.groupBy("_key", "_h").agg(F.max("_t").alias("_last"), F.min("_t").alias("_first"))
    by_hour = Window.partitionBy("_key").orderBy("_h")
    hours = hours.withColumn("_prev_last", F.lag("_last").over(by_hour))
    opens_hour = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= WINDOW_MICROS)
    hours = hours.withColumn("_open_start", F.when(opens_hour, F.col("_first")))
    rows = rows.join(hours.select("_key", "_h", "_prev_last", "_open_start"), ["_key", "_h"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    starts = F.when(prev.isNull() | (F.col("_t") - prev >= WINDOW_MICROS), F.col("_t"))
    rows = rows.withColumn("_start", starts)
    # Latest start in each hour, then carried to later hours that open without a pause.
    latest = rows.groupBy("_key", "_h").agg(F.max("_start").alias("_latest"))
    latest = latest.withColumn("_carry", F.last("_latest", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(latest.select("_key", "_h", "_carry"), ["_key", "_h"])
    session = F.coalesce(F.max("_start").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)), F.col("_carry"))
    return rows.withColumn("_session", session).drop("_h", "_prev", "_prev_last", "_open_start", "_start", "_carry")


def client_key(ip) -> F.Column:
    """The limit's key: the client address, or ``unknown`` for every row without one."""
    return F.coalesce(F.col(ip) if isinstance(ip, str) else ip, F.lit(UNKNOWN_CLIENT))


def rate_limit(accepted: DataFrame, partitions: int | None = None, seeded: bool = False) -> DataFrame:
    """Mark each submission ``admitted`` under the limit of 5 admitted per client per 60 seconds.

    The key is the client address, or ``unknown`` for all rows without one.
    Within a key rows are taken by time, then text and thumb (NULLs first).
    With ``seeded``, rows whose ``_seed`` is true are admitted rows decided
    earlier: they count toward the limit and are returned as admitted.
    """
    keyed = accepted.select(
        "received_at", "client_ip", "thumb", "text",
        (F.col("_key") if "_key" in accepted.columns else client_key("client_ip")).alias("_key"),
        F.unix_micros("received_at").alias("_t"),
        *([F.col("_seed")] if seeded else []),
    )
    n = partitions or int(accepted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sessions = with_sessions(keyed)
    ordered = sessions.repartition(n, "_key", "_session").sortWithinPartitions(
        "_key", "_session", "_t", F.col("text").asc_nulls_first(), F.col("thumb").asc_nulls_first()
    ).withColumn("_key", F.concat_ws("\u0001", F.col("_key"), F.col("_session").cast("string"))).drop("_session")
    schema = "received_at timestamp, client_ip string, thumb string, text string" + (", _seed boolean" if seeded else "")
    return ordered.mapInPandas(_admit_sorted, schema + ", admitted boolean")


def rate_limit_feedback(events: DataFrame) -> DataFrame:
    """Validated submissions with their rate-limit decision."""
    ok = validate_feedback(events).where(F.col("accepted")).drop("accepted", "reject_reason")
    return rate_limit(ok)


def stored_feedback_rows(events: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The rows the feedback store keeps: admitted submissions without the client address."""
    admitted = rate_limit_feedback(events).where(F.col("admitted"))
    return admitted.select(
        F.col("received_at").alias("timestamp"), "thumb", "text", local_date("received_at", tz).alias("local_date")
    )


def feedback_daily_summary(stored: DataFrame) -> DataFrame:
    """Thumbs up and down, other ratings, missing ratings and comments with text, per local day."""
    thumb = F.lower(F.regexp_replace("thumb", r"^\s+|\s+$", ""))
    return stored.groupBy("local_date").agg(
        F.count("*").alias("total"),
        F.count_if(thumb == "up").alias("thumbs_up"),
        F.count_if(thumb == "down").alias("thumbs_down"),
        F.count_if(F.col("thumb").isNotNull() & ~thumb.isin("up", "down")).alias("other_thumb"),
        F.count_if(F.col("thumb").isNull()).alias("no_thumb"),
        F.count_if(F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))).alias("with_text"),
    )
