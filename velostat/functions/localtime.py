"""Local-time column expressions that do not depend on the session time zone.

Instants are stored in UTC; days, slots, weekdays and hours are local.  Each
helper works on epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` a caller's session uses, and every expression
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value) -> Column:
    """A literal UTC instant from an ISO string or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    """A literal date from an ISO string or a date."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.date_from_unix_date(F.lit((value - _dt.date(1970, 1, 1)).days))


def local_micros(ts, tz: str) -> Column:
    """Local wall-clock time of an instant, as microseconds since the local epoch."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts, tz: str) -> Column:
    """Local calendar date of an instant."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / MICROS_PER_DAY).cast("int"))


def local_time_of_day_micros(ts, tz: str) -> Column:
    return F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY))


def local_hour(ts, tz: str) -> Column:
    return F.floor(local_time_of_day_micros(ts, tz) / MICROS_PER_HOUR).cast("int")


def local_minute(ts, tz: str) -> Column:
    return F.floor(F.pmod(local_time_of_day_micros(ts, tz), F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE).cast("int")


def weekday_of_date(d) -> Column:
    """Weekday of a date with Monday 0 (1970-01-01 was a Thursday)."""
    return F.pmod(F.unix_date(_col(d)) + 3, F.lit(7)).cast("int")


def local_weekday(ts, tz: str) -> Column:
    return weekday_of_date(local_date(ts, tz))


def truncate_micros(ts, step_micros: int) -> Column:
    """Cut an instant down to a whole multiple of ``step_micros`` since the epoch.

    The local zone's offsets are whole hours, so cutting in UTC to seconds,
    minutes or 10 minutes gives the same boundaries as cutting local time.
    """
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def wall_to_instant(wall_ntz, tz: str) -> Column:
    """Read a naive local wall time as a time in ``tz`` and return the UTC instant.

    In a repeated hour the earlier instant is chosen; a wall time inside a
    skipped hour uses the offset in force before the change.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(wall_ntz))
    return F.to_utc_timestamp(F.timestamp_micros(micros), tz)


def local_wall_micros_to_instant(micros, tz: str) -> Column:
    """As ``wall_to_instant`` for a wall time given as local epoch microseconds."""
    return F.to_utc_timestamp(F.timestamp_micros(_col(micros)), tz)


def time_of_day_label(ts, tz: str, step_minutes: int = 10) -> Column:
    """Local time of day cut to ``step_minutes``, as ``HH:mm:ss``."""
    tod = local_time_of_day_micros(ts, tz)
    slot = F.floor(tod / (step_minutes * MICROS_PER_MINUTE)) * step_minutes
    return F.format_string("%02d:%02d:00", F.floor(slot / 60).cast("int"), F.pmod(slot, F.lit(60)).cast("int"))


_LOCAL_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?$"


def local_text_to_instant(text, tz: str) -> Column:
    """A local wall time written ``yyyy-MM-ddTHH:mm[:ss]`` as a UTC instant; NULL if malformed."""
    t = _col(text)
    ok = t.rlike(_LOCAL_TEXT)
    day = F.try_to_date(F.regexp_extract(t, _LOCAL_TEXT, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(t, _LOCAL_TEXT, 2).try_cast("bigint")
    mm = F.regexp_extract(t, _LOCAL_TEXT, 3).try_cast("bigint")
    ss = F.coalesce(F.regexp_extract(t, _LOCAL_TEXT, 4).try_cast("bigint"), F.lit(0).cast("bigint"))
    micros = F.unix_date(day).cast("bigint") * MICROS_PER_DAY + hh * MICROS_PER_HOUR + mm * MICROS_PER_MINUTE + ss * MICROS_PER_SECOND
    return F.when(ok & day.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60), local_wall_micros_to_instant(micros, tz))
