"""Driver-side parameter arithmetic: turning ``as_of`` and day ranges into literals.

Bounds computed here become literal predicates on ``snapshot_time``, which
Parquet pushes into the scan, so a job over a few days reads only those days.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

DEFAULT_AS_OF = "2025-03-11T00:00:00Z"


def as_datetime(value) -> _dt.datetime:
    """An aware UTC datetime from an ISO string or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def as_date(value) -> _dt.date:
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        return value.date()
    return value


def local_day(as_of, tz: str) -> _dt.date:
    """The local calendar date of an instant."""
    return as_datetime(as_of).astimezone(ZoneInfo(tz)).date()


def local_midnight(day: _dt.date, tz: str) -> _dt.datetime:
    """The UTC instant at which local ``day`` starts."""
    return _dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).astimezone(_dt.timezone.utc)


def day_range_bounds(first: _dt.date, last: _dt.date, tz: str) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC instants ``[start, end)`` covering local days ``first`` through ``last``."""
    return local_midnight(first, tz), local_midnight(last + _dt.timedelta(days=1), tz)
