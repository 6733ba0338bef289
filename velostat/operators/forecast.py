"""Forecast status, horizon post-processing and the no-change baseline.

A horizon model predicts the change in occupancy.  Here a model is anything
that turns the feature columns into a delta ``Column``, so scoring stays inside the JVM plan and no row leaves it for Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat import LOCAL_TZ
from velostat.functions.localtime import MICROS_PER_MINUTE, local_hour, local_minute
from velostat.operators.features import is_operating

HORIZONS = [20, 40, 60]
STATUS_CODES = {"SUCCESS": 0, "STATION_NOT_FOUND": 1, "INSUFFICIENT_DATA": 2, "MODEL_NOT_LOADED": 3, "INVALID_FEATURES": 4}

DeltaModel = Callable[[], Column]


def stand_in_models() -> dict[int, DeltaModel | None]:
    """A fixed rule used to check the post-processing: trend for 20, negated 60-minute trend for 40, none for 60."""
    return {20: lambda: F.col("ocu_trend_1"), 40: lambda: -F.col("ocu_trend_6"), 60: None}


def clip(x: Column, lo: Column, hi: Column) -> Column:
    """``least(greatest(x, lo), hi)`` that keeps NULL as NULL (Spark's least/greatest skip NULLs)."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, lo), hi))


def occupancy_to_bikes(occupancy: Column, capacity: Column) -> Column:
    """Occupancy times capacity, rounded half to even, clamped to ``[0, capacity]``."""
    return clip(F.rint(occupancy * capacity), F.lit(0.0), capacity.cast("double")).cast("bigint")


def predicted(horizon: int, model: DeltaModel | None, tz: str = LOCAL_TZ) -> Column:
    """One horizon's forecast as a struct, from ``received_at``, ``ocu``, ``capacity`` and what the model reads.

    Closed at the horizon's local time: 0 and 0.  With a model: occupancy is
    ``ocu + delta`` clipped to ``[0, 1]``.  Without one: the current occupancy,
    unclipped.  Bikes are occupancy times capacity, rounded half to even and
    clamped.  The model is only evaluated for an open horizon.
    """
    at = F.timestamp_micros(F.unix_micros("received_at") + horizon * MICROS_PER_MINUTE)
    is_open = is_operating(local_hour(at, tz), local_minute(at, tz))
    expected = F.col("ocu") if model is None else clip(F.col("ocu") + model().cast("double"), F.lit(0.0), F.lit(1.0))
    # A one-element array gives the occupancy a name, so that the model stands in the plan once.
    occupancy = F.array(F.when(is_open, expected).otherwise(F.lit(0.0)))
    forecast = F.transform(occupancy, lambda o: F.struct(o.alias("occupancy"), occupancy_to_bikes(o, F.col("capacity")).alias("bikes")))[0]
    return F.struct(
        F.lit(horizon).alias("horizon_minutes"), at.alias("forecast_time"), forecast["occupancy"].alias("occupancy_predicted"),
        F.when(is_open, forecast["bikes"]).otherwise(F.lit(0).cast("bigint")).alias("bikes_predicted"), is_open.alias("is_open"),
    )


def postprocess_forecast(frame: DataFrame, models: dict[int, DeltaModel | None], tz: str = LOCAL_TZ) -> DataFrame:
    """One row per request and horizon with predicted occupancy and bikes, by the rules of ``predicted``."""
    each = F.explode(F.array(*[predicted(h, models.get(h), tz) for h in HORIZONS])).alias("_h")
    return frame.select("request_id", occupancy_to_bikes(F.col("ocu"), F.col("capacity")).alias("current_bikes"), each).select(
        "request_id", "_h.horizon_minutes", "_h.forecast_time", "_h.occupancy_predicted", "_h.bikes_predicted", "current_bikes", "_h.is_open"
    )
