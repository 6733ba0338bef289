"""Validation of forecast request bodies.

A bad request gets a ``reject_reason`` instead of failing the job, so one
malformed body never stops a batch of thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions import json as J
from velostat.schemas import WEATHER_FIELDS

MODELS = ["m1", "m2"]
DEFAULT_MODEL = "m1"


def request_weather_values(body_variant) -> list:
    """Each weather field as the validator reads it: a number, a decimal string, else NULL."""
    return [J.strict_number(body_variant, f"$.{f}").alias(f) for f in WEATHER_FIELDS]


def validate_forecast_requests(requests: DataFrame) -> DataFrame:
    """Parse and check request bodies: six required numbers and an optional model of m1 or m2."""
    parsed = requests.withColumn("_v", J.parse("body"))
    parsed = parsed.withColumn("_obj", F.coalesce(J.is_object(F.col("_v")), F.lit(False)))
    parsed = parsed.select("*", *request_weather_values(F.col("_v")))
    model_field = J.field(F.col("_v"), "$.model")
    model_text = F.when(F.schema_of_variant(model_field) == "STRING", F.try_variant_get(model_field, "$", "string"))
    model = F.when(model_field.isNull(), F.lit(DEFAULT_MODEL)).when(model_text.isin(*MODELS), model_text)
    parsed = parsed.withColumn("_model", model)
    reason = F.when(~F.col("_obj"), F.lit("bad_json"))
    for f in WEATHER_FIELDS:
        reason = reason.when(F.col(f).isNull(), F.lit(f"missing_or_invalid_{f}"))
    reason = reason.when(F.col("_model").isNull(), F.lit("invalid_model"))
    parsed = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        "request_id", "received_at", "station_code",
        *[F.when(ok, F.col(f)).alias(f) for f in WEATHER_FIELDS],
        F.when(ok, F.col("_model")).alias("model"),
        "reject_reason",
    )
