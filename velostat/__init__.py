"""velostat: bike-share station telemetry analytics on Apache Spark.

The library turns landed GBFS feed documents and stored station snapshots
into series, time-of-day profiles, forecast features and forecasts, and
processes the API request and feedback logs.  Every operator is a plain
function from DataFrames to a DataFrame that covers all stations in one job;
the continuous parts also have Structured Streaming forms.
"""

LOCAL_TZ = "America/Mexico_City"
