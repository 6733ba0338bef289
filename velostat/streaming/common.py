"""Stream sources, idempotent sinks and a run-until-caught-up helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostat.schemas import TABLES


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` landed as Parquet in ``folder`` (``name.parquet`` files or a ``name.parquet/`` folder), as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet")


def stream_files(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files of table ``name`` directly under ``folder``, as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch_versions(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each micro-batch's rows under ``batch_id=<n>``.

    A replayed batch overwrites its own folder with the same rows, so the
    table is exactly-once across failures and restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "snappy").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest version of each key written by ``write_batch_versions``."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in (*keys, "batch_id")]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_available_now(writer) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has processed all landed input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

