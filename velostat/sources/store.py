"""The partitioned snapshot store and append-only log tables.

Snapshots are stored partitioned by ``year``, ``month`` and ``local_date``,
sorted inside each day by station code and time so Parquet row-group
statistics skip most of a day for one station.  Besides the snapshot
columns the store keeps the arrival order used to merge re-sent keys:
``ingest_seq`` for rows that came from the stored table and
``source_doc`` / ``source_pos`` for rows built from feed documents, which
always arrive later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS

PARTITIONS = ["year", "month", "local_date"]
ARRIVAL_COLUMNS = ["ingest_seq", "source_doc", "source_pos"]
STORE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS]
    + [T.StructField(c, T.LongType(), True) for c in ARRIVAL_COLUMNS]
    + [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("local_date", T.DateType(), True),
    ]
)


def arrival_order() -> Column:
    """Later arrivals sort higher: stored rows by ``ingest_seq``, then feed rows by document and entry."""
    return F.struct(
        F.col("source_doc").isNotNull().alias("from_feed"),
        F.coalesce(F.col("source_doc"), F.col("ingest_seq")).alias("seq"),
        F.coalesce(F.col("source_pos"), F.lit(0).cast("bigint")).alias("pos"),
    )


def merge_keep_last(rows: DataFrame) -> DataFrame:
    """One row per ``(snapshot_time, station_code)``; the latest arrival wins whole."""
    key = Window.partitionBy("local_date", "snapshot_time", "station_code").orderBy(arrival_order().desc())
    return rows.withColumn("_rn", F.row_number().over(key)).where(F.col("_rn") == 1).drop("_rn")


def to_store_layout(rows: DataFrame) -> DataFrame:
    """Columns in store order with the partition columns derived from ``local_date``."""
    for c in ARRIVAL_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("bigint"))
    return rows.select(
        *[F.col(n).cast(t) for n, t in SNAPSHOT_FIELDS],
        *[F.col(c).cast("bigint") for c in ARRIVAL_COLUMNS],
        F.year("local_date").alias("year"), F.month("local_date").alias("month"), "local_date",
    )


def write_days(rows: DataFrame, path: str) -> None:
    """Replace the local days present in ``rows`` at ``path``; other days stay as they are.

    Range partitioning on (day, code, time) spreads even a very large day over
    many tasks, and each task's output is sorted, so every file of a day is
    sorted by station code and time.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = to_store_layout(rows)
    order = ["year", "month", "local_date", "station_code", "snapshot_time"]
    (
        laid.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot store with its declared schema (partition columns included)."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def store_view(store: DataFrame) -> DataFrame:
    """The public columns of the store: snapshot columns and ``local_date``."""
    return store.select(*SNAPSHOT_COLUMNS, "local_date")


def append_partitioned(rows: DataFrame, path: str, schema: T.StructType, date_col: str = "local_date") -> None:
    """Append rows with a declared schema, partitioned by year, month and local date.

    Append only adds files, and a failed job commits none, so no stored day
    is ever rewritten or lost.
    """
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], date_col)
    (
        typed.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))
        .write.mode("append").option("compression", "snappy")
        .partitionBy("year", "month", date_col)
        .parquet(path)
    )


def read_days(spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    """Stored snapshot rows of local days ``first_day`` through ``last_day`` from the store at ``path``.

    The day range is a filter on the ``local_date`` partition column, so only
    those day folders are listed and read.
    """
    from velostat.functions.localtime import date_lit
    from velostat.functions.params import as_date

    first, last = as_date(first_day), as_date(last_day)
    rows = read_store(spark, path).where((F.col("local_date") >= date_lit(first)) & (F.col("local_date") <= date_lit(last)))
    return store_view(rows)
