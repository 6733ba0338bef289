"""Reading input tables and staging intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Cuts the lineage, so that lost executors never cause a recomputation from
    the texts, and gives every later reader the same rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _is_parquet_scan(docs: DataFrame) -> bool:
    """Whether every row of ``docs`` is one row of a Parquet file, at most filtered and with chosen columns."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"


def number_rows(docs: DataFrame, name: str) -> DataFrame:
    """Add a unique long ``name`` that stays the same however often the rows are read.

    It is made of the row's file and its place in the file, so decisions on
    single rows can be joined back even if ids repeat or are null.  Rows that
    don't come straight from Parquet files (unions, joins and exploded rows, say)
    are staged first.
    """
    if not _is_parquet_scan(docs):
        docs = stage(docs, "rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias(f"{name}_file"), F.col("_metadata.row_index").alias(f"{name}_index"))
    files = placed.select(f"{name}_file").distinct()
    files = files.withColumn(name, F.row_number().over(Window.orderBy(f"{name}_file")).cast("long"))
    number = F.shiftleft(name, 40) + F.col(f"{name}_index")
    return placed.join(files, f"{name}_file").select(*docs.columns, number.alias(name))
