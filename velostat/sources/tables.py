"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from velostat.schemas import TABLES

#: Optional inputs of the forecast features.
FEATURE_TABLES = {"station_features", "station_activity", "holidays"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema.

    The declared schema means columns are never inferred, so a job reads the
    same types whatever files a folder holds; Parquet still prunes columns
    and pushes filters into the scan.  A feature table that the folder lacks
    is empty, so forecasts fall back to the documented defaults.
    """
    try:
        return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    except AnalysisException as missing:
        if name in FEATURE_TABLES and missing.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], TABLES[name])
        raise
