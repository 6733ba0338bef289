"""Session and shared-folder helpers for jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "velostat", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured the way the jobs expect: UTC session zone, AQE on, no UI.

    ``checkpoint_dir`` is where jobs stage tables; without it they use a new private folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without it
    gets a fresh private folder (as in tests), kept as the context's checkpoint
    folder so that later calls find it again; a cluster session must name a
    shared folder, because a machine-local one would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="velostat-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/velostat/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Several later steps can then share the rows, and a lost executor re-reads
    files instead of repeating the steps before.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
