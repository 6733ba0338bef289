"""Top-k rows per group without sending a whole group to one task.

Rows are first ranked inside ``spread`` hash slices of each group and only
each slice's best ``k`` survive; the final ranking then sees at most
``k * spread`` rows per group.  A group with millions of candidates (a busy
day's client addresses) is thus ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, entity: list[str], place: str = "place", spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 in ``place``.

    ``entity`` identifies a row within its group (used to spread a group).
    ``order`` must be a total order for places to be deterministic.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*entity), F.lit(spread)))
    first = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*order)))
    kept = first.where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = kept.withColumn(place, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int"))
    return ranked.where(F.col(place) <= k)
