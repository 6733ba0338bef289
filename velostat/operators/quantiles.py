"""Exact percentiles per group without holding a group's values in one task.

The value at rank ``r`` of a group (0-based, ascending) is found in two passes:

1. Count the values of each group per **bucket** of a monotone log-scale key
   (1/64 of an octave wide), keeping each bucket's min and max.  A running
   sum over a group's buckets (a few thousand rows at most, whatever the
   data size) shows which bucket holds each needed rank.
2. Rank only the rows of the needed buckets.  A bucket whose min equals its
   max needs no ranking at all, so even a value repeated across a third of a
   group costs nothing here.

Percentiles interpolate linearly between the values at ``floor(q * (n - 1))``
and the next rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 64


def bucket_key(v: Column) -> Column:
    """A key that never decreases as ``v`` grows; equal values share a key."""
    mag = F.floor(F.log2(F.abs(v) + 1.0) * BUCKETS_PER_OCTAVE)
    return (F.signum(v) * (mag + 1)).cast("bigint")


def exact_percentiles(df: DataFrame, groups: list[str], value: str, qs: list[float], names: list[str]) -> DataFrame:
    """One row per group: ``n`` and each percentile ``q`` (linear interpolation) under its name."""
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rows = rows.withColumn("_b", bucket_key(F.col("_v")))
    buckets = rows.groupBy(*groups, "_b").agg(F.count("*").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    running = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("_end", F.sum("_c").over(running)).withColumn("_start", F.col("_end") - F.col("_c"))
    totals = buckets.groupBy(*groups).agg(F.sum("_c").alias("n"))
    wanted = totals.select(
        *groups, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("qi"), F.lit(q).alias("q"), (F.lit(q) * (F.col("n") - 1)).alias("pos"))
            for i, q in enumerate(qs)
        ])).alias("_w"),
    ).select(*groups, "n", "_w.*")
    ranks = wanted.select(
        *groups, "qi", "q", "pos",
        F.explode(F.array_distinct(F.array(F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint")))).alias("rank"),
    )
    located = ranks.join(buckets, [*groups], "inner").where((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_end")))
    single = located.where(F.col("_lo") == F.col("_hi")).select(*groups, "qi", "q", "pos", "rank", F.col("_lo").alias("_value"))
    mixed = located.where(F.col("_lo") != F.col("_hi")).select(*groups, "_b", "qi", "q", "pos", "rank", "_start")
    need = mixed.select(*groups, "_b").distinct()
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_v")
    ranked = rows.join(need, [*groups, "_b"], "left_semi").withColumn("_r", F.row_number().over(in_bucket) - 1)
    picked = mixed.join(ranked, [*groups, "_b"]).where(F.col("_r") == F.col("rank") - F.col("_start")).select(
        *groups, "qi", "q", "pos", "rank", F.col("_v").alias("_value")
    )
    values = single.unionByName(picked)
    per_q = values.groupBy(*groups, "qi", "pos").agg(
        F.min_by("_value", "rank").alias("_low"), F.max_by("_value", "rank").alias("_high"), F.min("rank").alias("_lr")
    ).select(*groups, "qi", (F.col("_low") + (F.col("pos") - F.col("_lr")) * (F.col("_high") - F.col("_low"))).alias("_p"))
    wide = per_q.groupBy(*groups).agg(*[F.first(F.when(F.col("qi") == i, F.col("_p")), ignorenulls=True).alias(n) for i, n in enumerate(names)])
    return totals.join(wide, groups, "left")
