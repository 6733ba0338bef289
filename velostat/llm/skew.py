"""Joins and row numbers that hold up when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.tables import stage

#: A key with more rows than this share of the table is crowded, so there are fewer crowded keys than its inverse.
_SHARE = 1 / 1000
#: Rows that a task joins on one key without trouble.
_FEW = 10_000


def join_crowded(many: DataFrame, one: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of staged rows to a table with one row per key.

    The matches of crowded keys (under a thousand) are broadcast, so their rows
    stay where they are; all others meet by shuffle.
    """
    n = many.count()
    if n <= _FEW:
        return many.join(one, on)
    crowded = stage(many.groupBy(*on).count().filter(F.col("count") > max(_FEW, n * _SHARE)).select(*on), "crowded-keys")
    if not crowded.first():
        return many.join(one, on)
    known = stage(one.join(F.broadcast(crowded), on), "crowded-matches")
    rest = many.join(F.broadcast(crowded), on, "left_anti").join(one, on)
    return many.join(F.broadcast(known), on).unionByName(rest)


def number_within(rows: DataFrame, group: str, order: list[Column | str], place: str, size: str) -> DataFrame:
    """Add each row's ``place`` in its group, from 1, and the group's ``size``; ``chunk`` tells pieces of a group apart.

    Rows are dealt by range, so a huge group spreads over many chunks.  Only
    groups that cross from one chunk to the next need to know what came before;
    these are fewer than the chunks, so their offsets are broadcast.
    """
    dealt = stage(rows.repartitionByRange(group, *order).withColumn("chunk", F.spark_partition_id()), "numbered-rows")
    piece = Window.partitionBy(group, "chunk")
    local = dealt.withColumn(place, F.row_number().over(piece.orderBy(*order)).cast("long")).withColumn(size, F.count(F.lit(1)).over(piece))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (
        dealt.groupBy(group, "chunk").agg(F.count(F.lit(1)).alias("n"))
        .select(group, "chunk", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("all"), F.count(F.lit(1)).over(whole).alias("chunks"))
        .filter("chunks > 1")
        .drop("chunks")
    )
    return (
        local.join(F.broadcast(stage(offsets, "numbered-offsets")), [group, "chunk"], "left")
        .withColumn(place, F.col(place) + F.coalesce("before", F.lit(0)))
        .withColumn(size, F.coalesce("all", size))
        .drop("before", "all")
    )
