"""Subtree totals of a huge tree by parallel contraction.

A tree may be as deep as it is large, so walking it level by level can take as
many joins as it has levels.  Contraction takes a logarithmic number.  Each
round first compresses: a node with a single child left only adds its own
values to that child's total, so whole chains of such nodes are taken out by
doubling their hops until each knows the end of its chain.  Then it rakes: the
leaves, whose totals are known, are added to their parents and go.  That at
least halves the leaves.  Afterwards the chains are put back, last round first,
each node's total being what it passed on the way plus the total at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.skew import join_crowded
from velostat.llm.tables import stage


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _chain_ends(links: DataFrame, values: list[str]) -> DataFrame:
    """For nodes linked to their only child ``next``: the ``end`` of the chain and the sums up to it."""
    inside = links.select(F.col("node").alias("next"), F.lit(True).alias("goes_on"))
    hops = stage(links.join(inside, "next", "left").select("node", "next", "goes_on", *values), "tree-hops")
    done, going = [hops.filter("goes_on is null")], hops.filter("goes_on")
    while going.first():
        reached = _union([*done, going]).select(
            F.col("node").alias("next"), F.col("next").alias("far"), F.col("goes_on").alias("far_on"), *[F.col(v).alias(f"far_{v}") for v in values]
        )
        hops = going.join(reached, "next").select(
            "node", F.col("far").alias("next"), F.col("far_on").alias("goes_on"), *[(F.col(v) + F.col(f"far_{v}")).alias(v) for v in values]
        )
        hops = stage(hops, "tree-hops")
        done.append(hops.filter("goes_on is null"))
        going = hops.filter("goes_on")
    return _union(done).select("node", F.col("next").alias("end"), *values)


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` (never null) over every node's subtree, the node included.

    ``tree`` has one row per ``node`` with its ``parent``, null for a root;
    both are longs.  Returns ``node`` and the sums under the values' names.  An
    empty tree gives an empty table.
    """
    live = stage(tree.select("node", "parent", *values), "tree-live")
    raked, chains = [live.select("node", *values).limit(0)], []
    while live.first():
        child = live.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("next"))
        links = stage(child.filter("n = 1").select("node", "next").join(live, "node"), "tree-links")
        gifts = []
        if links.first():
            ends = stage(_chain_ends(links, values), "tree-chains")
            chains.append(ends)
            heads = links.select("node", "parent").join(links.select(F.col("next").alias("node")), "node", "left_anti").join(ends, "node")
            heads = stage(heads.select(F.col("end").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("moved"), *values), "tree-heads")
            gifts.append(heads.select(F.col("above").alias("node"), *values))
            live = live.join(links.select("node"), "node", "left_anti").join(heads.drop(*values), "node", "left")
            live = stage(live.select("node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), *values), "tree-compressed")
        parents = live.select(F.col("parent").alias("node"), F.lit(True).alias("inner")).distinct()
        sorted_out = stage(live.join(parents, "node", "left"), "tree-sorted")
        leaves = sorted_out.filter("inner is null")
        raked.append(leaves.select("node", *values))
        gifts.append(leaves.select(F.col("parent").alias("node"), *values))
        given = _union(gifts).filter("node is not null").groupBy("node").agg(*[F.sum(v).alias(f"given_{v}") for v in values])
        live = sorted_out.filter("inner").join(given, "node", "left")
        live = stage(live.select("node", "parent", *[(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values]), "tree-live")
    known = _union(raked)
    for ends in reversed(chains):
        total = known.select(F.col("node").alias("end"), *[F.col(v).alias(f"end_{v}") for v in values])
        back = join_crowded(ends, total, ["end"]).select("node", *[(F.col(v) + F.col(f"end_{v}")).alias(v) for v in values])
        known = known.unionByName(stage(back, "tree-expanded"))
    return known
