"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of links ``a``-``b`` (longs) with the smallest node of their component, as ``node`` and ``root``.

    Each round merges every node into its smallest neighbour, which at least
    halves the linked nodes.
    """
    links = stage(links.select("a", "b").filter("a <> b").distinct(), "components-links")
    roots = None
    while links.first():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("into")), "components-step")
        if roots is None:
            roots = into.withColumnRenamed("into", "root")
        else:
            step = into.select(F.col("node").alias("root"), "into")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        roots = stage(roots, "components-roots")
        a, b = (into.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in "ab")
        links = links.join(a, "a").join(b, "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
        links = stage(links.filter("a <> b").distinct(), "components-links")
    return links.sparkSession.createDataFrame([], "node long, root long") if roots is None else roots
