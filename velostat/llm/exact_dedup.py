"""Exact duplicates: sorted digest runs merged in a tree of rounds.

Each input partition is one run of text digests.  A round merges ``fan_in``
neighbouring runs into one and keeps, for every digest, the smallest document
id and the number of copies.  Copies inside a run collapse before anything is
shuffled, so a text that fills a third of the table costs one row per run.
Only digests travel; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.tables import stage

#: A run of white space that is not already one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def merge_runs(runs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Merge digest runs until one is left: one row per digest with its first document and copy count.

    ``runs`` has ``digest``, ``n_bytes``, ``run`` (from 0), ``first`` and
    ``copies``.  Two rows are the same text only if digest and byte length both
    agree, which every round checks again.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    while True:
        runs = runs.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).alias("run")).agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        last //= fan_in
        if last == 0:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are equal up to white space; the smallest id of each group stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  A null text equals an
    empty one.  Null ids order last.  Of repeated rows that share the smallest
    id exactly one is kept.  An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    text = normalised(F.col(text_col))
    row = F.monotonically_increasing_id()
    rows = stage(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id",
            F.sha2("text", 256).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            row.alias("row"),
        ),
        "exact-duplicates",
    )
    groups = merge_runs(
        rows.select(
            "digest",
            "n_bytes",
            F.shiftright("row", 33).alias("run"),
            F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("first"),
            F.lit(1).cast("long").alias("copies"),
        ),
        fan_in,
    ).filter("copies > 1")
    return rows.join(groups, ["digest", "n_bytes"], "left").select(
        F.col("doc_id").alias(id_col),
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
