"""The corpus pipeline: from raw documents to a clean, mixed and sharded training corpus.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  Rows are
addressed by their place in the input files, so repeated and null ids are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.decontamination import find_leaks
from velostat.llm.jaccard_join import similar_documents
from velostat.llm.mixing import mix_sources
from velostat.llm.sharding import assign_shards
from velostat.llm.tables import number_rows, read_table, stage
from velostat.llm.toxicity import score_toxicity

SHARDS = 40
_ROW = "corpus_row"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(_ROW).distinct(), _ROW, "left_anti").drop(_ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more, as learned from the labelled ones."""
    rows = number_rows(docs, _ROW)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").join(rows.select("doc_id", _ROW), "doc_id")
    return _without(rows, score_toxicity(rows, labels, id_col=_ROW).filter("score >= 0.5"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares most of its five-word shingles."""
    rows = number_rows(docs, _ROW)
    return _without(rows, similar_documents(rows, id_col=_ROW).filter(F.col(_ROW) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = number_rows(docs, _ROW)
    return _without(rows, find_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=_ROW))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target share of words."""
    rows = number_rows(docs, _ROW)
    copies = mix_sources(rows, id_col=_ROW, random_by="doc_id").filter("copies > 0").select(_ROW, "copies")
    return rows.join(copies, _ROW).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``place`` there."""
    rows = number_rows(docs, _ROW)
    records, _ = assign_shards(rows, SHARDS, id_col=_ROW)
    return rows.join(records.select(_ROW, "shard", "place"), _ROW).drop(_ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
