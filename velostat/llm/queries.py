"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.conversation_trie import conversation_trie
from velostat.llm.decontamination import find_leaks
from velostat.llm.exact_dedup import exact_duplicates
from velostat.llm.jaccard_join import similar_documents
from velostat.llm.language import identify, train
from velostat.llm.mixing import mix_sources
from velostat.llm.packing import pack_documents
from velostat.llm.periodic_runs import collapse_runs
from velostat.llm.repeats import remove_repeats
from velostat.llm.sharding import assign_shards
from velostat.llm.tables import read_table
from velostat.llm.tokens import locate, read_records, write_tokens
from velostat.llm.toxicity import score_toxicity
from velostat.llm.url_filter import LOW_VALUE_WORDS, filter_urls, site_rule, word_rule
from velostat.session import run_dir

SHARDS = 40
#: Verdict and site of the rules on whole sites and their sections.
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule and verdict for its address."""
    rules = [site_rule(*r) for r in SITE_RULES] + [word_rule("block", w) for w in LOW_VALUE_WORDS]
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix of all sources takes from it."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and its place in it; the shards hold nearly equal bytes."""
    records, _ = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return records.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _fold(folds: int) -> Column:
    """A document's fold for held-out measurements."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; one fold of five is held out from learning."""
    labels = read_table(spark, data_dir, "labels").filter(_fold(5) != 0)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then find each one through the index and report its record."""
    docs = read_table(spark, data_dir, "documents")
    store = run_dir(spark, "tokens")
    write_tokens(docs, store)
    return (
        locate(spark, store, docs.select("doc_id"))
        .join(read_records(spark, store), ["shard", "chunk", "record"])
        .select("doc_id", "start", "n_tokens", "ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; one fold of three is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.filter(_fold(3) != 1))
    return identify(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "edits")


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of documents that share most of their word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what removing repeated passages of 400 bytes and more leaves of it."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    runs = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(runs, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 for each node over its lists of ids, which arrive in order."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        rows = []
        for *node, ids in batch[["depth", "print_a", "print_b", "ids"]].itertuples(index=False):
            if node != key:
                if key:
                    rows.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(rows, columns=["depth", "print_a", "print_b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["depth", "print_a", "print_b", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of a conversation, who begins and ends with it, and the words saved by keeping it once."""
    nodes, ends = conversation_trie(turns, conversations)
    key = ["depth", "print_a", "print_b"]
    # Ids are joined to short lists where they lie, so even a node where a third of all conversations end is a small stream.
    lists = ends.groupBy(*key, F.shiftright("conv_id", 9).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = lists.repartition(*key).sortWithinPartitions(*key, "range").mapInPandas(_digest, "depth long, print_a long, print_b long, ends_sha256 string")
    return nodes.join(digests, key, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of a document in the packed training sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
