"""Token-id files with keyed access.

Texts are encoded in ascending id order and written as chunks: one row with
the raw little-endian ids of about a million tokens and the end of each
record.  An index of small buckets maps every document id to its chunk and
record through a minimal perfect hash and a stored fingerprint, so one
document is found without a search.  All files go through Spark's writers and
live in any storage that the cluster shares.

A token store is a folder with the tables ``chunks`` and ``index``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm import mph
from velostat.llm.word_tokens import plain_words

_CHUNK_TOKENS = 1_000_000
_BUCKET_KEYS = 1024
#: Words whose ids a worker remembers before it starts afresh.
_CACHE_WORDS = 600_000
#: Characters of text whose words are looked up together.
_TURN = 4_000_000
#: Stands for a null id in the store.
_NO_ID = -(2**63)

_CHUNKS = "shard int, chunk int, keys array<long>, ends array<long>, width int, payload binary"
_INDEX = "bucket long, levels array<binary>, sizes array<int>, prints binary, places binary"


class WordEncoder:
    """Encodes whole texts by looking up each distinct word between ASCII white space once.

    Right for tokenizers that never join text across white space and drop it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = plain_words(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode new words: plain ones in bulk, the others as one text whose tokens' offsets tell them apart."""
        if self.plain and (plain := [w for w in words if self.plain.takes(w)]):
            self.known.update(zip(plain, self.plain.encode(plain)))
            words = [w for w in words if w not in self.known]
        if not words:
            return
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        begins = np.array([begin for begin, _ in encoded.offsets], np.int64)
        cuts = np.searchsorted(begins, ends).tolist()
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.known.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(words, [0, *cuts], cuts))

    def encode_some(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        if len(self.known) > _CACHE_WORDS:
            self.known = {}
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        found = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = (np.cumsum(sizes) - sizes)[which]
        counts = sizes[which]
        ends = np.append(0, np.cumsum(counts))
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1]])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > _TURN:
                yield from self.encode_some(some)
                some, size = [], 0
        if some:
            yield from self.encode_some(some)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """A worker's encoder, which keeps the words it knows from one task to the next."""
    return WordEncoder(tokenizer_json)


def _chunk_writer(tokenizer_json: str, end_id: int, width: int):
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, chunk = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        keys, parts, tokens = [], [], 0

        def full() -> pd.DataFrame:
            ends = np.cumsum([len(p) for p in parts])
            payload = np.concatenate(parts).astype(f"<u{width}").tobytes()
            return pd.DataFrame({"shard": [shard], "chunk": [chunk], "keys": [keys], "ends": [ends], "width": [width], "payload": [payload]})

        for batch in batches:
            for key, encoded in zip(batch["key"], encoder.encode(list(batch["text"]))):
                if tokens >= _CHUNK_TOKENS and key != keys[-1]:  # records of one id stay together
                    yield full()
                    keys, parts, tokens, chunk = [], [], 0, chunk + 1
                ids = np.append(encoded, np.uint32(end_id))
                keys.append(key)
                parts.append(ids)
                tokens += len(ids)
        if keys:
            yield full()

    return chunks


def _build_bucket(entries: pd.DataFrame) -> pd.DataFrame:
    """The index row of one bucket; a repeated id points at its first record and counts them all."""
    entries = entries.sort_values(["key", "shard", "chunk", "record"])
    keys, first, counts = np.unique(entries["key"].to_numpy(), return_index=True, return_counts=True)
    levels = mph.build(keys)
    order = np.argsort(mph.slots(levels, keys))
    places = np.stack([*(entries[c].to_numpy()[first] for c in ("shard", "chunk", "record")), counts], 1).astype("<i4")
    return pd.DataFrame(
        {
            "bucket": [entries["bucket"].iloc[0]],
            "levels": [[np.packbits(bits).tobytes() for bits in levels]],
            "sizes": [[len(bits) for bits in levels]],
            "prints": [mph.fingerprint(keys)[order].astype("<u4").tobytes()],
            "places": [places[order].tobytes()],
        }
    )


def _find(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Look the wanted keys of one bucket up in its index row."""
    names = ["key", "shard", "chunk", "record", "records"]
    if wanted.empty or index.empty:
        return pd.DataFrame(columns=names)
    row, keys = index.iloc[0], wanted["key"].to_numpy()
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(row["levels"], row["sizes"])]
    at = mph.slots(levels, keys)
    known = (at >= 0) & (np.frombuffer(row["prints"], "<u4")[at] == mph.fingerprint(keys))
    places = np.frombuffer(row["places"], "<i4").reshape(-1, 4)[at[known]]
    return pd.DataFrame(np.column_stack([keys[known], places]), columns=names)


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write a token store to the new folder ``path``.

    Null texts are empty; null ids come first and are found as null.  Records
    of a repeated id follow each other in text order.  ``tokenizer_file``
    defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` and must
    drop white space, as that one does.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    from tokenizers import Tokenizer

    width = 2 if max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1) < 1 << 16 else 4
    rows = docs.select(F.coalesce(F.col(id_col), F.lit(_NO_ID)).cast("long").alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    (
        rows.repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInPandas(_chunk_writer(tokenizer_json, end_id, width), _CHUNKS)
        .write.option("compression", "zstd")
        .parquet(f"{path}/chunks")
    )
    entries = spark.read.schema(_CHUNKS).parquet(f"{path}/chunks").select("shard", "chunk", F.posexplode("keys").alias("record", "key"))
    buckets = entries.count() // _BUCKET_KEYS + 1
    (
        entries.select(_bucket("key", buckets), "key", "shard", "chunk", "record")
        .groupBy("bucket")
        .applyInPandas(_build_bucket, _INDEX)
        .withColumn("buckets", F.lit(buckets))
        .write.parquet(f"{path}/index")
    )


def locate(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """Where the documents of ``ids`` (first column) lie: ``doc_id``, ``shard``, ``chunk`` and ``record``.

    Ids that the store lacks give no row, but for one in four billion.
    """
    index = spark.read.parquet(f"{path}/index")
    some = index.select("buckets").first()
    buckets = some[0] if some else 1
    keys = ids.select(F.coalesce(F.col(ids.columns[0]), F.lit(_NO_ID)).cast("long").alias("key")).distinct()
    found = (
        keys.select("key", _bucket("key", buckets))
        .groupBy("bucket")
        .cogroup(index.drop("buckets").groupBy("bucket"))
        .applyInPandas(_find, "key long, shard int, chunk int, record int, records int")
    )
    return found.select(
        F.nullif("key", F.lit(_NO_ID)).alias("doc_id"), "shard", "chunk", F.explode(F.expr("sequence(record, record + records - 1)")).alias("record")
    )


def _read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids = np.frombuffer(row.payload, f"<u{row.width}").astype("<u4")
            ends = np.asarray(row.ends)
            begins = np.append(0, ends[:-1])
            yield pd.DataFrame(
                {
                    "shard": row.shard,
                    "chunk": row.chunk,
                    "record": np.arange(len(ends)),
                    "begin": begins,
                    "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(ids[a:b].data) for a, b in zip(begins, ends)],
                }
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a token store: its place, ``start`` (tokens before it in the store), length and checksum."""
    chunks = spark.read.schema(_CHUNKS).parquet(f"{path}/chunks")
    sizes = chunks.select("shard", "chunk", F.element_at("ends", -1).alias("tokens"))
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = (Window.unboundedPreceding, -1)
    shard_start = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(*before)), F.lit(0))
    chunk_start = F.coalesce(F.sum("tokens").over(Window.partitionBy("shard").orderBy("chunk").rowsBetween(*before)), F.lit(0))
    starts = (
        sizes.withColumn("in_shard", chunk_start)
        .join(shards.select("shard", shard_start.alias("of_shard")), "shard")
        .select("shard", "chunk", (F.col("of_shard") + F.col("in_shard")).alias("chunk_start"))
    )
    records = chunks.select("shard", "chunk", "ends", "width", "payload").mapInPandas(
        _read_records, "shard int, chunk int, record int, begin long, n_tokens long, ids_crc32 long"
    )
    return records.join(starts, ["shard", "chunk"]).select(
        "shard", "chunk", "record", (F.col("chunk_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def _slice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = []
        for row in batch.itertuples():
            begin = row.ends[row.record - 1] if row.record else 0
            ids.append(np.frombuffer(row.payload, f"<u{row.width}")[begin : row.ends[row.record]].astype(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids})


def read_tokens(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The token ids of some documents, as ``doc_id`` and ``ids``, read only from the chunks that hold them."""
    chunks = spark.read.schema(_CHUNKS).parquet(f"{path}/chunks").drop("keys")
    return locate(spark, path, ids).join(chunks, ["shard", "chunk"]).mapInPandas(_slice, "doc_id long, ids array<long>")
