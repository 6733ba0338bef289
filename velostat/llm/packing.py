"""Packing documents into training sequences so that neighbours in a sequence are alike.

A document's tokens are hashed into a vector, which is projected to a few
dimensions.  A Hilbert curve through that space gives each document a place on
a line, and documents close on the line are close in space.  Spark sorts them
by range along the curve, and every task cuts its stretch of the curve into
sequences of full length.  The rest of a stretch is cut at powers of two, so
that no sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.byte_tokens import byte_encoder
from velostat.llm.tables import stage

#: Entries of a hashed document vector, dimensions that it is projected to, and bits kept of each.
_HASHED, _DIMENSIONS, _BITS = 512, 4, 15
_PROJECTION = np.random.default_rng(5).normal(size=(_HASHED, _DIMENSIONS))
#: Texts encoded before their curve keys are computed together.
_TURN = 2_000

_ENCODED = "id long, ids binary, tokens long, curve long, tie long"
_PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with ``bits``-bit coordinates, one row each."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns that the curve takes in each nested cube
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def curve_keys(texts: list[np.ndarray]) -> np.ndarray:
    """Places on the curve of texts given as token ids; similar mixes of tokens lie close."""
    hashed = np.stack([np.bincount((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(55)).astype(np.int64), minlength=_HASHED) for ids in texts])
    weighed = np.sqrt(hashed)
    points = np.tanh(weighed / np.linalg.norm(weighed, axis=1, keepdims=True) @ _PROJECTION / 2)
    return hilbert_keys(((points + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64), _BITS)


def _encode(tokenizer_json: str, end_id: int, width: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, done = byte_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), _TURN):
                some = batch.iloc[at : at + _TURN]
                texts = [np.array([*encoder.encode(t, allowed_special="all"), end_id], f"<u{width}") for t in some["text"]]
                ties = (task << 40) + done + np.arange(len(texts))
                done += len(texts)
                yield pd.DataFrame(
                    {
                        "id": some["id"].astype("Int64"),
                        "ids": [t.tobytes() for t in texts],
                        "tokens": [len(t) for t in texts],
                        "curve": curve_keys(texts),
                        "tie": (ties * 0x5851F42D4C957F2D) & 0x7FFFFFFFFFFFFFFF,  # copies of a text share a place, so chance spreads them
                    }
                )

    return encode


Piece = tuple[object, int, np.ndarray, int]


def _fill(pieces: Iterable[Piece], sizes: Iterable[int]) -> Iterator[list[Piece]]:
    """Cut a stream of pieces (document, start, ids, document's size) into runs of the given sizes; the last may be short."""
    sizes = iter(sizes)
    held, room = [], next(sizes)
    for doc, start, ids, total in pieces:
        while len(ids):
            held.append((doc, start, ids[:room], total))
            taken = len(held[-1][2])
            start, ids, room = start + taken, ids[taken:], room - taken
            if not room:
                yield held
                held, room = [], next(sizes, 0)
    if held:
        yield held


def sequences(documents: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Cut a stream of documents into sequences of ``length`` tokens, and the rest at powers of two."""

    def full() -> Iterator[int]:
        while True:
            yield length

    for held in _fill(documents, full()):
        left = sum(len(p[2]) for p in held)
        if left == length:
            yield held
        else:
            yield from _fill(held, [1 << n for n in range(left.bit_length() - 1, -1, -1) if left >> n & 1])


def _pack(length: int, width: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = ((r.id, 0, np.frombuffer(r.ids, f"<u{width}"), r.tokens) for batch in batches for r in batch.itertuples())
        rows, size = [], 0
        for n, held in enumerate(sequences(documents, length), TaskContext.get().partitionId() << 40):
            offset = 0
            for doc, start, ids, total in held:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, n, offset))
                offset += len(ids)
            size += offset
            if size > 4_000_000:
                yield _frame(rows)
                rows, size = [], 0
        if rows:
            yield _frame(rows)

    return pack


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pd.DataFrame(rows, columns=names).astype({"id": "Int64"})


def pack_documents(
    docs: DataFrame, length: int = 2048, tokenizer_file: str | None = None, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all tokens into sequences of ``length``.

    Returns one row per piece of a document: the id, ``start`` (the document's
    tokens before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset``, the piece's place
    in its sequence.  Every token lies in exactly one piece.  A document is cut
    only where a sequence ends.  Sequences are full, but for at most one short
    one per power of two below ``length`` in each task.  Null and empty texts
    are the end token alone; null and repeated ids are packed row by row, and an
    empty table gives no pieces.  ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    width = 2 if max(end_id, byte_encoder(tokenizer_json).max_token_value) < 1 << 16 else 4  # bytes of a stored id
    encoded = stage(rows.mapInPandas(_encode(tokenizer_json, end_id, width), _ENCODED), "packing-encoded")
    along = encoded.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie")
    return along.select("id", "ids", "tokens").mapInPandas(_pack(length, width), _PIECES).withColumnRenamed("id", id_col)
