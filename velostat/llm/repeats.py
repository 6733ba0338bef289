"""Removing long byte strings that occur more than once in the corpus.

Every window of ``length`` bytes has an anchor: its smallest k-mer by hash,
the first one on ties.  Equal windows have their anchor at the same offset, so
anchors play the part of a difference cover chosen by content, at a fraction
of its density.  Each anchor names the string that all its windows span.  Equal
names mean repeated windows.  Where one k-mer anchors different strings, their
windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.shingles import mix, powers
from velostat.llm.tables import number_rows, stage

#: Window starts handled at once; longer texts take several turns.
_TURN = 1 << 19
#: Windows that a task compares at once.  K-mers with more different windows are left to a shuffle.
_TASK_WINDOWS = 300_000
_PLACE = np.uint64((1 << 20) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sums(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all 8-byte strings, their weighted running sums, and what undoes the weights."""
    words = mix(np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)).astype(np.uint64) + _STEP)
    up, down = powers(len(words) + 1)
    return words, np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)]), down


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def anchors(data: bytes, length: int) -> Iterator[np.ndarray]:
    """For each anchor: first and last window start, the anchor's place, its k-mer's hash and the spanned string's name."""
    k = 8 * min(4, max(1, length // 32))
    for base in range(0, len(data) - length + 1, _TURN):
        part = data[base : base + _TURN + length - 1]
        words, sums, down = _sums(part)
        n = len(part) - k + 1
        kmers = np.zeros(n, np.uint64)
        for i in range(0, k, 8):
            kmers = mix(kmers * _STEP + words[i : i + n])
        least = _sliding_min((kmers & ~_PLACE) | np.arange(n, dtype=np.uint64), length - k + 1)
        at = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        at = at[first]
        name = mix((sums[last + length - 7] - sums[first]) * down[first] + (at - first).astype(np.uint64) * _STEP)
        name = mix(name + (last - first).astype(np.uint64))
        yield np.column_stack([first + base, last + base, at + base, kmers[at].view(np.int64), name.view(np.int64)])


def window_prints(data: bytes, length: int, anchor: int) -> np.ndarray:
    """One fingerprint for each window of ``data``, which depends on the anchor's offset in it."""
    _, sums, down = _sums(data)
    starts = np.arange(len(data) - length + 1)
    return mix((sums[starts + length - 7] - sums[starts]) * down[starts] + (anchor - starts).astype(np.uint64) * _STEP).view(np.int64)


_ANCHORS = ["first", "last", "at", "kmer", "name"]


def _find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for found in anchors(text.encode(), length):
                    yield pd.DataFrame(found, columns=_ANCHORS).assign(row=row)

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for found in find(batches):
            held.append(found)
            size += len(found)
            if size > 50_000:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    return joined


def _cut(length: int):
    """The strings that anchors span, cut from the documents that hold them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.encode()
                rows += [(s["kmer"], s["name"], s["copies"], s["at"] - s["first"], data[s["first"] : s["last"] + length]) for s in spans]
            yield pd.DataFrame(rows, columns=["kmer", "name", "copies", "anchor", "string"])

    return cut


def _compare(length: int):
    """Which windows of the strings on one k-mer occur twice or more; takes strings sorted by k-mer."""

    def compare(strings: pd.DataFrame) -> pd.DataFrame:
        data, kmers = b"".join(strings["string"]), strings["kmer"].to_numpy().view(np.uint64)
        sizes = strings["string"].map(len).to_numpy()
        windows = sizes - length + 1
        first = np.cumsum(windows) - windows
        place = np.arange(int(windows.sum())) - np.repeat(first, windows)
        starts = np.repeat(np.cumsum(sizes) - sizes, windows) + place
        _, sums, down = _sums(data)
        offset = (np.repeat(strings["anchor"].to_numpy(), windows) - place).astype(np.uint64)
        prints = mix((sums[starts + length - 7] - sums[starts]) * down[starts] + offset * _STEP) + np.repeat(mix(kmers), windows)
        _, which = np.unique(prints, return_inverse=True)
        repeated = (np.bincount(which, np.repeat(strings["copies"].to_numpy(), windows)) > 1)[which]
        some = np.flatnonzero(np.logical_or.reduceat(repeated, first))
        flags = [np.packbits(repeated[first[i] : first[i] + windows[i]]).tobytes() for i in some]
        return strings.iloc[some][["kmer", "name"]].assign(flags=flags)

    def by_kmer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            kmers = held["kmer"].to_numpy()
            ends = np.flatnonzero(kmers[1:] != kmers[:-1]) + 1  # the last k-mer may go on
            done, windows = 0, np.cumsum(held["string"].map(len).to_numpy() - length + 1)
            while len(ends):
                fit = np.searchsorted(windows[ends - 1], _TASK_WINDOWS + (windows[done - 1] if done else 0), "right")
                end = ends[max(fit, 1) - 1]
                yield compare(held.iloc[done:end])
                done, ends = end, ends[max(fit, 1) :]
            held = held.iloc[done:]
        if held is not None and len(held):
            yield compare(held)

    return by_kmer


def _print_windows(length: int):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                prints = window_prints(r.string, length, r.anchor)
                yield pd.DataFrame({"kmer": r.kmer, "name": r.name, "copies": r.copies, "place": np.arange(len(prints)), "print": prints})

    return expand


def _pack(places: pd.DataFrame) -> pd.DataFrame:
    flags = np.zeros(places["place"].max() + 1, bool)
    flags[places["place"]] = True
    return pd.DataFrame({"kmer": places["kmer"].iloc[:1], "name": places["name"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})


def _remove(length: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["id"], batch["text"], batch["spans"]):
                data = np.frombuffer(text.encode(), np.uint8)
                starts = np.zeros(len(data) + 2, bool)
                for s in spans if spans is not None else ():
                    n = s["last"] - s["first"] + 1
                    if s["copies"] > 1:
                        starts[s["first"] + 1 : s["last"] + 2] = True
                    else:
                        flags = np.unpackbits(np.frombuffer(s["flags"], np.uint8))[:n].astype(bool)
                        starts[s["first"] + 1 : s["first"] + 1 + len(flags)] |= flags
                edges = np.flatnonzero(starts[1:] != starts[:-1])
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, edges[::2], 1)
                np.add.at(change, edges[1::2] + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((doc, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"id": "Int64"})

    return remove


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string found anywhere else, in this or another document.

    Strings are judged on the input and never cross documents.  Returns one row
    per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept``, the remaining bytes.  A null
    text is empty.  ``length`` must be at least 16.  Equality rests on 64-bit
    fingerprints of strings that share a k-mer.
    """
    rows = number_rows(docs.select(id_col, text_col), "corpus_row").select(
        F.col("corpus_row").alias("row"), F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    schema = "first int, last int, at int, kmer long, name long, row long"
    found = stage(rows.filter(F.octet_length("text") >= length).select("row", "text").mapInPandas(_find_anchors(length), schema), "repeats-anchors")

    one = F.struct("row", "first", "last", "at")
    named = stage(found.groupBy("kmer", "name").agg(F.count(F.lit(1)).alias("copies"), F.min(one).alias("one")), "repeats-names")
    windows = F.sum(F.col("one.last") - F.col("one.first") + 1).alias("windows")
    mixed = named.groupBy("kmer").agg(F.count(F.lit(1)).alias("strings"), windows).filter("strings > 1")
    spans = named.join(mixed, "kmer").groupBy("one.row").agg(
        F.collect_list(F.struct("kmer", "name", "copies", "one.first", "one.last", "one.at")).alias("spans")
    )
    strings = rows.select("row", "text").join(spans, "row").select("text", "spans")
    strings = stage(strings.mapInPandas(_cut(length), "kmer long, name long, copies long, anchor int, string binary"), "repeats-strings")
    crowded = F.broadcast(mixed.filter(F.col("windows") > _TASK_WINDOWS).select("kmer"))  # each stands for so many windows
    shared = strings.join(crowded, "kmer", "left_anti").repartition("kmer").sortWithinPartitions("kmer")
    flags = shared.mapInPandas(_compare(length), "kmer long, name long, flags binary")
    if crowded.first():
        prints = strings.join(crowded, "kmer", "left_semi").mapInPandas(_print_windows(length), "kmer long, name long, copies long, place int, print long")
        prints = stage(prints, "repeats-prints")
        twice = prints.groupBy("kmer", "print").agg(F.sum("copies").alias("n")).filter("n > 1").select("kmer", "print")
        flags = flags.unionByName(prints.join(twice, ["kmer", "print"]).groupBy("kmer", "name").applyInPandas(_pack, "kmer long, name long, flags binary"))

    repeated = named.select("kmer", "name", "copies").join(flags, ["kmer", "name"], "left").filter("copies > 1 or flags is not null")
    repeated = stage(repeated.withColumn("flags", F.when(F.col("copies") == 1, F.col("flags"))), "repeats-repeated")
    gone = found.join(repeated, ["kmer", "name"]).groupBy("row").agg(F.collect_list(F.struct("first", "last", "copies", "flags")).alias("spans"))
    result = rows.join(gone, "row", "left").select("id", "text", "spans")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return result.mapInPandas(_remove(length), schema).withColumnRenamed("id", id_col)
