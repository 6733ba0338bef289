"""Finding and collapsing passages in which the same words come round again and again.

A run is a stretch of words that repeats with some period at least
``least_repeats`` times, as generated or scraped text does when it is stuck in
a loop.  Each word of a run occurs that often inside it, so a word that is
rarer in its stretch of text cannot belong to one and splits the stretch.  The
parts are split again, by their own counts, until nothing changes.  What is
left is scanned for lags.

Lags up to ``m`` are read off phrases of ``m`` words: inside a run whose period
``q`` lies between ``m / 2`` and ``m``, every phrase comes next exactly ``q``
words later.  Phrases double in length from scan to scan and split the text
like words do, so ordinary prose is gone after the first few.  The work for a
text of n words is n log n in each scan, and there are at most log n scans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are searched at once; a longer text is searched alone.
_TURN = 500_000

_SCHEMA = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense numbers for equal keys, and how often each number occurs."""
    _, numbers, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return numbers, counts


def _split(at: np.ndarray, part: np.ndarray, name: np.ndarray, least_count: int, least_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut parts at names that are too rare in them, and drop short parts, until nothing changes.

    ``at`` holds ascending places, ``part`` the part that each belongs to and
    ``name`` what stands there.
    """
    while len(at):
        numbers, counts = _number(part * (name.max() + 1) + name)
        frequent = counts[numbers] >= least_count
        at, part, name = at[frequent], part[frequent], name[frequent]
        part = np.cumsum(np.append(True, (np.diff(at) != 1) | (np.diff(part) != 0))[: len(at)]) - 1
        long_enough = (np.bincount(part) >= least_size)[part] if len(at) else frequent[:0]
        at, part, name = at[long_enough], part[long_enough], name[long_enough]
        if frequent.all() and long_enough.all():
            break
    return at, part, name


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """All runs as rows of start, length and period, by start and period.

    ``words`` are numbers that stand for words, ``text`` the ascending number
    of the text that each belongs to; runs never cross texts.
    """
    found = [np.empty((0, 3), np.int64)]
    at, part, name = np.arange(len(words)), text.astype(np.int64), words.astype(np.int64)
    m = 1
    while len(at):
        least_lag = m // 2 + 1
        least_count = ((least_repeats - 1) * least_lag - m + 1) // least_lag + 1
        at, part, name = _split(at, part, name, least_count, max(least_words, least_repeats * least_lag) - m + 1)
        if not len(at):
            break
        order = np.lexsort((at, name, part))
        again = (np.diff(part[order]) == 0) & (np.diff(name[order]) == 0)
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1][again]] = np.diff(at[order])[again]
        first = np.flatnonzero(np.append(True, (np.diff(lag) != 0) | (np.diff(part) != 0)))
        last = np.append(first[1:], len(at)) - 1
        period = lag[first]
        length = last - first + period + m
        runs = (period >= least_lag) & (period <= m) & (length >= np.maximum(least_words, least_repeats * period))
        found.append(np.column_stack([at[first], length, period])[runs])
        # A phrase of twice the length starts where two phrases follow each other in one part.
        ahead = np.arange(len(at) - m) if len(at) > m else np.empty(0, np.int64)
        ahead = ahead[part[ahead] == part[ahead + m]]
        at, part, name = at[ahead], part[ahead], _number(name[ahead] * (name.max() + 1) + name[ahead + m])[0]
        m *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of some texts at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["id"], batch["text"]):
            words = text.split()  # bytes split at the six ASCII white spaces only
            if texts and size + len(words) > _TURN:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(words)
            size += len(words)
    if texts:
        yield ids, texts


def _collapse(least_words: int, least_repeats: int):
    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _turns(batches):
            numbers: dict[bytes, int] = {}
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(sizes.sum()))
            begins = np.cumsum(sizes) - sizes
            runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), least_words, least_repeats)
            owner = np.searchsorted(begins, runs[:, 0], "right") - 1
            edges = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows = []
            for n, (key, text) in enumerate(zip(ids, texts)):
                own = runs[edges[n] : edges[n + 1]] - [begins[n], 0, 0]
                kept = text
                if len(own):
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, own[:, 0] + own[:, 2], 1)
                    np.add.at(change, own[:, 0] + own[:, 1], -1)
                    kept = [text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                spans = [dict(zip(("start", "length", "period"), r)) for r in own.tolist()]
                rows.append((key, len(text), spans, b" ".join(kept).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["id", "n_words", "runs", "collapsed"]).astype({"id": "Int64"})

    return collapse


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of repeated words in each whole text, and keep one period of it.

    A run is a longest stretch of at least ``least_words`` words whose smallest
    period fits into it ``least_repeats`` times or more (at least 3).  Words lie
    between ASCII white space and count from 0.  Returns one row per input row:
    the id, ``n_words``, ``runs`` (start, length and period, by start) and
    ``collapsed``, the text without the words that follow a run's first period,
    joined by single spaces.  Null and blank texts have no words, no runs and an
    empty ``collapsed``.  Repeated and null ids are treated row by row, other
    columns are ignored, and an empty table gives an empty one.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text)
    return rows.mapInPandas(_collapse(least_words, least_repeats), _SCHEMA).withColumnRenamed("id", id_col)
