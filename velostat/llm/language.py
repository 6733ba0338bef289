"""Language identification with a string kernel.

A text is the set of its character 1-, 2- and 3-grams.  The kernel of two texts
is the size of their common set over the root of both sizes.  Nyström landmarks
turn it into a short vector, and one ridge regression per language scores that.
Texts are scored in batches by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed n-gram positions of a text's set.
_WIDTH = 8192
_ROWS = 256
#: Characters hashed at once; longer texts are cut here with an overlap, so that no n-gram is lost.
_CHARS = 1 << 20


class Model(NamedTuple):
    """``landmarks`` are unit-length n-gram sets; ``weights`` maps kernel values to a score per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def ngram_sets(texts: list[str]) -> np.ndarray:
    """One row per text with a 1 for every hashed n-gram that occurs in it."""
    out = np.zeros((len(texts), _WIDTH), np.float32)
    for row, text in zip(out, texts):
        text = f" {text.lower()} "
        for at in range(0, len(text), _CHARS):
            codes = np.frombuffer(text[at : at + _CHARS + 2].encode("utf-32-le", "replace"), np.uint32)
            gram = np.zeros(len(codes), np.uint32)
            for n in range(3):
                gram = (gram[: len(codes) - n] * np.uint32(0x01000193)) ^ (codes[n:] + np.uint32(n << 24))
                row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(19)] = 1
                if len(codes) <= n + 1:
                    break
    return out


def _unit(sets: np.ndarray) -> np.ndarray:
    return sets / np.sqrt(np.maximum(sets.sum(1, keepdims=True), 1))


def fit(sets: np.ndarray, langs: np.ndarray, landmarks: int = 256, ridge: float = 0.1) -> Model:
    """Fit on n-gram sets and their languages; landmarks are taken evenly from the languages."""
    names = sorted(set(langs))
    x = _unit(sets)
    turn = pd.Series(langs).groupby(langs).cumcount().to_numpy()
    z = x[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    sure = values > 1e-6 * values.max()
    whiten = vectors[:, sure] / np.sqrt(values[sure])
    features = np.column_stack([(x @ z.T) @ whiten, np.ones(len(x))])
    targets = (np.asarray(langs)[:, None] == np.array(names)[None, :]).astype(np.float64)
    weight = 1 / targets.sum(0)[targets.argmax(1)]  # every language counts alike
    normal = features.T @ (features * weight[:, None])
    solved = np.linalg.solve(normal + ridge / len(x) * np.eye(len(normal)), features.T @ (targets * weight[:, None]))
    return Model(names, z, np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.iloc[at : at + _ROWS]
            packed = np.packbits(ngram_sets(list(part["text"])).astype(bool), axis=1)
            yield pd.DataFrame({"lang": part["lang"].to_numpy(), "bits": [p.tobytes() for p in packed]})


def _scorer(model: Model):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, object)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.iloc[at : at + _ROWS]
                values = _unit(ngram_sets(list(part["text"]))) @ model.landmarks.T @ model.weights[:-1] + model.weights[-1]
                best = values.argmax(1)
                yield pd.DataFrame(
                    {
                        "id": part["id"].astype("Int64"),
                        "lang_pred": np.where(part["has_letter"], names[best], "und"),
                        "score": np.where(part["has_letter"], values.max(1).clip(0, 1), 0.0),
                    }
                )

    return score


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 4000) -> Model | None:
    """Fit on about ``max_texts`` different texts with a language, shared evenly by the languages; None without any.

    Only the packed n-gram sets of these texts (1 KB each) reach the driver,
    one for all copies of a text, however often it occurs.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = dict(rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, max_texts / len(counts) / n)])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # All copies of a text have the same chance, so only the drawn ones need to be brought together.
    sample = rows.filter(chance < share[F.col("lang")]).distinct().mapInPandas(_pack, "lang string, bits binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "bits"])
    sets = np.unpackbits(np.stack([np.frombuffer(b, np.uint8) for b in sample["bits"]]), axis=1).astype(np.float32)
    return fit(sets, sample["lang"].to_numpy())


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1), one row per input row.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there was nothing to learn from.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("has_letter"))
    if model is None:
        scored = rows.select("id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        scored = rows.mapInPandas(_scorer(model), "id long, lang_pred string, score double")
    return scored.withColumnRenamed("id", id_col)
