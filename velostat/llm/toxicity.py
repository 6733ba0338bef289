"""Toxicity scores from boosted trees over dense text features, with isotonic calibration.

A lexicon of insulting words and word stems is learned from some labelled
documents, trees over the features from others, and the calibration from the
rest, so that no part is judged on the rows that an earlier part has seen.
Scoring then uses the lexicon of all of them, which knows more words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.tables import stage

FEATURES = ["word_density", "stem_density", "distinct_hits", "near_second_person", "capitals", "exclamations", "obfuscation", "length"]
SECOND_PERSON = frozenset("you your yours du dich dir dein deine ihr euch tu te toi ton ta vous votre ti usted ustedes vosotros".split())
#: Letters that open a word and count as its stem.
_STEM = 4
#: Words on either side of an insult in which a second-person word counts.
_REACH = 5
_WORD = re.compile(r"\w+")
_OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*][^\W\d_]")


def _terms(words: set[str]) -> set[str]:
    """The words and, marked by a star, their stems."""
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(_terms(set(_WORD.findall(text.lower()))))
        yield pd.DataFrame([(w, c, counts[0][w]) for w, c in counts[1].items()] + [(w, 0, c) for w, c in counts[0].items() if w not in counts[1]], columns=["term", "in_toxic", "in_clean"])


def learn_lexicon(labelled: DataFrame, most: int = 5000, evidence: float = 10.0) -> list[str]:
    """Terms far more common in toxic texts than in clean ones, at most ``most``.

    ``labelled`` has ``text`` and ``toxic``.  ``evidence`` is the least
    log-likelihood ratio (Poisson) against the rate that clean texts show.
    """
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return []
    counts = labelled.select("text", "toxic").mapInPandas(_count_terms, "term string, in_toxic long, in_clean long")
    expected = (F.col("in_clean") + 0.5) * (totals[0] / totals[1])
    ratio = F.col("in_toxic") * F.log(F.col("in_toxic") / expected) - F.col("in_toxic") + expected
    strong = counts.groupBy("term").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")).filter(F.col("in_toxic") > 4 * expected)
    return [r.term for r in strong.select("term", ratio.alias("ratio")).filter(F.col("ratio") >= evidence).orderBy(F.desc("ratio"), "term").limit(most).collect()]


def text_features(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one whole text."""
    words = _WORD.findall(text)
    if not words:
        return (0.0,) * len(FEATURES)
    low = _WORD.findall(text.lower())
    hits = [i for i, w in enumerate(low) if w in lexicon]
    stems = [i for i, w in enumerate(low) if len(w) > _STEM and w[:_STEM] + "*" in lexicon]
    insults = sorted({*hits, *stems})
    near = sum(not SECOND_PERSON.isdisjoint(low[max(0, i - _REACH) : i + _REACH + 1]) for i in insults)
    n = len(words)
    return (
        len(hits) / n,
        len(stems) / n,
        float(len({low[i] for i in insults})),
        near / n,
        sum(map(str.isupper, words)) / n,
        (text.count("!") + text.count("?")) / n,
        len(_OBFUSCATED.findall(text)) / n,
        float(n),
    )


def _featurizer(lexicon: list[str]):
    known = frozenset(lexicon)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = pd.DataFrame([text_features(t, known) for t in batch["text"]], columns=FEATURES, index=batch.index)
            yield pd.concat([batch.drop(columns="text").astype({"id": "Int64"}), values], axis=1)

    return features


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = 20_000
) -> DataFrame:
    """Score every whole text from 0 to 1; higher means likelier toxic.

    ``labels`` holds the ids to learn from and ``toxic`` (0 or 1; null rows are
    ignored).  About ``max_labelled`` of them are used, chosen by a hash of the
    id.  Returns one row per input row: the id, ``text_hash`` and ``score``.
    Null and empty texts have zero features.  Without labels of both classes
    every score is the share of toxic labels, or 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    truth = labels.filter("toxic is not null").groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    keep = min(1.0, max_labelled / max(1, truth.count()))
    spread = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    # Of the labelled ids used: half for the first lexicon, the rest for trees and calibration.
    labelled = stage(texts.join(truth.withColumn("part", spread / keep).filter("part < 1"), "id"), "toxicity-labelled")
    columns = ", ".join(f"{f} double" for f in FEATURES)
    first = _featurizer(learn_lexicon(labelled.filter("part < 0.5")))
    known = stage(
        labelled.filter("part >= 0.5").mapInPandas(first, f"id long, text_hash long, toxic int, part double, {columns}"), "toxicity-known"
    )
    features = texts.mapInPandas(_featurizer(learn_lexicon(labelled)), f"id long, text_hash long, {columns}")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fit, check = known.filter("part < 0.85"), known.filter("part >= 0.85")
    classes = {(r[0], r[1]) for r in known.select(F.col("part") < 0.85, "toxic").distinct().collect()}
    if not {(True, 0), (True, 1)} <= classes:
        rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        return features.select(F.col("id").alias(id_col), "text_hash", F.lit(float(rate)).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, seed=1).fit(vectors.transform(fit))
    raw = vector_to_array("probability")[1]
    scored = trees.transform(vectors.transform(features)).select("id", "text_hash", raw.alias("raw"))
    if not {(False, 0), (False, 1)} <= classes:
        return scored.select(F.col("id").alias(id_col), "text_hash", F.col("raw").alias("score"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        trees.transform(vectors.transform(check)).select(raw.alias("raw"), "toxic")
    )
    return calibration.transform(scored).select(F.col("id").alias(id_col), "text_hash", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
