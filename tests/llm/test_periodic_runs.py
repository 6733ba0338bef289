"""Runs of repeated words against a plain search over small texts made up here."""

import random
import re

import pytest

from velostat.llm import periodic_runs
from velostat.llm.periodic_runs import collapse_runs


def plain_runs(words, least_words, least_repeats):
    """Every run, by trying each period in turn; a stretch already known has a smaller period."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def some_text(rng):
    alphabet = [f"w{i}" for i in range(rng.choice([1, 2, 3, 6, 40]))] + ["é", " "]
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.choice(alphabet) for _ in range(rng.randint(1, 14))]
        words += (unit * rng.randint(1, 8))[: rng.randint(1, 90)]
    return rng.choice(["", " ", "\n\t"]).join(["", *[w + rng.choice([" ", "\x0b", "  "]) for w in words]])


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (1, 3)])
def test_runs_match_plain_search(spark, monkeypatch, least_words, least_repeats):
    monkeypatch.setattr(periodic_runs, "_TURN", 300)
    rng = random.Random(least_words)
    rows = [(i % 50, some_text(rng), "x") for i in range(400)]
    rows += [(None, "a " * 9, None), (1000, None, None), (1001, "", None), (1002, " \t", None), (1003, "so so " * 60_000 + "end", None)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), least_words, least_repeats).collect()
    want = []
    for key, text, _ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = plain_runs(words, least_words, least_repeats) if len(words) < 1000 else [(0, len(words) - 1, 1)]
        if len(words) > 1000:
            assert set(words) == {"so", "end"}
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((key, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted([(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got], key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
