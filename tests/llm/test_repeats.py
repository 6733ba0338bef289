"""Repeated byte strings against a plain search over small texts made up here."""

import hashlib
import random
from collections import Counter

import pytest

from velostat.llm import repeats


@pytest.mark.parametrize("crowd", [300_000, 200, 1])
def test_removed_bytes_match_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_TASK_WINDOWS", crowd)
    monkeypatch.setattr(repeats, "_TURN", 300)
    rng, n = random.Random(3), 40
    text = lambda k: "".join(rng.choice("abcdé ") for _ in range(k))
    shared = [text(rng.randint(30, 150)) for _ in range(8)]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 60)), rng.choice(shared), rng.choice(shared)[5:50]]) for _ in range(rng.randint(0, 8))), "x") for i in range(150)]
    rows += [(200, None, None), (201, "", None), (None, shared[0] * 2, None), (202, "a" * 90, None), (203, "a" * 39 + "b", None), rows[5]]
    seen = Counter(d[i : i + n] for _, t, _ in rows for d in [(t or "").encode()] for i in range(len(d) - n + 1))
    want = []
    for doc, t, _ in rows:
        data = (t or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - n + 1):
            if seen[data[i : i + n]] > 1:
                gone[i : i + n] = [True] * n
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    df = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    got = [tuple(r)[:5] for r in repeats.remove_repeats(df, n).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
