"""Packed sequences: an exact round trip, full sequences, and neighbours that are alike."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from velostat.llm.packing import curve_keys, hilbert_keys, pack_documents


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_tokens_survive_packing(spark):
    rng = random.Random(2)
    words = ["the", "Stadt", "é", "\n\n", "don't", "12", "a b", "<|endoftext|>", "  ", "\U0001f6b2"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(60)] + [None, "", "x" * 30_000, "so it goes " * 9_000]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], None)] * 40
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), 256).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = defaultdict(int)
    for key, text, _ in rows:
        want[key, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (1,)] += 1
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    got, open_document = defaultdict(int), []
    for n in sorted(sequences):
        held = sorted(sequences[n], key=lambda p: p.offset)
        assert [p.offset for p in held] == [0, *itertools.accumulate(p.length for p in held)][:-1]
        size = sum(p.length for p in held)
        assert size == 256 or size & (size - 1) == 0
        for p in held:
            assert p.start == len(open_document) and p.length == len(p.ids) // 4
            open_document += np.frombuffer(p.ids, "<u4").tolist()
            if len(open_document) == p.doc_tokens:
                got[p.doc_id, tuple(open_document)] += 1
                open_document = []
    assert got == want and not open_document


def test_like_documents_lie_close():
    """Texts that draw their tokens from one of eight topics mostly follow one of their own topic."""
    rng = np.random.default_rng(1)
    topics = [rng.integers(0, 50_000, 60) for _ in range(8)]
    labels = rng.integers(0, 8, 800)
    order = np.argsort(curve_keys([rng.choice(topics[t], 300) for t in labels]))
    assert (labels[order][1:] == labels[order][:-1]).mean() > 0.6


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
