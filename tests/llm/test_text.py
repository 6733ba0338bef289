"""Token files, similarity, leaks, toxicity and languages against brute force or held-out truth.

All texts, insults included, are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostat.llm import language, mph
from velostat.llm.decontamination import CHARS_PER_EDIT, find_leaks, plain
from velostat.llm.jaccard_join import similar_documents, tree_links
from velostat.llm.language import identify, train
from velostat.llm.shingles import shingle_set
from velostat.llm.tokens import read_records, read_tokens, write_tokens
from velostat.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, score string, node string"


def words(rng, n, letters="abcdefghij"):
    return [rng.choice(letters) + rng.choice(letters) + rng.choice(letters) for _ in range(n)]


def test_perfect_hash_fills_every_slot():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    assert sorted(mph.slots(mph.build(keys), keys)) == list(range(5000))
    assert mph.build(keys[:0]) == []


def test_token_store_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Hello  World's\tend", "", None, "é́ \x1c a b <|endoftext|>x", "it's 2024!!", "long " * 50_000]
    rows = [(i * 3, texts[i % 6] if i % 6 != 5 or i < 12 else "short", None, None) for i in range(60)]
    rows += [(9, "again", None, None), (9, "more", None, None), (None, "no id", None, None)]
    path = str(tmp_path / "store")
    write_tokens(spark.createDataFrame(rows, DOCS).repartition(5), path)
    want = {}
    for i, text, *_ in rows:
        want.setdefault(i, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    found = read_tokens(spark, path, spark.createDataFrame([(r[0],) for r in rows] + [(7,)], "id long")).collect()
    got = {}
    for r in found:
        got.setdefault(r.doc_id, []).append(r.ids)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    records = sorted(read_records(spark, path).collect(), key=lambda r: r.start)
    in_order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    ordered = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in in_order]
    assert [r.n_tokens for r in records] == [len(t) for t in ordered]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(records, records[1:]))
    assert [r.ids_crc32 for r in records] == [zlib.crc32(np.array(t, "<u4").tobytes()) for t in ordered]


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def python_shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(2)
    bases = [words(rng, rng.choice([3, 5, 40, 90, 300])) for _ in range(25)]
    rows = [(1, "", None, None), (2, None, None, None), (3, " \n", None, None), (4, "Aa b", None, None), (5, "aA  B", None, None)]
    for i in range(10, 260):
        w = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            at = rng.randrange(len(w))
            w[at : at + rng.choice([0, 1])] = words(rng, 1)
        rows.append((i, " ".join(w), None, None))
    rows += rows[10:13]
    sets = [python_shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    first = {}
    for r, x in zip(rows, label):
        first[x] = min(first.get(x, r[0]), r[0])
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect())
    assert got == sorted((r[0], len(s), first[x]) for r, s, x in zip(rows, sets, label))


def test_groups_of_many_trees_lose_no_link(spark, monkeypatch):
    import velostat.llm.jaccard_join as join

    monkeypatch.setattr(join, "_TREE", 4)
    rng = random.Random(4)
    base = words(rng, 60)
    rows = []
    for i in range(60):
        w = list(base)
        w[i] = "changed"
        rows.append((i, " ".join(w), None, None))
    assert {r.component_id for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect()} == {0}


def template_texts(n, own_words):
    rng = random.Random(12)
    template = words(rng, 100)
    return [(i, " ".join(template + [f"own{i}x{j}" for j in range(own_words(rng))]), None, None) for i in range(n)]


def test_documents_of_one_template_match_brute_force(spark, monkeypatch):
    import velostat.llm.jaccard_join as join

    monkeypatch.setattr(join, "_TREE", 8)
    rows = template_texts(150, lambda rng: rng.choice([5, 11, 12, 13, 14, 17, 20, 24, 30, 60]))
    rows += [(1000 + i, text.replace("own", "new", 3), None, None) for i, text, *_ in rows[:40]]
    sets = [python_shingles(r[1]) for r in rows]
    label = [r[0] for r in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and similar(a, sets[j]):
                least, most = sorted((label[i], label[j]))
                label = [least if x == most else x for x in label]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {r[0]: x for r, x in zip(rows, label)}
    assert len(set(label)) > 10


def test_comparisons_grow_with_the_documents_of_a_template(spark, monkeypatch):
    import velostat.llm.jaccard_join as join

    monkeypatch.setattr(join, "_TREE", 32)
    sent = []
    walk = join._walk
    monkeypatch.setattr(join, "_walk", lambda members, texts, by: sent.append(members.count()) or walk(members, texts, by))
    for n in (400, 800):
        rows = similar_documents(spark.createDataFrame(template_texts(n, lambda rng: 40), DOCS))
        assert rows.filter("doc_id = component_id").count() == n
    assert sum(sent[len(sent) // 2 :]) < 2.5 * sum(sent[: len(sent) // 2])


def test_tree_walk_links_exactly_the_similar_sets():
    rng = random.Random(9)
    base = words(rng, 200)
    texts = [" ".join(base[: rng.randint(150, 200)] + words(rng, rng.randint(0, 30))) for _ in range(60)]
    sets = [shingle_set(t) for t in texts]
    links = tree_links(sets, np.arange(60))
    exact = [python_shingles(t) for t in texts]
    assert links and all(similar(exact[a], exact[b]) for a, b in links)
    label = list(range(60))
    for a, b in links:
        label = [label[a] if x == label[b] else x for x in label]
    assert all(label[a] == label[b] for a in range(60) for b in range(a) if similar(exact[a], exact[b]))


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    return min(row)


def test_leaks_match_plain_edit_distance(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.randint(10, 40)))) for i in range(6)] + [(90, "too short"), (91, None), (None, "no id " * 9)]
    rows = [(900, None, None, None), (901, "", None, None)]
    for i in range(120):
        text = list(rng.choice(items[:6])[1])
        for _ in range(rng.randint(0, 14)):
            at = rng.randrange(len(text))
            text[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "q", "z"])
        text = "".join(text).upper() if i % 5 == 0 else "".join(text).replace(" ", "\n ")
        rows.append((i, " ".join(words(rng, 9)) + " " + text + " " + " ".join(words(rng, 9)), None, None))
    got = {(r.doc_id, r.item_id): r.edits for r in find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for d, text, *_ in rows:
        for i, item in items[:6]:
            n = fewest_edits(plain(item), plain(text or ""))
            if n <= len(plain(item)) // CHARS_PER_EDIT:
                want[d, i] = n
    assert got == want and 20 < len(want) < 120


def test_leaks_of_every_item_are_found(spark):
    big = 2**60 + 1
    first, second = "where does the old river meet the northern sea", "how many apples are left in the wooden basket"
    items = [(1, first), (1, second), (1, second.upper()), (None, "who painted the ceiling of the great hall"), (big, "red fox"), (3, "C++"), (4, "北京在哪里"), (6, "कम"), (5, " \n")]
    docs = [
        (1, f"so {first}, they asked"), (2, f"{second} and {first}"), (3, "Who painted  the ceiling of the great hall?"), (4, "a bored foxes' red fox"), (5, "hundred fox"),
        (6, "red foxes"), (7, "red fax"), (8, "I like c++."), (9, "请问北京在哪里呢"), (11, "कमी"), (12, "कम है"), (10, "(Red\nfox) who painted the ceiling of the great hall"), (None, "red fox"),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = [(1, 1), (2, 1), (2, 1), (3, None), (4, big), (8, 3), (9, 4), (10, None), (10, big), (12, 6), (None, big)]
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted(want, key=str)
    assert {r.edits for r in found} == {0}


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    insults = ["zorgface", "blunthead", "grubsnout"]
    rows, labels = [(5000, "", None, None), (5001, None, None, None), (None, "abc", None, None)], []
    for i in range(1500):
        toxic = i % 6 == 0
        w = words(rng, rng.randint(20, 90))
        for _ in range(3 * toxic):
            w.insert(rng.randrange(len(w)), rng.choice(insults))
        rows.append((i, " ".join(w), None, None))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame(labels, "doc_id long, toxic int").filter("doc_id % 4 <> 1 or toxic is null")
    docs = spark.createDataFrame(rows, DOCS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, known).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 6 == 0) for i in range(1, 1500, 4))
    assert max(scores[5000], scores[5001], scores[None]) < 0.5
    assert {r.score for r in score_toxicity(docs, known.filter("toxic = 0")).collect()} == {0.0}


def test_languages_on_held_out_documents(spark):
    rng = random.Random(7)
    letters = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "ijklmñop"}
    rows = [(i, " ".join(words(rng, rng.randint(5, 60), letters[(lang := rng.choice(list(letters)))])), lang, None) for i in range(900)]
    rows += [(9000, None, "xa", None), (9001, "12 34 !", "xb", None), (9002, "", None, None), (9003, "hij " * 300_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, id string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, train(docs.filter("doc_id % 3 > 0"))).collect()}
    right = [got[r[0]][0] == r[2] for r in rows[:900] if r[0] % 3 == 0]
    assert np.mean(right) > 0.97
    assert {got[i] for i in (9000, 9001, 9002)} == {("und", 0.0)} and got[9003][0] == "xb"
    assert {r.lang_pred for r in identify(docs, train(docs.filter(F.lit(False)))).collect()} == {"und"}


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "fit", lambda sets, langs: seen.append((len(sets), sorted(langs))))
    rows = [("the same text", "xa")] * 3000 + [("the same text", "xb"), ("other words", "xb"), ("more of them", "xa")]
    train(spark.createDataFrame(rows, "text string, lang string"), max_texts=100)
    assert seen == [(4, ["xa", "xa", "xb", "xb"])]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    assert similar_documents(none).count() == find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == identify(none, None).count() == 0
    write_tokens(none, str(tmp_path / "none"))
    assert read_records(spark, str(tmp_path / "none")).count() == 0
    assert read_tokens(spark, str(tmp_path / "none"), none.select("doc_id")).count() == 0
