"""The conversation trie and its subtree totals against plain versions over rows made up here."""

import random
from collections import defaultdict

import pytest

from velostat.llm import skew
from velostat.llm.conversation_trie import conversation_trie
from velostat.llm.tree_totals import subtree_totals

TURNS = "conv_id long, turn long, role string, text string, depth string"


def random_tree(rng, n, reach):
    """Parents of nodes 0 to n-1; a small reach makes long chains."""
    return [None if i == 0 or rng.random() < 0.01 else rng.randrange(max(0, i - reach), i) for i in range(n)]


@pytest.mark.parametrize("reach, few", [(1, 10), (2, 10_000), (400, 10)])
def test_subtree_totals_match_plain_sums(spark, monkeypatch, reach, few):
    monkeypatch.setattr(skew, "_FEW", few)
    rng = random.Random(reach)
    parents = random_tree(rng, 400, reach)
    own = [rng.randint(0, 9) for _ in parents]
    want = list(own)
    for i in reversed(range(len(parents))):
        if parents[i] is not None:
            want[parents[i]] += want[i]
    rows = [(i, p, v, 1) for i, (p, v) in enumerate(zip(parents, own))]
    rng.shuffle(rows)
    got = subtree_totals(spark.createDataFrame(rows, "node long, parent long, v long, n long"), ["v"]).collect()
    assert sorted(map(tuple, got)) == list(enumerate(want))


def plain_trie(turns, ids):
    """Every node by its whole sequence of turns."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(ts)] for c, ts in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(conv)
        ends[tuple(talk)].append(conv)
    least = lambda convs: None if None in convs else min(convs)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.append((least(convs), len(node), least(members[node[:-1]]) if node else None, len(convs), children, len(leaves), saved, sorted(ends[node], key=str)))
    return sorted(rows, key=str)


def test_trie_matches_plain_version(spark):
    # Short made-up turns that often repeat, so that many conversations begin alike.
    rng = random.Random(4)
    turns = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "", "so  it is"]), None) for c in range(60) for t in range(rng.randint(1, 4))]
    turns += [(200, t, "user", "go on", "x") for t in range(150)]  # one long conversation
    turns += [(201, None, None, None, None), (201, 0, "user", None, None), (None, 1, "user", "hi", None), turns[0], (202, 3, "a", "b", None), (202, 3, "a", "a", None)]
    ids = [(5,), (300,), (301,), (300,)]
    nodes, ends = conversation_trie(spark.createDataFrame(turns, TURNS).repartition(5), spark.createDataFrame(ids, "id long"))
    key = ["depth", "print_a", "print_b"]
    ended = defaultdict(list)
    for r in ends.collect():
        ended[tuple(r[k] for k in key)].append(r.conv_id)
    got = [(*tuple(r)[:7], sorted(ended[tuple(r[k] for k in key)], key=str)) for r in nodes.collect()]
    assert sorted(got, key=str) == plain_trie(turns, [i for i, in ids])


def test_no_conversations(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
