"""Exact duplicates, source mix, shards and address rules against plain Python on small tables built here."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from velostat.llm.exact_dedup import exact_duplicates
from velostat.llm.mixing import mix_sources, source_targets
from velostat.llm.sharding import assign_shards, slot_map
from velostat.llm.url_filter import filter_urls, site_rule, word_rule

SPACE = r"[\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, source string, size string, first string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies that differ in white space, nulls everywhere, a long text, repeated rows and clashing columns."""
    rng = random.Random(5)
    rows = [(i, rng.choice(["a b", "a  b", "a\t\nb", " a b", "", None, "é x", f"text {i}", "w " * 9000]), rng.choice(["s1", "s2", None]), "x", None) for i in range(300)]
    rows += [(7, "twice", "s1", None, None)] * 3 + [(None, "a b", None, None, None), (None, None, "s2", None, None)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(13)


def test_exact_duplicates_match_grouping(docs):
    rows, df = docs
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(SPACE, " ", r[1] or "")].append(r[0])
    out = exact_duplicates(df, fan_in=3).collect()
    assert len(out) == len(rows)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in out:
        ids = by_sha[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert Counter(r.text_sha256 for r in out if r.kept) == Counter(by_sha.keys())


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", None]), None, None) for i in range(4000)]
    df = spark.createDataFrame(rows, DOCS)
    out = mix_sources(df).collect()
    words = Counter()
    for i, text, source, *_ in rows:
        words[source] += len(text.split())
    by_id = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in out:
        taken[by_id[r.doc_id]] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3 and r.source_size == words[by_id[r.doc_id]]
    targets = {by_id[r.doc_id]: r.target for r in out}
    assert sum(targets.values()) == pytest.approx(sum(words.values()))
    for s, t in targets.items():
        assert t <= 3 * words[s] + 1e-6 and abs(taken[s] - t) <= 60
    assert sorted(out) == sorted(mix_sources(df.repartition(7)).collect())


def test_targets_share_what_full_sources_cannot_take(spark):
    sizes = [("a", 10, 1), ("b", 1000, 1), ("c", 20, 1), ("d", 400, 1), (None, 70, 1)]
    out = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size long, n_docs long")).collect()}
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    full, total = set(), sum(s for _, s, _ in sizes)
    while True:
        left = total - sum(3 * s for k, s, _ in sizes if k in full)
        unit = left / sum(w for k, w in weights.items() if k not in full)
        more = {k for k, s, _ in sizes if k not in full and unit * weights[k] > 3 * s}
        if not more:
            break
        full |= more
    for k, s, _ in sizes:
        assert out[k] == pytest.approx(3 * s if k in full else unit * weights[k])


def test_shards_are_even_and_gapless(docs):
    rows, df = docs
    records, mapping = assign_shards(df.filter("length(text) < 100 or text is null"), 5)
    kept = [r for r in rows if r[1] is None or len(r[1]) < 100]
    out = records.collect()
    assert sorted((r.size, r.text_crc32) for r in out) == sorted((len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in kept)
    loads, places = Counter(), defaultdict(list)
    for r in out:
        loads[r.shard] += r.size
        places[r.shard].append(r.place)
    assert set(loads) == set(range(5)) and max(loads.values()) - min(loads.values()) < 120
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_growing_moves_slots_only_to_the_new_shard(spark):
    slots = spark.createDataFrame([(i, 1000 + i % 7) for i in range(500)], "slot int, bytes long")
    old = slot_map(slots, 4).cache()
    new = slot_map(slots, 5, old)
    moved = old.alias("o").join(new.alias("n"), "slot").selectExpr("o.shard a", "n.shard b", "n.version v").collect()
    assert {r.v for r in moved} == {1}
    assert {r.b for r in moved if r.a != r.b} == {4} and 90 <= sum(r.a != r.b for r in moved) <= 110


def test_url_rules(spark):
    rules = [site_rule("allow", "com/"), site_rule("block", "example.com/en/"), site_rule("allow", "www.example.com/en/"), site_rule("block", "net/e"), word_rule("block", "casino")]
    cases = {
        "http://EXAMPLE.com/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "x://y.net/es/#q": ("y.net", "/es/", "net/e", "block"),
        "x://y.net/Es/": ("y.net", "/Es/", None, "allow"),
        "http://a.org/best-Casino/": ("a.org", "/best-Casino/", None, "block"),
        "http://casinos.org/a://b.com/": ("casinos.org", "/a://b.com/", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(cases) * 2
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: tuple(r[1:]) for r in filter_urls(df, rules).collect()}
    assert out == {i: cases[u] for i, u in enumerate(urls)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_duplicates(none).count() == mix_sources(none).count() == assign_shards(none, 3)[0].count() == 0
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), [site_rule("allow", "com/")]).count() == 0
