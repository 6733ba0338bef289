"""Joining documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Documents are routed to many small signature trees: those that agree on a band
of min-hashes share a tree.  A tree node holds the OR of its documents' shingle
bitmaps and their range of sizes.  Two trees, or a tree and itself, are walked
together from the roots; a pair of nodes is left as soon as even the largest
overlap that bitmaps and sizes allow is too small, or when all their documents
are already linked.  What remains at the leaves is compared exactly.

Documents made from one template agree on bands by the thousand without being
similar.  Where a band leaves such a group unlinked, its documents are routed
once more, by the rarest shingles of each: similar sets must share one of those.

32 bands of 4 min-hashes miss a pair at exactly 0.8 once in 20 million times,
and more similar ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.components import connected_components
from velostat.llm.shingles import mix, shingle_set
from velostat.llm.tables import stage

BANDS, ROWS = 32, 4
#: Documents of one tree; larger groups are split.
_TREE = 512
_FAN = 8
_BITS = 4096
#: Counters that tell frequent shingles from rare ones; shingles share them by hash.
_COUNTERS = 1 << 18

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal min-hashes in the same band."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at : at + 1024, None] * _FACTORS + _SHIFTS).min(0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            s = shingle_set(text)
            mixed = mix(s + np.uint64(1))
            rows.append((len(s), int(mixed.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mixed).view(np.int64)), band_keys(s) if len(s) else []))
        signed = pd.DataFrame(rows, columns=["n_shingles", "set_sum", "set_xor", "bands"], index=batch.index)
        yield pd.concat([batch[["id", "text_hash"]].astype({"id": "Int64"}), signed], axis=1)


class _Node:
    """Rows ``lo`` to ``hi`` of a group, with what bounds their overlap with others."""

    def __init__(self, lo: int, hi: int, children: list[_Node], bits: np.ndarray, sizes: np.ndarray, spare: np.ndarray):
        self.lo, self.hi, self.children = lo, hi, children
        self.bits = np.bitwise_or.reduce([c.bits for c in children] if children else bits[lo:hi])
        self.least, self.most, self.spare = sizes[lo:hi].min(), sizes[lo:hi].max(), spare[lo:hi].max()


def _tree(bits: np.ndarray, sizes: np.ndarray, spare: np.ndarray) -> _Node:
    n = len(sizes)
    level = [_Node(i, min(i + 1, n), [], bits, sizes, spare) for i in range(n)]
    while len(level) > 1:
        level = [_Node(part[0].lo, part[-1].hi, part, bits, sizes, spare) for part in (level[i : i + _FAN] for i in range(0, len(level), _FAN))]
    return level[0]


def tree_links(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect them; sets of one group count as linked already."""
    sizes = np.array([len(s) for s in sets])
    flags = np.zeros((len(sets), _BITS), bool)
    for row, s in zip(flags, sets):
        row[(s % np.uint64(_BITS)).astype(np.int64)] = True
    bits, spare = np.packbits(flags, axis=1).view(np.uint64), sizes - flags.sum(1)
    parent = {g: g for g in groups.tolist()}

    def root(i: int) -> int:
        g = groups_of[i]
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    groups_of, links = groups.tolist(), []
    todo = [(top := _tree(bits, sizes, spare), top)]
    while todo:
        a, b = todo.pop()
        if 5 * a.most < 4 * b.least or 5 * b.most < 4 * a.least:
            continue
        overlap = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare)
        if 9 * overlap < 4 * (a.least + b.least):
            continue
        if not a.children and not b.children:
            i, j = a.lo, b.lo
            if i != j and root(i) != root(j):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= 80 * (sizes[i] + sizes[j] - common):
                    parent[root(j)] = root(i)
                    links.append((i, j))
            continue
        if len({root(i) for i in (*range(a.lo, a.hi), *range(b.lo, b.hi))}) == 1:
            continue
        if a is b:
            todo += [(x, y) for n, x in enumerate(a.children) for y in a.children[n:]]
        elif a.children and (not b.children or a.hi - a.lo >= b.hi - b.lo):
            todo += [(x, b) for x in a.children]
        else:
            todo += [(a, y) for y in b.children]
    return links


def _link_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("node").sort_values(["n_shingles", "node"])
    nodes = rows["node"].to_numpy()
    links = tree_links([shingle_set(t) for t in rows["text"]], rows["root"].to_numpy())
    return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"])


def _count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counts, (shingle_set(text) % np.uint64(_COUNTERS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"counter": used, "n": counts[used]})


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest fifth of a set, at least one, and which of these belong to its rarest ninth.

    Put two similar sets in the same order and take the first shingle they share.
    At most a fifth of the larger set and a ninth of the smaller one come before
    it, or too few are left for a similarity of 0.8.
    """
    order = np.lexsort((shingles, counts[(shingles % np.uint64(_COUNTERS)).astype(np.int64)]))
    first = shingles[order[: len(shingles) // 5 + 1]]
    return first, 9 * np.arange(len(first)) <= len(shingles)


def _by_rare_shingles(apart: DataFrame) -> DataFrame:
    """Route ``apart`` (``node``, ``n_shingles``, ``root``, ``text``) to trees by rare shingles, without losing a link.

    Returns ``key``, ``pair``, ``node``, ``n_shingles`` and ``root``.  Shingles
    that cannot be the first that two similar, still unlinked sets share get no tree.
    """
    counted = apart.select("text").mapInPandas(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, early = rarest_shingles(shingle_set(row.text), counts)
                yield pd.DataFrame({"key": keys.view(np.int64), "early": early, "node": row.node, "n_shingles": row.n_shingles, "root": row.root})

    routed = stage(apart.mapInPandas(route, "key long, early boolean, node long, n_shingles long, root long"), "similar-rare")
    groups = routed.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.min("node").alias("first"), F.max("node").alias("last"), F.bit_xor(F.xxhash64("node")).alias("members"),
        F.max("early").alias("early"), F.min("root").alias("a"), F.max("root").alias("b"),
    )
    groups = groups.filter("early and a <> b").groupBy("size", "first", "last", "members").agg(F.min("key").alias("key"))
    trees = F.ceil(F.col("size") / _TREE)
    part = F.pmod(F.xxhash64("node"), trees)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), trees - 1), lambda other: F.struct(F.least(part, other).alias("x"), F.greatest(part, other).alias("y")))
    return routed.join(groups.select("key", "size"), "key").select("key", "node", "n_shingles", "root", F.explode(pairs).alias("pair"))


def _walk(members: DataFrame, texts: DataFrame, by: list[str]) -> DataFrame:
    """Links found by one tree for each value of ``by``; ``members`` has ``node``, ``n_shingles`` and ``root`` besides."""
    return members.join(texts, "node").groupBy(*by).applyInPandas(_link_group, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of similar documents that each document belongs to.

    Returns one row per input row: the id, ``text_hash``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to.  Documents without
    words, null texts included, are linked with nothing and keep their own id.
    Equal sets form one node, so that copies are never compared.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = stage(
        texts.mapInPandas(_sign, "id long, text_hash long, n_shingles long, set_sum long, set_xor long, bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "similar-rows",
    )
    same = ["n_shingles", "set_sum", "set_xor"]
    sets = stage(rows.filter("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("node"), F.min("id").alias("first_id")), "similar-sets")
    nodes = rows.join(sets.select(F.col("node").alias("row")), "row", "left_semi")

    keyed = nodes.select(F.col("row").alias("node"), "n_shingles", F.explode("bands").alias("key"))
    groups = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.min("node").alias("first"), F.max("node").alias("last"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Bands that bring the same documents together need one tree.
    groups = groups.filter("size > 1").groupBy("size", "first", "last", "members").agg(F.min("key").alias("key"))
    members = stage(keyed.join(groups.select("key", "size"), "key"), "similar-members")
    wanted = nodes.join(members.select(F.col("node").alias("row")).distinct(), "row", "left_semi").select(F.col("row").alias("node"), "id", "text_hash")
    found = texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]) & (texts["text_hash"] == wanted["text_hash"])).select("node", "text")
    found = stage(found.dropDuplicates(["node"]), "similar-texts")

    # Groups of several trees are dealt at random, differently for each band, which links most of them through one another.
    trees = F.ceil(F.col("size") / _TREE)
    dealt = members.withColumn("root", F.col("node")).withColumn("tree", F.pmod(F.xxhash64("node", "key"), trees))
    links = stage(_walk(dealt, found, ["key", "tree"]), "similar-links")
    roots = connected_components(links)
    # Where such a group still has unlinked parts, its documents meet again by their rare shingles.
    rooted = members.filter(F.col("size") > _TREE).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).filter("a <> b").select("key")
    apart = rooted.join(split, "key", "left_semi").select("node", "n_shingles", "root").distinct()
    apart = stage(apart.join(found, "node"), "similar-apart")
    if apart.first():
        rest = stage(_by_rare_shingles(apart), "similar-rest")
        roots = connected_components(links.unionByName(_walk(rest, found, ["key", "pair"])))

    labelled = stage(sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "similar-labelled")
    firsts = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(firsts, "root").select(*same, "component_id")
    return rows.join(components, same, "left").select(
        F.col("id").alias(id_col), "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
