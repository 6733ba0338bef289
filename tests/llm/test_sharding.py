"""Shards of a table full of copies, and the versions of its slot map."""

from collections import Counter

from velostat.llm.sharding import assign_shards, latest_map, save_map


def test_copies_spread_and_slots_stay(spark, tmp_path):
    rows = [(None, "the same text again") for _ in range(3000)] + [(i, f"text {i}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    records, first = assign_shards(docs, 10, slots=500)
    sizes = Counter()
    for r in records.collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 10 and max(sizes.values()) < 1.1 * min(sizes.values())

    path = str(tmp_path / "map")
    save_map(first, path)
    few = docs.filter("doc_id < 20")
    _, second = assign_shards(few, 10, slots=500, current=latest_map(spark, path))
    save_map(second, path)
    newest = latest_map(spark, path).collect()
    assert {r.version for r in newest} == {1} and sorted(r.slot for r in newest) == list(range(500))
    before = {r.slot: r.shard for r in first.collect()}
    assert sum(before[r.slot] != r.shard for r in newest) <= 20  # only slots with records may have to move
