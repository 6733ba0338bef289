"""The corpus pipeline on a small table of made-up documents with nulls and repeated ids."""

import os
import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    item = text(20)
    docs = [(i, text(60), "en", f"s{i % 3}", 1) for i in range(600)]
    docs = [(i, t + " zorgface grubsnout zorgface" if i % 5 == 0 else t, *r) for i, t, *r in docs]
    docs += [(700, docs[1][1], "en", "s1", 1), (1, docs[1][1], "en", "s1", 1), (701, text(30) + " " + item + " " + text(30), "en", "s0", 1)]
    docs += [(None, None, None, None, None), (702, "", "en", "s0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for n, (name, step) in enumerate(corpus_pipeline.STAGES):
        out = step(spark, rows, str(tmp_path))
        if n < 4:
            assert out.columns == rows.columns
        out.write.parquet(os.path.join(tmp_path, f"out{n}"))
        rows = spark.read.parquet(os.path.join(tmp_path, f"out{n}"))
        kept[name] = sorted((r.doc_id for r in rows.collect()), key=str)
    clean = [d[0] for d in docs if d[0] is None or d[0] >= 600 or d[0] % 5]
    assert kept["toxicity"] == sorted(clean, key=str)
    assert len(kept["similar documents"]) == len(clean) - 2
    assert sorted([*kept["benchmark leaks"], 701], key=str) == kept["similar documents"]
    assert set(kept["source mix"]) <= set(kept["benchmark leaks"]) and kept["shards"] == kept["source mix"]
    assert {"shard", "place"} <= set(rows.columns)
