"""The corpus pipeline on a small folder of tables, with extra columns of any name."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_extra_columns(spark, scratch):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(60)] + [None, ""]
    names = ["found", "target", "copies", "score", "size", "document", "rest"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == schema.replace(" bigint", "").replace(" string", "").split(", ")
        rows = docs.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
        docs = spark.createDataFrame(rows, schema)
    assert 5 not in {r.doc_id for r in rows}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert encoded.count() == len(rows)
