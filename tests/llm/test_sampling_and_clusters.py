"""Resampling, token counts and clusters against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ravel.llm import centroid_clustering, importance_resampling, token_counts
from ravel.llm.hashing import Stretches

TEXTS = "doc_id bigint, text string, score string, rank string, digest string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and wordless texts, repeated rows and texts, ids of their own and one very long text."""
    rng = random.Random(3)
    words = ["Ärger", "the", "THE", "of", "x1", "naïve", "漢字", "end-of", "a" * 40, "İ"] + [f"w{i}" for i in range(60)]
    made = [None, "", " .,\n", "One", "one two", "Ünder\x7fscore_d"]
    made += [rng.choice(" \n.,").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    made += [made[40]] * 20 + [" ".join(rng.choices(words, k=300_000))]
    return [*enumerate(made), (40, made[40]), (41, "another text"), (None, "one two " * 20)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], TEXTS).repartition(3)


def features(text: str | None) -> list[str]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_drawn_documents_match_the_plain_formula(spark, documents, texts):
    target = ["the end of one", None, "w1 w2 w3 w4 the"]
    drawn = importance_resampling.draw_like(documents, spark.createDataFrame([(t,) for t in target], "text string"))

    def counts(of):
        return np.bincount([zlib.crc32(f.encode()) % 10_000 for t in of for f in features(t)], minlength=10_000).tolist()

    source, wanted = counts(t for _, t in texts), counts(target)
    gains = [
        math.floor(1000 * math.log((t + 1) * (sum(source) + 10_000) / ((s + 1) * (sum(wanted) + 10_000))))
        for s, t in zip(source, wanted)
    ]
    expected = []
    for doc_id, text in texts:
        of = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10_000] for f in of) // max(1, len(of))
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(of), weight, score))
    able = sorted((e for e in expected if e[3] is not None and e[1] >= 39), key=lambda e: (-e[3], e[0]))
    ranks = {e[:2]: n for n, e in enumerate(able[: len(able) // 4], 1)}
    rows = [tuple(r) for r in drawn.collect()]
    assert sorted((r[:4] for r in rows), key=repr) == sorted(expected, key=repr)
    assert sorted(r[4] for r in rows if r[4]) == list(range(1, len(able) // 4 + 1))
    assert {r[:2]: r[4] for r in rows if r[4]} == ranks


def test_features_that_share_a_slot_stay_apart(monkeypatch):
    monkeypatch.setattr(Stretches, "xxhash64", lambda features: (features.sizes % 2).astype(np.uint64))
    table = importance_resampling.FeatureTable(["a b a c", None, "b a"])
    assert sorted(table.counts[table.counts > 0].tolist()) == [1, 1, 1, 2, 2, 3]  # a b, a c, c, b, b a, a
    assert table.sizes.tolist() == [7, 0, 3]


def test_stretches_hash_like_the_libraries():
    data = random.Random(4).randbytes(3000)
    starts = np.arange(0, 2900)
    ends = starts + np.arange(2900) % 70
    stretches, all_ = Stretches(data, starts, ends), np.arange(2900)
    pieces = [data[a:b] for a, b in zip(starts, ends)]
    assert stretches.xxhash64().tolist() == [xxhash.xxh64_intdigest(p) for p in pieces]
    assert stretches.crc32(all_).tolist() == [zlib.crc32(p) for p in pieces]
    twice = Stretches(data * 2, np.r_[starts, starts + 3000], np.r_[ends, ends + 3000])
    assert twice.equal(all_, all_ + 2900).all()
    assert twice.equal(all_[:-70], all_[:-70] + 70).tolist() == [a == b for a, b in zip(pieces, pieces[70:])]


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_match_the_libraries(documents, texts, scratch, name):
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(folder(name))
        tokenizer.no_truncation()
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        tokenizer = SentencePieceProcessor(model_file=folder(name))
        count = lambda t: len(tokenizer.encode(t))
    rows = token_counts.count_tokens(documents, f"{scratch}/cache", folder(name)).collect()
    expected = [(i, len((t or "").encode()), count(t or "")) for i, t in texts]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_only_new_texts_are_encoded(spark, documents, texts, scratch):
    cache, file = f"{scratch}/cache", folder("byte_bpe_50k.json")
    few = documents.where("doc_id < 100")
    token_counts.count_tokens(few, cache, file).collect()
    stored = spark.read.parquet(cache)
    distinct = {t or "" for i, t in texts if i is not None and i < 100}
    assert stored.count() == len(distinct)
    # A count that no tokenizer makes shows whether the cache is used.
    stored.withColumn("n_tokens", F.lit(-5)).write.partitionBy("version").parquet(f"{scratch}/marked")
    rows = token_counts.count_tokens(documents, f"{scratch}/marked", file).collect()
    text_of = {i: t or "" for i, t in texts}
    assert all((r.n_tokens == -5) == (text_of[r.doc_id] in distinct) for r in rows if r.doc_id not in (None, 40, 41))
    assert spark.read.parquet(f"{scratch}/marked").count() == len({t or "" for _, t in texts})


def plain_clusters(kept: dict[int, list[int]], clusters: int, rounds: int):
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    return {i: nearest(v) for i, v in kept.items()}, centroids


def test_clusters_match_plain_arithmetic(spark):
    rng = random.Random(5)
    centres = [[rng.uniform(-3, 3) for _ in range(8)] for _ in range(5)]
    vectors = [[rng.gauss(x, 0.3) for x in rng.choice(centres)] for _ in range(400)]
    vectors += [vectors[0]] * 150 + [[0.0] * 8, [-0.001] * 8, [2e6] * 8]
    table = [*enumerate(vectors), (900, None), (901, []), (902, [1.0] * 7), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, [None] * 8)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in table], "vec_id bigint, embedding array<double>, cluster int")
    rows = centroid_clustering.cluster_vectors(frame.repartition(3), clusters=6, size=8).collect()
    expected, centroids = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in enumerate(vectors)}, 6, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in rows} == expected and len(rows) == len(vectors)
    for r in rows:
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(2)
    centres = rng.integers(-400, 400, (16, 64))
    points = centres[rng.integers(0, 16, 3000)] + rng.integers(-20, 20, (3000, 64))
    bounds = centroid_clustering.PivotBounds(centres + 1, centres)
    to_pivots = np.sqrt(((points[:, None] - bounds.pivots) ** 2).sum(axis=2))
    exact = ((points[:, None] - centres) ** 2).sum(axis=2)
    lower = bounds.lower(to_pivots)
    assert (lower**2 <= exact).all()
    assert (lower**2 > exact.min(axis=1, keepdims=True)).mean() > 0.9


def test_empty_tables_and_few_vectors(spark, scratch):
    nothing, vectors = spark.createDataFrame([], TEXTS), "vec_id int, embedding array<float>"
    assert importance_resampling.draw_like(nothing, nothing).count() == 0
    assert token_counts.count_tokens(nothing, f"{scratch}/cache", folder("byte_bpe_50k.json")).count() == 0
    assert centroid_clustering.cluster_vectors(spark.createDataFrame([(1, None)], vectors)).count() == 0
    few = centroid_clustering.cluster_vectors(spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], vectors))
    assert {(r.cluster, r.distance, r.inertia) for r in few.collect()} == {(0, 0, 0)}
