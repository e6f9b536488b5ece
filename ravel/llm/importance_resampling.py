"""Draw documents that resemble a target collection of texts, by importance resampling.

A text's features are its words and pairs of neighbouring words, hashed into buckets. A bucket's gain
is the logarithm of how much more often the target texts use it than the documents do, and a
document's weight is the mean gain of its features. Random noise of the Gumbel distribution added to
the weights turns the highest scores into a draw without replacement in proportion to the weights.

Each batch of text interns its features in an open-addressed table of NumPy arrays: the slot follows
from the feature's xxhash64, and its bytes are compared before a slot is shared. A slot stores the
bucket and the count of its feature, so buckets are computed once for each distinct feature, and the
slots of a text's features gather their gains.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravel.llm.hashing import Stretches
from ravel.operators.ranking import running
from ravel.session import checkpointed

BUCKETS = 10_000
BLOCK_BYTES = 1 << 20  # of text whose features share a table; a longer text has a table of its own

# A-Z in lower case; all ASCII characters but letters and digits separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class FeatureTable:
    """The distinct features of a few texts.

    ``buckets`` and ``counts`` hold a value for each slot, ``slots`` the slot of every occurrence in order,
    and ``sizes`` the number of occurrences in each text.
    """

    def __init__(self, texts: list[str | None]) -> None:
        words = [(text or "").encode().translate(_FOLD).split() for text in texts]
        self.n_words = np.array([len(w) for w in words], np.int64)
        data = b"\n".join(b" ".join(w) for w in words if w)
        gaps = np.frombuffer(data, np.uint8)
        gaps = np.flatnonzero((gaps == 32) | (gaps == 10))
        starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
        if not data:
            starts = ends = np.empty(0, np.int64)
        # Each word is followed by its pair with the next one, unless it ends its text.
        last = np.zeros(len(starts), bool)
        last[np.cumsum(self.n_words[self.n_words > 0]) - 1] = True
        paired = np.flatnonzero(~last)
        order = np.argsort(np.r_[np.arange(len(starts)) * 2, paired * 2 + 1], kind="stable")
        starts, ends = np.r_[starts, starts[paired]][order], np.r_[ends, ends[paired + 1]][order]
        self.sizes = np.maximum(2 * self.n_words - 1, 0)
        self._intern(Stretches(data, starts, ends))

    def _intern(self, features: Stretches) -> None:
        keys = features.xxhash64()
        capacity = 1 << max(4, (2 * len(keys)).bit_length())
        owner = np.full(capacity, -1, np.int64)  # the occurrence that took the slot
        self.slots = (keys & np.uint64(capacity - 1)).astype(np.int64)
        open_ = np.arange(len(keys))
        while len(open_):
            at = self.slots[open_]
            free = owner[at] < 0
            owner[at[free]] = open_[free]  # of several occurrences, one takes the slot
            held = owner[at]
            same = keys[held] == keys[open_]
            same[same] = features.equal(held[same], open_[same])
            open_ = open_[~same]
            self.slots[open_] = (self.slots[open_] + 1) & (capacity - 1)
        taken = np.flatnonzero(owner >= 0)
        self.buckets = np.zeros(capacity, np.int64)
        self.buckets[taken] = features.crc32(owner[taken])[owner[taken]] % BUCKETS
        self.counts = np.bincount(self.slots, minlength=capacity)

    def bucket_counts(self) -> np.ndarray:
        return np.bincount(self.buckets, self.counts, BUCKETS).astype(np.int64)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """The sum of the features' gains in each text."""
        upto = np.r_[0, np.cumsum(gains[self.buckets][self.slots])]
        ends = np.cumsum(self.sizes)
        return upto[ends] - upto[ends - self.sizes]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, FeatureTable]]:
    """Tables over neighbouring texts, each with the number of its first text."""
    block, first, size = [], 0, 0
    for i, text in enumerate(texts):
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_BYTES:
            yield first, FeatureTable(block)
            block, first, size = [], i + 1, 0
    if block:
        yield first, FeatureTable(block)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, table in _blocks(batch.column("text")):
                total += table.bucket_counts()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # a row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from the target's and the source's counts, smoothed by one per bucket."""
    more, less = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    gains = [math.log((t + 1) * float(more) / ((s + 1) * float(less))) for t, s in zip(target.tolist(), source.tolist())]
    return np.array([math.floor(1000 * g) for g in gains], np.int64)


def _noise(seed: int, doc_id: object) -> int:
    """Gumbel noise in thousandths that depends on nothing but the seed and the id."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def resampling_scores(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row; a text without words has weight 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, table in _blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(table.sizes))
                weights = table.sums(gains) // np.maximum(table.sizes, 1)
                noise = [None if i is None else _noise(seed, i) for i in ids.to_pylist()]
                scores = [None if n is None else n + w for n, w in zip(noise, weights.tolist())]
                columns = [pa.array(c, pa.int64()) for c in (table.n_words, table.sizes, weights, scores)]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint, score bigint"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw the documents most like the ``target`` texts: ``doc_id, n_features, weight, score, rank``.

    Every row of ``documents`` comes back. ``percent`` of those with at least ``min_words`` words are drawn and
    have a ``rank`` from 1 on by score, ties by smaller ``doc_id``; it is null for the others. Null and empty
    texts have no features. A row without ``doc_id`` has no score and is never drawn; rows with
    the same id are drawn each for itself. Other columns are ignored. Needs a checkpoint folder.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(documents))
    scored = resampling_scores(documents, gains, seed).withColumn(
        "drawable", F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    )
    scored = checkpointed(scored)  # or sorting would score all texts twice
    order = [F.desc("drawable"), F.desc("score"), F.asc("doc_id")]
    numbered = running(scored, order, F.lit(1), "place")
    drawn = numbered.agg(F.count_if("drawable")).first()[0] * percent // 100
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
