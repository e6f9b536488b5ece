"""Find near-duplicate documents: candidates by minwise hashing, links by comparing whole sets of word shingles.

Documents with equal sets collapse into one. Twenty trees deal the others out by the smallest hash
(minwise token) of their set under the tree's own hash function. Two sets of similarity s meet in a branch of a tree
with probability s, so similar documents share a branch in some tree always.

Within a branch, sketches of 64 minwise tokens rule out pairs far from the limit. What the others connect, over
all trees, is a cluster: no link leaves it. A cluster's full sets are then compared with each other, large clusters in
pairs of blocks, so that no task holds more than two blocks.

Both comparisons return what belongs together, not the pairs: each member is compared only with those not
yet connected to the members before it, and gets one link at most. So a large group of copies costs a
comparison and a link for each, and only documents that stay apart in one cluster are all compared in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravel.llm.hashing import StretchHashes, mixed
from ravel.operators.graph import connected_components
from ravel.session import stored

SHINGLE = 5
TREES = 20
BLOCK = 1_024  # members of a cluster in a block
BLOCK_SHINGLES = 1 << 20  # and their shingles, 8 bytes each, on average
TOKENS = 64
# Sketches keep a byte of each token. Pairs at the limit of 0.75 agree in 48 of 64 bytes on
# average, and in fewer than 32 about once in a million pairs.
SKETCH_AGREES = 32

_MULTIPLIERS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words; of all its words if they are fewer.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    words = StretchHashes(data).of(starts, ends)
    size = min(SHINGLE, len(words))
    first = np.arange(len(words) - size + 1)
    return np.unique(StretchHashes(words).of(first, first + size))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function, as 32-bit numbers."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(_MULTIPLIERS, shingles[i : i + 4096]).min(axis=1))
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def shingle_similar(a: np.ndarray, b: np.ndarray, percent: int = 75) -> bool:
    """Whether the sets' intersection holds at least ``percent`` of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _describe(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, tokens, sketch``; ``node`` is a digest of the set, null if it is empty.

    ``tokens`` are those that deal the sets out, ``sketch`` has a byte of each.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                if len(shingles) == 0:
                    rows.append((0, None, None, None))
                    continue
                tokens = minwise_tokens(shingles)
                rows.append((len(shingles), digest(shingles), tokens[:TREES].tobytes(), tokens.astype(np.uint8).tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *columns], names)

    names = ["doc_id", "text_hash", "n_shingles", "node", "tokens", "sketch"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash bigint, n_shingles bigint, node binary, tokens binary, sketch binary"
    return documents.select("doc_id", "text", text_hash(documents).alias("text_hash")).mapInArrow(describe, schema)


def text_hash(documents: DataFrame) -> Column:
    """Tells rows with the same id apart."""
    return F.xxhash64(documents["text"])


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows in sequence that agree in their first ``keys`` values."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[:keys]):
        yield list(group)


def _connected(size: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """``member, first`` of the members 0 to ``size`` that similar ones connect to an earlier, ``first`` one.

    ``similar`` tells which of several members are similar to one.
    """
    waiting = np.arange(size)
    while len(waiting) > 1:
        first, waiting = int(waiting[0]), waiting[1:]
        reached = [first]
        while reached and len(waiting):
            near = similar(reached.pop(), waiting)
            found, waiting = waiting[near].tolist(), waiting[~near]
            reached += found
            yield from ((member, first) for member in found)


def _candidates(members: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the ``node`` of each ``branch`` whose sketches allow a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups_of(batches, 1):
            _, nodes, sketches = zip(*group)
            sketch = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(group), TOKENS)
            found = _connected(len(group), lambda i, others: (sketch[others] == sketch[i]).sum(axis=1) >= SKETCH_AGREES)
            yield _as_columns([(nodes[i], nodes[first]) for i, first in found], ["a", "b"])

    crowd = F.count("*").over(Window.partitionBy("branch"))
    shared = members.select("branch", "node", "sketch").repartition("branch").withColumn("n", crowd).where("n > 1")
    ordered = shared.select("branch", "node", "sketch").sortWithinPartitions("branch", "node")
    return ordered.mapInArrow(compare, "a binary, b binary").distinct()


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` rows, which have ``doc_id`` and ``node``, with their ``shingles`` from the documents' texts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                sets = [shingle_set(text.as_py()) for text in part.column("text")]
                # Another row with the same id has another set.
                same = pa.array([digest(s) == node for s, node in zip(sets, part.column("node").to_pylist())], pa.bool_())
                columns = [*(part.column(n) for n in names), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "shingles"]).filter(same)

    names = [c for c in wanted.columns if c != "doc_id"]
    schema = ", ".join(f"{n} {wanted.schema[n].dataType.simpleString()}" for n in names)
    # Clusters grow with the documents, so they are joined by a shuffle at every size, never sent to all tasks.
    return documents.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").select(*names, "text").mapInArrow(collect, f"{schema}, shingles binary")


def _links(documents: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the documents of each cluster as their full sets do.

    ``clusters`` has ``doc_id, node, n_shingles, cluster``. Those of several blocks are compared in pairs of blocks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups_of(batches, 2):
            nodes = [row[2] for row in group]
            sizes = np.array([len(row[3]) // 8 for row in group])
            shingles, numbers = np.unique(np.frombuffer(b"".join(row[3] for row in group), np.uint64), return_inverse=True)
            sets = np.split(numbers, np.cumsum(sizes)[:-1])
            held = np.zeros(len(shingles), np.int32)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                held[sets[i]] = 1
                starts = np.cumsum(sizes[others]) - sizes[others]
                common = np.add.reduceat(held[np.concatenate([sets[j] for j in others.tolist()])], starts)
                held[sets[i]] = 0
                return 100 * common >= percent * (sizes[i] + sizes[others] - common)

            yield _as_columns([(nodes[i], nodes[first]) for i, first in _connected(len(group), similar)], ["a", "b"])

    needed = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = clusters.groupBy("cluster").agg(F.ceil(needed).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").alias("block")
    dealt = stored(clusters.join(blocks, "cluster").select("doc_id", "node", "cluster", "blocks", own))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    met = _full_sets(documents, dealt).select("*", other).where("other != block OR blocks = 1")
    pair = (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("pair")
    ordered = met.select("cluster", pair, "node", "shingles").repartition("cluster", "pair").sortWithinPartitions("cluster", "pair", "node")
    return ordered.mapInArrow(compare, "a binary, b binary")


def _as_columns(rows: list[tuple[bytes, bytes]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], names)


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of similar documents: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when the intersection of their shingle sets holds at least
    ``percent`` of the union, and groups are what links connect. ``component_id`` is the group's smallest
    ``doc_id`` and ``kept`` marks that document. Null and empty texts and texts without words
    are linked with nothing; a row without ``doc_id`` is a group of its own, without
    ``component_id``, and kept. Rows with the same id and set are in one group and kept alike.
    """
    return _groups(documents, percent).drop("text_hash")


def _groups(documents: DataFrame, percent: int) -> DataFrame:
    described = stored(_describe(documents))
    sets = stored(
        described.where(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "n_shingles", "tokens", "sketch")).alias("of"))
        .select("node", "of.*")
    )
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    branch = F.xxhash64("tree", F.expr("substring(tokens, tree * 4 + 1, 4)")).alias("branch")
    candidates = _candidates(sets.select("node", "tokens", "sketch", trees).select(branch, "node", "sketch"))
    clusters = connected_components(candidates).toDF("node", "cluster")
    labels = connected_components(_links(documents, sets.select("doc_id", "node", "n_shingles").join(clusters, "node"), percent))

    groups = sets.select("node", "doc_id").join(labels.withColumnRenamed("id", "node"), "node")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    grouped = groups.join(smallest, "component").select("node", "smallest")
    alone = sets.select("node", F.col("doc_id").alias("first"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.coalesce("smallest", "first"))
    kept = F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    return (
        described.select("doc_id", "text_hash", "n_shingles", "node")
        .join(alone, "node", "left")
        .join(grouped, "node", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "text_hash", "n_shingles", "component_id", kept)
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` without those similar to one that stays: each group keeps its smallest ``doc_id``.

    Rows without ``doc_id`` stay. Of rows with the same id, each stays or goes by its own text.
    """
    dropped = _groups(documents, percent).where(~F.col("kept")).select("doc_id", "text_hash").distinct()
    same = (documents["doc_id"] == dropped["doc_id"]) & (text_hash(documents) == dropped["text_hash"])
    return documents.join(dropped, same, "left_anti")
