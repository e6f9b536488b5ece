"""Score text quality by how well good and bad examples help to compress it.

Two zstandard dictionaries are built from text labelled good and bad. Each text
is compressed in blocks with either one; the difference of the two sizes over
their sum says which kind it resembles, and a logistic curve fitted on other
labelled texts turns that into a probability. Blocks are compressed on their own,
so the dictionaries bear on every part of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048
DICTIONARY_BYTES = 112_640


def blocks_of(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def build_dictionary(blocks: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the blocks, or the blocks themselves if they are too few for that."""
    try:
        return zstandard.train_dictionary(size, blocks)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(blocks)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the calibration curve; small enough to travel with every task."""

    good: bytes
    bad: bytes
    trained: tuple[bool, bool]
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        made = []
        for content, trained in zip((self.good, self.bad), self.trained, strict=True):
            kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=kind) if content else None
            made.append(zstandard.ZstdCompressor(level=3, dict_data=dictionary))
        return made[0], made[1]


def _resemblance(good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor, text: str | None) -> float:
    """Between -1 (like the bad examples) and 1 (like the good); 0 for an empty text."""
    total = weight = 0.0
    for block in blocks_of(text):
        with_good, with_bad = len(good.compress(block)), len(bad.compress(block))
        total += (with_bad - with_good) / (with_bad + with_good) * len(block)
        weight += len(block)
    return total / weight if weight else 0.0


def _resemblances(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` (without a column named ``text``) plus ``resemblance``."""
    kept = [f for f in documents.schema.fields if f.name not in ("text", "resemblance")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors()
        for batch in batches:
            values = [_resemblance(good, bad, text.as_py()) for text in batch.column("text")]
            columns = [batch.column(f.name) for f in kept] + [pa.array(values, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + ["resemblance"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["resemblance double"])
    return documents.select(*[f.name for f in kept], "text").mapInArrow(measure, schema)


def logistic_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of the logistic regression of ``y`` (0 or 1) on ``x``, by Newton's method."""
    if len(x) == 0:
        return 0.0, 0.0
    scale = float(np.abs(x).max()) or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + ridge * w
        curvature = (design * (p * (1 - p))[:, None]).T @ design + (ridge + 1e-9) * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 10_000, max_blocks: int = 4000
) -> QualityModel:
    """Fit on the ``text`` of ``documents`` by the ``label`` (1 good, 0 bad) that ``labels`` gives a ``doc_id``.

    Three quarters of the labelled texts, by hash, fill the dictionaries and the others fit the curve.
    The fit reads a sample of bounded size, chosen by hash: ``max_labels`` labels, few enough to
    be sent to every task, and of their texts at most ``max_blocks`` blocks of 2 kB per label.
    Without texts of one label its dictionary is empty; without any, every score is 0.5.
    """
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labels)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    rows = rows.where(F.length("text") > 0)
    fills = F.pmod(F.xxhash64("text"), F.lit(4)) != 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(b, y.as_py()) for t, y in zip(batch.column(0), batch.column(1)) for b in blocks_of(t.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in pairs], pa.binary()), pa.array([y for _, y in pairs], pa.int32())],
                ["block", "label"],
            )

    pieces = rows.where(fills).mapInArrow(cut, "block binary, label int")
    samples = []
    for label in (1, 0):
        sample = pieces.where(F.col("label") == label).orderBy(F.xxhash64("block"), "block").limit(max_blocks)
        samples.append([bytes(r.block) for r in sample.select("block").collect()])
    # Both are of one size, which the smaller sample can fill with what recurs in it.
    size = min(DICTIONARY_BYTES, max(1024, min(sum(map(len, s)) for s in samples) // 8))
    good, bad = (build_dictionary(s, size) for s in samples)
    model = QualityModel(good.as_bytes(), bad.as_bytes(), (good.dict_id() != 0, bad.dict_id() != 0))
    points = np.array([tuple(r) for r in _resemblances(rows.where(~fills), model).select("resemblance", "label").collect()])
    x, y = points.reshape(-1, 2).T
    slope, intercept = logistic_curve(x, y)
    return QualityModel(model.good, model.bad, model.trained, slope, intercept)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` without ``text`` plus ``score``, the probability that a text is good.

    Only the text bears on the score. Null and empty texts get the score of a
    text that resembles both kinds alike. Every row gives one row; columns that are
    already named ``score`` or ``resemblance`` are replaced.
    """
    logit = F.col("resemblance") * model.slope + model.intercept
    scored = _resemblances(documents.drop("score"), model)
    return scored.withColumn("score", 1 / (1 + F.exp(-logit))).drop("resemblance")


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``, in the same columns."""
    slope, intercept, logit = model.slope, model.intercept, float(np.log(least / (1 - least)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors()
        for batch in batches:
            scores = [_resemblance(good, bad, text.as_py()) * slope + intercept for text in batch.column("text")]
            yield batch.filter(pa.array([s >= logit for s in scores], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
