"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to appear equally often: its source's
target size over its source's size. Laid end to end, these expected copies
form a line; with one offset per source, a document is taken once for every
whole number its stretch of the line crosses. The taken words then miss the
target by little more than one document, and a rerun takes the same documents.

The line is measured in two steps so that no source needs to fit one task:
documents are counted per cell (source, size class, bucket), cells are laid end
to end within their source, and documents are numbered within their cell.
Neighbouring cells hold documents of similar size, which keeps the sampled
sizes close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At most BUCKETS times some 150 size classes make the cells of a source.
BUCKETS = 256
CLASSES_PER_DOUBLING = 8
# Offsets are multiples of 1/OFFSETS, which floating-point sums keep exactly.
OFFSETS = 1024


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space, tab and line breaks; null counts 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Target size per source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources take
    ``weights`` in turn, in code-point order with null last, and share the total
    size by weight. A target stops at ``max_repeats`` times the source's size;
    what lies above is shared again among the others. So there is one level at
    which every target is the smaller of its limit and level times weight:
    sources are sorted by the level that fills them, and the level is the
    largest one that the first source left unfilled can still take.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    ranked = (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
    )
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    reached = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("level", F.coalesce(reached, F.lit(0.0))).select(
        "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame, weights: list[float], max_repeats: int = 3, size: str = "size", seed: int = 17
) -> DataFrame:
    """``documents`` with ``source_size, target`` of their source and ``copies`` to take of each.

    Needs the columns ``doc_id``, ``source`` and ``size`` (a count that is never
    null); other columns are kept, apart from any named like the added ones.
    A null source is a source of its own. ``copies`` lies between 0 and
    ``max_repeats``. Repeated rows are documents of their own; an empty
    table gives an empty result. The input is read twice.
    """
    added = ["source_size", "target", "copies", "_class", "_bucket", "_start", "_source"]
    rows = (
        documents.drop(*added)
        .withColumn("_class", F.floor(F.log2(F.col(size) + 1.0) * CLASSES_PER_DOUBLING).cast("int"))
        .withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).cast("int"))
    )
    cells = rows.groupBy("source", "_class", "_bucket").agg(F.count("*").alias("n"), F.sum(size).alias("words"))
    totals = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumnRenamed("source", "_source")
    earlier = Window.partitionBy("source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        cells.withColumn("_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "_source", F.col("_class").alias("_c"), F.col("_bucket").alias("_b"), "_start", "source_size", "target"
        )
    )
    placed = rows.join(
        laid,
        F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("_class") == F.col("_c"))
        & (F.col("_bucket") == F.col("_b")),
    )
    within = Window.partitionBy("source", "_class", "_bucket").orderBy(size, "doc_id")
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSETS)) + 0.5) / OFFSETS
    end = F.col("_start") + F.row_number().over(within)
    crossed = F.floor(end * expected + offset) - F.floor((end - 1) * expected + offset)
    return placed.withColumn("copies", F.least(crossed, F.lit(max_repeats)).cast("int")).drop(
        "_source", "_class", "_bucket", "_c", "_b", "_start"
    )


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """One row per copy taken, without the columns that :func:`mix_sources` added."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy")
    return mixed.where("copies > 0").select("*", copies).drop("_copy", "copies", "source_size", "target")
