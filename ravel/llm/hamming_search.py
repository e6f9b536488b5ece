"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is one or more words of 64 bits, cut into segments. Two codes of s segments at distance d agree in some
segment up to d // s bits, so a search that tries all segment values within radius r finds every code within
s * (r + 1) - 1 bits. The radius grows, for the queries that need it, until their
k-th neighbour lies within that distance; nothing closer can then be missing.

Equal codes are indexed once with their k smallest ids, so a code shared by many rows is no hot key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravel.session import checkpointed

WORD, BITS = 64, 16  # bits of a word and of a segment
PER_WORD = WORD // BITS


def sign_code(vector: str) -> Column:
    """Words of 64 bits, one for every 64 elements of a vector: bit i tells whether element i is above 0.

    Elements that the last word lacks, nulls and NaN count as not above 0. Null for a null or empty vector.
    """
    elements = F.col(vector)
    words = F.sequence(F.lit(0), F.floor((F.size(elements) - 1) / WORD).cast("int"))

    def bit(word: Column, i: Column) -> Column:
        element = F.get(elements, word * WORD + i)
        one = F.call_function("shiftleft", F.lit(1).cast("bigint"), i)
        return F.when((element > 0) & ~F.isnan(element), one).otherwise(F.lit(0).cast("bigint"))

    def packed(word: Column) -> Column:
        bits = F.transform(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda i: bit(word, i))
        return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))

    return F.when(F.size(elements) > 0, F.transform(words, packed))


def _segments(code: str) -> Column:
    """Array of (number of words, segment number, value)."""

    def cut(word: Column, at: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    F.size(code).alias("words"),
                    (at * PER_WORD + s).alias("segment"),
                    F.shiftrightunsigned(word, s * BITS).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int").alias("value"),
                )
                for s in range(PER_WORD)
            ]
        )

    return F.flatten(F.transform(F.col(code), cut))


def _distance(a: str, b: str) -> Column:
    """Number of different bits."""
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def _closest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` closest codes of each query code; of codes as close as each other, those with the smallest ids."""
    order = Window.partitionBy("query").orderBy("distance", "first")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``: ``query_id, rank, id, distance``.

    Both have ``id`` and a ``code`` of :func:`sign_code`. Only codes of equally many words are compared. Distances
    are Hamming distances; ties go to the smaller id, so the result is exact. A row finds itself if it is in
    both. Rows without id or code are left out. With fewer than ``k`` codes all of them are returned.
    """
    indexed = codes.where(F.col("id").isNotNull() & F.col("code").isNotNull()).select("id", "code").distinct()
    by_id = Window.partitionBy("code").orderBy("id")
    holders = checkpointed(indexed.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k).drop("_n"))
    distinct = checkpointed(holders.groupBy("code").agg(F.min("id").alias("first")))
    index = checkpointed(distinct.select("code", "first", F.inline(_segments("code"))))
    asked = queries.where(F.col("id").isNotNull() & F.col("code").isNotNull()).select("id", "code").distinct()
    sizes = distinct.groupBy(F.size("code").alias("_words")).agg(F.least(F.count("*"), F.lit(k)).alias("enough"))
    sought = asked.select(F.col("code").alias("query")).distinct()
    open_queries = checkpointed(sought.join(sizes, F.size("query") == F.col("_words")).select("query", "enough"))
    found, settled = None, []
    for radius in range(BITS + 1):
        flips = F.array(*[F.lit(sum(1 << b for b in bits)) for bits in combinations(range(BITS), radius)])
        probes = open_queries.select("query", F.inline(_segments("query"))).withColumn("_flip", F.explode(flips))
        probes = probes.select("query", "words", "segment", F.col("value").bitwiseXOR(F.col("_flip")).alias("value"))
        met = probes.join(index, ["words", "segment", "value"])
        near = met.select("query", "code", "first", _distance("query", "code").alias("distance"))
        found = checkpointed(_closest((near if found is None else near.unionByName(found)).distinct(), k))
        covered = F.size("query") * (PER_WORD * (radius + 1)) - 1
        reached = found.where(F.col("distance") <= covered).groupBy("query").agg(F.count("*").alias("n"))
        reached = open_queries.join(reached, "query").where("n >= enough").select("query")
        settled.append(found.join(reached, "query", "left_semi"))
        open_queries = checkpointed(open_queries.join(reached, "query", "left_anti"))
        found = found.join(reached, "query", "left_anti")
        if open_queries.isEmpty():
            break
    near = settled[0]
    for part in settled[1:]:
        near = near.unionByName(part)
    rows = near.join(holders, "code").select("query", "distance", "id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= k)
    return asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(ranked, "query").select(
        "query_id", "rank", "id", "distance"
    )
