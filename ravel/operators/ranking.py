"""Top-k reports and the numbering of whole tables.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
only its own best ``k`` rows and a single task merges those, so no global sort
and no full shuffle happen however large the input is. The rank is numbered
afterwards over the ``k`` surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravel.session import checkpointed


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, with ``rank`` 1..k in front of ``columns``.

    ``order`` must be a total order (end it with a unique tie-breaker) so that
    the result does not depend on partitioning.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *columns)


def running(df: DataFrame, order: list[Column], added: Column, name: str) -> DataFrame:
    """``df`` with a column ``name``: the sum of ``added`` over all rows up to and including this one by ``order``.

    A window without a key would sort the table in one task. Here every task sorts and sums up its own
    range of the order, and only the ranges' totals, one row each, are summed up by one task.
    Rows that ``order`` does not tell apart follow one another in any order. Needs a checkpoint folder.
    """
    ranges = df.withColumn("_added", added).repartitionByRange(*order).sortWithinPartitions(*order)
    in_order = checkpointed(ranges).select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row"))
    totals = in_order.groupBy("_range").agg(F.sum("_added").alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    summed = in_order.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + F.sum("_added").over(upto))
    return summed.select(*df.columns, name)
