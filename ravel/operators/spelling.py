"""Find misspelled names by looking for a far more frequent name one edit away.

Two names are one edit apart only if they agree after dropping at most one character from each. So names
are joined by the hashes of what is left without each character, rare ones with frequent ones only, and
the few pairs that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravel.functions.text import trim_control


def _neighbourhood(name: Column) -> Column:
    """Hashes of ``name`` and of what is left of it without one character."""
    without = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))),
    )
    return F.array_distinct(F.array_append(F.when(F.length(name) > 0, without).otherwise(F.array().cast("array<bigint>")), F.xxhash64(name)))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""

    def swap(i: Column) -> Column:
        rest = F.substring(a, i + 2, F.length(a))
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), rest)

    return F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swap(i) == b)


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether adding, dropping, replacing or swapping characters once turns ``a`` into ``b``."""
    edits = F.levenshtein(a, b)
    return F.when(edits == 1, True).when((edits == 2) & (F.length(a) == F.length(b)), _swapped(a, b)).otherwise(False)


def name_corrections(texts: DataFrame, times: int = 20) -> DataFrame:
    """Texts that are not written as meant: ``field, written, n, meant``.

    ``texts`` has ``field, written, n``, how often each text was written; fields are treated apart. Texts that
    differ only in case and in white space around them share a name. A name is misspelled if another one, one edit
    away, is at least ``times`` as frequent; the most frequent of these is meant. ``meant`` is the most
    frequent text of that name. Ties go to the first in code-point order, and corrections are not chained.
    """
    named = texts.where(F.col("written").isNotNull()).withColumn("name", F.lower(trim_control("written")))
    per_name = named.groupBy("field", "name").agg(F.sum("n").alias("total"), F.max("n").alias("top"))
    first = named.join(per_name, ["field", "name"]).where("n = top").groupBy("field", "name").agg(F.min("written").alias("text"))
    names = per_name.join(first, ["field", "name"]).select("field", "name", "total", "text")

    keys = names.select("field", "name", "total", F.explode(_neighbourhood(F.col("name"))).alias("key"))
    frequent = keys.where(F.col("total") >= times).select("field", "key", F.col("name").alias("other"), F.col("total").alias("others"))
    near = keys.join(frequent, ["field", "key"]).where(F.col("others") >= F.col("total") * times).select("field", "name", "other", "others")
    near = near.distinct().where(one_edit_apart(F.col("name"), F.col("other")))
    chosen = near.groupBy("field", "name").agg(F.min(F.struct(-F.col("others"), F.col("other"))).alias("best"))
    meant = names.select("field", F.col("name").alias("right"), "text")
    right = F.coalesce(F.col("best.other"), F.col("name"))
    return (
        named.join(chosen, ["field", "name"], "left")
        .select("field", "written", "n", right.alias("right"))
        .join(meant, ["field", "right"])
        .where("written != text")
        .select("field", "written", "n", F.col("text").alias("meant"))
    )
