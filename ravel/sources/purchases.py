"""Purchase lines: ``date⇥time⇥store⇥category⇥amount⇥payment``.

A line is a valid purchase when splitting it on tabs, after dropping trailing
empty fields, gives exactly six fields and the fifth is a decimal numeral.
Fields are kept exactly as written. An unreadable date does not reject a line;
it becomes a null ``sale_date``. Parsing is a narrow projection: it never
shuffles, so it runs at the speed of the scan on any number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravel.functions.parse import is_decimal_numeral, strict_date
from ravel.functions.text import split_dropping_trailing
from ravel.sources.forum import drop_header

PURCHASE_FIELDS = ["sale_date", "sale_time", "store", "category", "amount", "payment"]
PURCHASE_COLUMNS = ["line_no", *PURCHASE_FIELDS]

REASON_FIELD_COUNT = "field_count"
REASON_AMOUNT = "amount"


def _fields(value: Column) -> Column:
    return split_dropping_trailing(value, "\t")


def _reason(fields: Column) -> Column:
    return (
        F.when(F.size(fields) != 6, F.lit(REASON_FIELD_COUNT))
        .when(~is_decimal_numeral(F.get(fields, 4)), F.lit(REASON_AMOUNT))
        .otherwise(F.lit(None).cast("string"))
    )


def classify_purchase_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its ``fields`` array and a rejection ``reason``.

    ``reason`` is null for a valid purchase, ``"field_count"`` when the line
    does not have six fields and ``"amount"`` when the amount is not a decimal
    numeral. Both the valid records and the quarantine derive from this one
    projection.

    The split goes through a one-element ``explode``: a generator's output is
    an attribute the optimizer cannot copy into a pushed-down filter, so each
    line is split exactly once however many conditions and fields read it.
    """
    once = lines.select(*lines.columns, F.explode(F.array(_fields(F.col("value")))).alias("fields"))
    return once.withColumn("reason", _reason(F.col("fields")))


def _typed(classified: DataFrame) -> DataFrame:
    """Typed columns of lines already known to be valid (the amount is a numeral)."""
    f = F.col("fields")
    keep = [F.col("line_no")] if "line_no" in classified.columns else []
    return classified.select(
        *keep,
        strict_date(F.get(f, 0)).alias("sale_date"),
        F.get(f, 1).alias("sale_time"),
        F.get(f, 2).alias("store"),
        F.get(f, 3).alias("category"),
        F.get(f, 4).try_cast("decimal(38,2)").alias("amount"),
        F.get(f, 5).alias("payment"),
    )


def valid_purchases(lines: DataFrame, header: bool = False, strict: bool = False) -> DataFrame:
    """Typed purchase records of the valid lines.

    Columns: ``line_no`` (when the input has it), ``sale_date`` date,
    ``sale_time``, ``store``, ``category`` strings, ``amount`` decimal(38,2)
    and ``payment`` string. An amount of more than 36 whole digits is null. Repeated lines are all kept. ``header`` drops
    lines equal to the first line; ``strict`` fails the job on a six-field
    line whose amount is not a numeral instead of rejecting the line.
    """
    if header:
        lines = drop_header(lines)
    classified = classify_purchase_lines(lines)
    if strict:
        bad = F.col("reason") == REASON_AMOUNT
        classified = classified.withColumn(
            "reason",
            F.when(bad, F.raise_error(F.concat(F.lit("amount is not a number: "), F.get("fields", 4)))).otherwise(
                F.col("reason")
            ),
        )
    return _typed(classified.where(F.col("reason").isNull()))


def purchase_rejects(lines: DataFrame) -> DataFrame:
    """The lines that are not valid purchases: ``line_no``, ``value``, ``reason``."""
    classified = classify_purchase_lines(lines)
    keep = ["line_no"] if "line_no" in lines.columns else []
    return classified.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def purchase_text_lines(purchases: DataFrame) -> DataFrame:
    """Render typed purchases back as clean six-field tab-separated ``line`` text.

    The date is written ``yyyy-MM-dd`` (empty when null) and the amount with
    exactly two decimals, so that parsing the lines again gives the same records. A null
    amount is an empty field.
    """
    amount = F.coalesce(F.col("amount").cast("decimal(38,2)").cast("string"), F.lit(""))
    return purchases.select(
        F.concat_ws(
            "\t",
            F.coalesce(F.date_format("sale_date", "yyyy-MM-dd"), F.lit("")),
            F.col("sale_time"),
            F.col("store"),
            F.col("category"),
            amount,
            F.col("payment"),
        ).alias("line")
    )
