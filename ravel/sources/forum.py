"""Forum post and user tables.

The tables come either as typed Parquet (the 19 post columns and the 5 user
columns) or as the raw tab-separated export, one record per line with every
field in double quotes. :func:`parse_records` turns such lines into typed
columns: it splits on tabs, drops trailing empty fields, keeps lines with the
expected field count, strips one enclosing pair of quotes and casts each field
without ever failing the job on a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ravel.functions.text import split_dropping_trailing
from ravel.sources.text import format_of, read_lines

NODE_SCHEMA = [
    ("node_id", "bigint"),
    ("title", "string"),
    ("tags", "string"),
    ("author_id", "bigint"),
    ("body", "string"),
    ("node_type", "string"),
    ("parent_id", "bigint"),
    ("root_id", "bigint"),
    ("added_at", "string"),
    ("score", "bigint"),
    ("state", "string"),
    ("last_edited_id", "bigint"),
    ("last_activity_by_id", "bigint"),
    ("last_activity_at", "string"),
    ("active_revision_id", "bigint"),
    ("extra", "string"),
    ("extra_ref_id", "bigint"),
    ("extra_count", "bigint"),
    ("marked", "boolean"),
]

USER_SCHEMA = [
    ("author_id", "bigint"),
    ("reputation", "bigint"),
    ("gold", "bigint"),
    ("silver", "bigint"),
    ("bronze", "bigint"),
]

NODE_COLUMNS = [name for name, _ in NODE_SCHEMA]
USER_COLUMNS = [name for name, _ in USER_SCHEMA]


def _unquote(field: Column) -> Column:
    """Strip one enclosing pair of double quotes, if the field has one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop every line equal to the first line (by ``line_no`` when present)."""
    first = lines.orderBy("line_no").first() if "line_no" in lines.columns else lines.first()
    if first is None:
        return lines
    return lines.where(F.col("value") != F.lit(first["value"]))


def parse_records(
    lines: DataFrame, schema: list[tuple[str, str]], unquote: bool = True, header: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Typed records from tab-separated ``value`` lines with ``len(schema)`` fields.

    Lines with any other field count are dropped. ``unquote`` strips one
    enclosing pair of double quotes from each field; ``header`` drops lines
    equal to the first line. An empty field becomes null in a non-string
    column; a value that does not cast becomes null, or fails the job when
    ``strict`` is set.
    """
    if header:
        lines = drop_header(lines)
    fields = split_dropping_trailing(F.col("value"), "\t")
    staged = lines.select(F.explode(F.array(fields)).alias("fields")).where(F.size("fields") == len(schema))
    cols = []
    for i, (name, dtype) in enumerate(schema):
        raw = F.get(F.col("fields"), i)
        if unquote:
            raw = _unquote(raw)
        if dtype == "string":
            typed = raw
        elif strict:
            typed = F.when(raw == "", F.lit(None).cast(dtype)).otherwise(raw.cast(dtype))
        else:
            typed = raw.try_cast(dtype)
        cols.append(typed.alias(name))
    return staged.select(*cols)


def read_records(
    spark: SparkSession, path: str, schema: list[tuple[str, str]], unquote: bool = True,
    header: bool = False, strict: bool = False,
) -> DataFrame:
    """Typed records from a tab-separated text file; see :func:`parse_records`."""
    return parse_records(read_lines(spark, path, "text"), schema, unquote, header, strict)


def read_multiline_records(spark: SparkSession, path: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Typed records from a tab-separated export whose quoted fields may hold line breaks.

    Spark's CSV reader follows the quotes across lines (``multiLine``), so a
    post body written over several lines stays one record; a doubled quote
    inside a field is a literal quote. A record with a value that does not cast
    gets null there. A multi-line file cannot be split at arbitrary bytes, so
    each file is read by one task: write large exports as many files.
    """
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema)
    return (
        spark.read.schema(ddl)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_forum_nodes(spark: SparkSession, path: str, multiline: bool = False, fmt: str | None = None) -> DataFrame:
    """Forum posts from Parquet or from the tab-separated export (``multiline`` for bodies with line breaks).

    ``fmt`` is ``"parquet"`` or ``"text"``; when omitted, it follows from the path's ending.
    """
    if (fmt or format_of(path)) == "parquet":
        return spark.read.parquet(path)
    if multiline:
        return read_multiline_records(spark, path, NODE_SCHEMA)
    return parse_records(read_lines(spark, path, "text"), NODE_SCHEMA)


def read_forum_users(spark: SparkSession, path: str, multiline: bool = False, fmt: str | None = None) -> DataFrame:
    """Forum users from Parquet or from the tab-separated export; see :func:`read_forum_nodes`."""
    if (fmt or format_of(path)) == "parquet":
        return spark.read.parquet(path)
    if multiline:
        return read_multiline_records(spark, path, USER_SCHEMA)
    return parse_records(read_lines(spark, path, "text"), USER_SCHEMA)
