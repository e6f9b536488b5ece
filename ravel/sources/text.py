"""Line sources and the delimited-text sink.

A raw input is a table of text lines: either a Parquet table with columns
``line_no`` (arrival order) and ``value``, or plain text files, which Spark
splits across tasks by byte range. Sinks write one delimited line per row into
a folder that must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def format_of(path: str) -> str:
    """``"parquet"`` or ``"text"`` by the path's ending; the storage is not looked at.

    A name without an ending tells nothing, and text readers accept Parquet files without a
    complaint, so it is an error.
    """
    name = path.rstrip("/").rpartition("/")[2]
    if "." not in name:
        raise ValueError(f"{path!r} does not tell its format; name it: 'parquet' or 'text'")
    return "parquet" if name.endswith(".parquet") else "text"


def read_lines(spark: SparkSession, path: str, fmt: str | None = None, line_separator: str | None = None) -> DataFrame:
    """Read a table of text lines.

    ``fmt`` is ``"parquet"`` (columns ``line_no``, ``value``) or ``"text"`` (one row per
    physical line, column ``value`` only). When omitted, it
    follows from the path's ending, see :func:`format_of`. ``line_separator``
    limits what ends a line of text; a carriage return then stays in the line.
    """
    fmt = fmt or format_of(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "text":
        return spark.read.text(path, lineSep=line_separator)
    raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed Parquet table."""
    return spark.read.parquet(path)


def _as_text(col: Column, dtype: T.DataType) -> Column:
    """Render one column as text the way the delimited sink writes it."""
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.array_join(col.cast("array<string>"), ","), F.lit(""))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def _one_line(text: Column) -> Column:
    r"""``text`` with tabs and line breaks written as ``\t``, ``\n`` and ``\r``."""
    for character, written in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(character), F.lit(written))
    return text


def delimited_lines(
    df: DataFrame, sep: str = "\t", columns: list[str] | None = None, escape: bool = False
) -> DataFrame:
    """One ``line`` per row: the chosen columns as text, joined by ``sep``.

    Nulls become empty fields (``concat_ws`` alone would skip them and shift
    the later fields), arrays are joined with commas and dates are written
    ``yyyy-MM-dd``. With ``escape``, tabs and line breaks in fields do not split the row.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_as_text(F.col(c), types[c]) for c in columns]
    if escape:
        parts = [_one_line(p) for p in parts]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def write_text(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    columns: list[str] | None = None,
    order_by: list[str] | None = None,
) -> None:
    """Write ``df`` as delimited text lines into the new folder ``path``.

    An existing folder is an error. ``order_by`` sorts the output globally
    (a range-partitioned sort, so part files are ordered too); without it the
    lines are in no particular order and no extra shuffle is added.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    delimited_lines(out, sep=sep, columns=columns, escape=True).write.mode("errorifexists").text(path)
