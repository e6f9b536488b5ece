"""Streaming sources of text lines.

Producers drop files of lines into a folder (written elsewhere and moved in,
so a reader never sees half a file). The file source remembers in its
checkpoint which files it has processed, so a restarted query neither skips
nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_no bigint, value string"


def line_stream(
    spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the line files arriving in ``folder``.

    Parquet files carry ``line_no`` and ``value``; text files carry ``value``
    only. ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(folder)
    if fmt == "text":
        return reader.text(folder)
    raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")
