"""Where a job finds its input tables, and the typed loads every job starts from.

A job receives either a folder holding the tables (``<folder>/<name>.parquet``, a path or a URI)
or a :class:`Tables` that names some tables' paths explicitly, as the command line does
with ``--input``. Nothing here looks at the storage itself, so every store that Spark
reads will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravel.sources.access_log import valid_requests
from ravel.sources.forum import read_forum_nodes, read_forum_users
from ravel.sources.purchases import valid_purchases
from ravel.sources.text import read_lines


class Tables:
    """Paths of the input tables: explicit paths first, then ``<root>/<name>.parquet``.

    ``fmt`` is the format of explicit paths, ``"parquet"`` or ``"text"``; when omitted, it follows
    from the ending of each path.
    """

    def __init__(self, root: str | None = None, fmt: str | None = None, **paths: str) -> None:
        self.root = root
        self.fmt = fmt
        self.paths = {k: v for k, v in paths.items() if v}

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise ValueError(f"no path for table {name!r}")
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def format(self, name: str) -> str | None:
        return self.fmt if name in self.paths else "parquet"


def as_tables(tables: str | Tables) -> Tables:
    return tables if isinstance(tables, Tables) else Tables(tables)


def _lines(spark: SparkSession, tables: str | Tables, name: str) -> DataFrame:
    tables = as_tables(tables)
    return read_lines(spark, tables.path(name), tables.format(name))


def purchase_lines(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return _lines(spark, tables, "purchase_lines")


def purchases(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Typed valid purchases."""
    return valid_purchases(purchase_lines(spark, tables))


def access_log_lines(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return _lines(spark, tables, "access_log_lines")


def requests(
    spark: SparkSession, tables: str | Tables, with_time: bool = False, with_host: bool = False,
    with_response: bool = False,
) -> DataFrame:
    """Valid access-log requests."""
    return valid_requests(
        access_log_lines(spark, tables), with_time=with_time, with_host=with_host, with_response=with_response
    )


def forum_nodes(spark: SparkSession, tables: str | Tables) -> DataFrame:
    tables = as_tables(tables)
    return read_forum_nodes(spark, tables.path("forum_nodes"), fmt=tables.format("forum_nodes"))


def forum_users(spark: SparkSession, tables: str | Tables) -> DataFrame:
    tables = as_tables(tables)
    return read_forum_users(spark, tables.path("forum_users"), fmt=tables.format("forum_users"))


def forum_user_exports(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """User records exported since the user table was made, with their ``export_no``."""
    return spark.read.parquet(as_tables(tables).path("forum_user_exports"))


def snippet_lines(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return _lines(spark, tables, "snippet_lines")
