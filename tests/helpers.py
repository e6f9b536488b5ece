"""Builders of small input tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravel.sources.forum import NODE_SCHEMA, USER_SCHEMA

NODE_DDL = ", ".join(f"{n} {t}" for n, t in NODE_SCHEMA)
USER_DDL = ", ".join(f"{n} {t}" for n, t in USER_SCHEMA)


def lines(spark: SparkSession, values: list[str]) -> DataFrame:
    """A line table: ``line_no`` 1.. and ``value``."""
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_no bigint, value string")


def nodes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Forum nodes from tuples of the first ten columns; the other nine are filled in."""
    filler = ("", None, None, None, None, None, None, None, False)
    full = [tuple(r) + filler if len(r) == 10 else tuple(r) for r in rows]
    return spark.createDataFrame(full, NODE_DDL)


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, USER_DDL)


# The forum sample: a question answered twice and commented once, a question
# with no answer, an answer whose question is missing, and a question whose
# time stamp has no time of day.
FORUM_ROWS = [
    (1, "T1", "a b", 10, "How do I sort?", "question", None, None, "2012-02-25 08:09:06", 1),
    (2, None, "a b", 20, "Use sort. Then merge!", "answer", 1, 1, "2012-02-25 09:00:00", 2),
    (3, None, "a b", 10, "Sort, sort", "answer", 1, 1, "2012-02-26 08:30:00", 0),
    (4, None, "a b", 30, "Thanks", "comment", 2, 1, "2012-02-26 23:00:00", 0),
    (5, "T5", "a", 20, "Why...", "question", None, None, "2012-02-27 10:00:00", 0),
    (6, None, "c", 10, "!Orphan", "answer", 99, 99, "2012-02-27 11:00:00", 0),
    (7, "T7", "a b", 40, "What?!", "question", None, None, "2012-02-28", 0),
]

USER_ROWS = [
    (10, 500, 1, 2, 3),
    (10, 500, 1, 2, 3),
    (20, 40, 0, 0, 1),
    (20, 41, 0, 0, 1),
    (50, 7, 0, 0, 0),
]

# Purchase lines: valid ones, a refund, a date in another format (kept with a
# null date), an empty last field (rejected), extra trailing tabs (accepted)
# and a junk line.
PURCHASE_LINES = [
    "2012-01-01\t09:00\tReno\tToys\t10.50\tCash",
    "2012-01-08\t09:05\tReno\tBooks\t20.25\tCard",
    "2012-01-31\t10:00\tOmaha\tToys\t5.75\tCash",
    "2012-12-31\t11:00\tOmaha\tBooks\t100.00\tCard",
    "2012-02-29\t12:00\tTulsa\tToys\t-3.50\tCash",
    "2012/03/01\t12:00\tReno\tMusic\t8.00\tCash",
    "2012-01-02\t13:00\tReno\tToys\t99.00\t",
    "2012-01-02\t13:00\tReno\tMusic\t2.00\tCash\t\t",
    "junk",
]

ACCESS_LINES = [
    '192.0.2.1 - - [15/Jul/2009:15:50:35 -0700] "GET /a HTTP/1.1" 200 10',
    '192.0.2.2 - - [15/Jul/2009:15:50:36 -0700] "POST /a HTTP/1.1" 404 -',
    '192.0.2.1 - - [15/Jul/2009:15:50:37 -0700] "GET /a?x=1 HTTP/1.1" 200 10',
    '192.0.2.3 - - [15/Jul/2009:15:50:38 -0700] "GET /b" 200 10',
    '192.0.2.3 - - [15/Jul/2009:15:50:39 -0700] "GET /c HTTP/1.1" 200 10 "-" "agent"',
    '192.0.2.3 - - [15/Jul/2009:15:50:40 -0700] "GET /d HTTP/1.1"',
]
