"""Text rules checked against plain-Python statements of the same rules on random text.

Each example is a batch of strings run through one Spark job, so a few dozen
examples cover thousands of strings.
"""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ravel.functions.text import split_dropping_trailing, words
from ravel.operators.text import single_sentence_posts

# Characters that matter to the rules, plus a few others, so random strings hit edge cases.
ALPHABET = st.sampled_from(list("\t\n\r .,!?:;\"()<>[]#$=/-'_aAbZ9é\x01\x1f") + ["\U0001f600"])
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _py_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    # A value of separators only leaves no field by the rule; the expression
    # gives one empty field instead. No record format has zero or one field,
    # so both are rejected alike.
    return parts or [""]


def _py_words(s: str) -> list[str]:
    pieces = [p for p in re.split(r'[\t\n\r .,!?:;"()<>\[\]#$=/-]+', s) if p != ""]
    return [p.strip("".join(chr(c) for c in range(0x21))).lower() for p in pieces]


def _py_single_sentence(s: str) -> str | None:
    t = s[1:] if s[:1] in (".", "?", "!") else s
    if t == "":
        return None
    t = t.strip("".join(chr(c) for c in range(0x21)))
    return None if re.search(r"\.[^.]|\?[^?]|![^!]", t, re.S) else t


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "node_id bigint, body string")


@SETTINGS
@given(texts=TEXTS)
def test_split_drops_only_trailing_empty_fields(spark, texts):
    df = _frame(spark, texts).select("node_id", split_dropping_trailing(F.col("body"), "\t").alias("f"))
    got = {r.node_id: r.f for r in df.collect()}
    assert got == {i: _py_split(t, "\t") for i, t in enumerate(texts)}


@SETTINGS
@given(texts=TEXTS)
def test_words_follow_the_word_rule(spark, texts):
    df = _frame(spark, texts).select("node_id", words(F.col("body")).alias("w"))
    got = {r.node_id: r.w for r in df.collect()}
    assert got == {i: _py_words(t) for i, t in enumerate(texts)}


@SETTINGS
@given(texts=TEXTS)
def test_single_sentence_rule(spark, texts):
    got = {r.node_id: r.body for r in single_sentence_posts(_frame(spark, texts)).collect()}
    want = {i: c for i, t in enumerate(texts) if (c := _py_single_sentence(t)) is not None}
    assert got == want


LOG_ALPHABET = st.sampled_from(list('" GETPOST/a?=1HTP.0-[]:') + ["\t"])
LOGS = st.lists(st.text(LOG_ALPHABET, max_size=30), min_size=1, max_size=60)
PURCHASE_FIELD = st.sampled_from(["", "x", "Reno", "12", "-3.5", "1.25", "1.255", "+1", "2012-01-31", "a b"])
PURCHASES = st.lists(st.lists(PURCHASE_FIELD, max_size=8).map("\t".join), min_size=1, max_size=60)


def _py_request(line: str):
    pieces = _py_split(line, '"')
    if len(pieces) != 3:
        return None
    w = _py_split(pieces[1], " ")
    return tuple(w) if len(w) == 3 else None


def _py_purchase(line: str):
    f = _py_split(line, "\t")
    if len(f) != 6 or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", f[4]):
        return None
    return (f[2], f[4])


@SETTINGS
@given(logs=LOGS)
def test_request_rule(spark, logs):
    from ravel.sources.access_log import valid_requests

    df = spark.createDataFrame([(i, t) for i, t in enumerate(logs)], "line_no bigint, value string")
    got = {r.line_no: (r.method, r.page, r.protocol) for r in valid_requests(df).collect()}
    want = {i: w for i, t in enumerate(logs) if (w := _py_request(t)) is not None}
    assert got == want


@SETTINGS
@given(lines=PURCHASES)
def test_purchase_rule(spark, lines):
    from ravel.sources.purchases import valid_purchases

    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no bigint, value string")
    got = {r.line_no: (r.store, r.amount) for r in valid_purchases(df).collect()}
    want = {}
    for i, t in enumerate(lines):
        p = _py_purchase(t)
        if p is not None:
            want[i] = (p[0], Decimal(p[1]).quantize(Decimal("0.01")))
    assert got == want


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]
STAMPS = st.lists(
    st.tuples(
        st.integers(0, 32), st.sampled_from(MONTHS), st.integers(1999, 2031), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from(["+", "-", "~"]), st.integers(0, 14),
        st.sampled_from([0, 30, 45, 75]),
    ).map(lambda t: f"{t[0]:02d}/{t[1]}/{t[2]}:{t[3]:02d}:{t[4]:02d}:{t[5]:02d} {t[6]}{t[7]:02d}{t[8]:02d}"),
    min_size=1, max_size=60,
)


def _py_utc(stamp: str):
    import datetime as dt

    try:
        t = dt.datetime.strptime(stamp, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@SETTINGS
@given(stamps=STAMPS)
def test_stamp_to_utc(spark, stamps):
    from ravel.functions.parse import clf_stamp_time

    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, stamp string")
    got = {r.i: r.t for r in df.select("i", clf_stamp_time(F.col("stamp")).alias("t")).collect()}
    assert got == {i: _py_utc(s) for i, s in enumerate(stamps)}


DATES = st.lists(
    st.one_of(
        st.tuples(st.integers(0, 10000), st.integers(0, 13), st.integers(0, 32)).map(
            lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
        ),
        st.text(st.sampled_from(list("0129-/ ")), max_size=11),
    ),
    min_size=1, max_size=60,
)


def _py_date(s: str):
    """The date as ``yyyy-MM-dd`` text if it is a real proleptic Gregorian date (year 0 included)."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    y, m, d = int(s[:4]), int(s[5:7]), int(s[8:])
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return s if 1 <= m <= 12 and 1 <= d <= days[m - 1] else None


@SETTINGS
@given(dates=DATES)
def test_strict_date(spark, dates):
    from ravel.functions.parse import strict_date

    df = spark.createDataFrame([(i, s) for i, s in enumerate(dates)], "i int, s string")
    # Compared as text: Python's dates start at year 1, Spark's include year 0.
    got = {r.i: r.d for r in df.select("i", strict_date(F.col("s")).cast("string").alias("d")).collect()}
    assert got == {i: _py_date(s) for i, s in enumerate(dates)}


STAMP_TEXTS = st.lists(st.text(st.sampled_from(list("0129: -+aT")), max_size=14), min_size=1, max_size=60)


def _py_hour(s: str):
    parts = s.split(" ")
    if len(parts) != 2:
        return None
    head = parts[1].split(":", 1)[0]
    try:
        h = int(head)
    except ValueError:
        return None
    return h if 0 <= h <= 23 else None


@SETTINGS
@given(texts=STAMP_TEXTS)
def test_hour_of_day(spark, texts):
    from ravel.functions.parse import hour_of_day

    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r.i: r.h for r in df.select("i", hour_of_day(F.col("s")).alias("h")).collect()}
    assert got == {i: _py_hour(s) for i, s in enumerate(texts)}


TAG_ROWS = st.lists(
    st.tuples(st.sampled_from(["question", "Question", "answer"]), st.sampled_from(["a", "b", "c", "a b", "d", "e", "f", "g", "h", "i", "j", "k", None])),
    min_size=1, max_size=80,
)


@SETTINGS
@given(rows=TAG_ROWS)
def test_top_tags_rank_by_count_then_text(spark, rows):
    from collections import Counter

    from ravel.operators.forum import top_tags
    from tests.helpers import nodes

    df = nodes(spark, [(i, "t", tag, 1, "b", kind, None, None, None, 0) for i, (kind, tag) in enumerate(rows)])
    counts = Counter(tag for kind, tag in rows if kind.lower() == "question" and tag is not None)
    want = [(i + 1, t, n) for i, (t, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10])]
    got = [(r["rank"], r.tag, r.n) for r in top_tags(df).orderBy("rank").collect()]
    assert got == want
