"""Phrases, spelling, visitor peaks, level shifts and user histories on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ravel.operators import phrases, sales, spelling, versions, weblog
from ravel.plans.forum import merge_user_records
from tests.helpers import nodes


def test_phrases_are_found_over_punctuation_but_not_over_rows(spark, scratch):
    bodies = [(1, "How do I, how\ndo I?"), (1, "how do"), (1, "I know"), (2, "a a a A"), (3, None), (4, "HOW-DO/I")]
    rows = [(i, "t", "", 1, body, "answer", None, None, None, 0) for i, body in bodies]
    phrases.write_phrase_index(nodes(spark, rows), f"{scratch}/index")
    found = phrases.posts_with_phrase(spark.read.parquet(f"{scratch}/index"), ["how do i", "a a", "a a", "...", "", "know"])
    assert sorted(map(tuple, found.collect())) == [("a a", 2, 3), ("how do i", 1, 2), ("how do i", 4, 1), ("know", 1, 1)]


@pytest.mark.parametrize("alphabet", ["ab", "aé🙂"])
def test_one_edit_apart_matches_all_edits(spark, alphabet):
    names = ["".join(p) for n in range(5 if len(alphabet) == 2 else 4) for p in itertools.product(alphabet, repeat=n)]

    def edits(a):
        made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in alphabet}
        made |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in alphabet}
        return (made | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}) - {a}

    table = spark.createDataFrame([(a, b) for a in names for b in names], "a string, b string")
    near = table.where(spelling.one_edit_apart(F.col("a"), F.col("b"))).collect()
    assert {tuple(r) for r in near} == {(a, b) for a in names for b in edits(a) if b in names}
    meeting = table.where(F.arrays_overlap(spelling._neighbourhood(F.col("a")), spelling._neighbourhood(F.col("b"))))
    assert {tuple(r) for r in near} <= {tuple(r) for r in meeting.collect()}


def test_corrections_name_what_was_meant(spark):
    texts = [
        ("store", "Reno", 500), ("store", "reno ", 500), ("store", "Rneo", 3), ("store", "Renoo", 50), ("store", "Ren", 51),
        ("store", "Rno", 2), ("tag", "Rneo", 3), ("tag", "é", 1), ("tag", "e", 20), ("tag", "", 1), ("tag", "f", 20), ("store", None, 9),
    ]
    found = spelling.name_corrections(spark.createDataFrame(texts, "field string, written string, n bigint"))
    assert sorted(map(tuple, found.collect())) == [
        ("store", "Renoo", 50, "Reno"), ("store", "Rneo", 3, "Reno"), ("store", "Rno", 2, "Reno"), ("store", "reno ", 500, "Reno"),
        ("tag", "", 1, "e"), ("tag", "é", 1, "e"),
    ]


def test_peak_counts_both_ends_and_both_days(spark):
    day = dt.datetime(2013, 3, 1)
    hours = [(1, 2), (2, 3), (2, 2), (23, 25), (23.5, 24), (24, 24)]
    visits = [(day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for a, b in hours]
    peaks = weblog.peak_visitors(spark.createDataFrame(visits, "visit_start timestamp_ntz, visit_end timestamp_ntz"))
    assert {tuple(r) for r in peaks.collect()} == {
        (day.date(), 3, day + dt.timedelta(hours=2)), (dt.date(2013, 3, 2), 3, dt.datetime(2013, 3, 2)),
    }


def cheapest(totals: list[float], shortest: int) -> list[int]:
    """Tries every division."""
    n, charge = len(totals), 1.5 * float(np.mean(np.diff(totals) ** 2)) * math.log(len(totals))
    best = (float("inf"), 0, [])
    for parts in range(n // shortest):
        for at in itertools.combinations(range(shortest, n), parts):
            pieces = np.split(np.array(totals), at)
            if min(map(len, pieces)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in pieces) + charge * parts
                best = min(best, (cost, parts, list(at)))
    return best[2]


def test_level_shifts_cost_least(spark):
    rng, start, rows, expected = random.Random(5), dt.date(2012, 1, 1), [], set()
    for store in range(12):
        levels = [0] if store == 0 else [rng.choice([10, 20, 30]) for _ in range(3)]
        totals = [round(levels[i // 6 % len(levels)] + (store > 1) * rng.gauss(0, 2), 2) for i in range(17)]
        expected |= {(str(store), start + dt.timedelta(i)) for i in cheapest(totals, 4)}
        rows += [(str(store), start + dt.timedelta(i), Decimal(str(t))) for i, t in enumerate(totals)]
    table = spark.createDataFrame(rows, "store string, sale_date date, amount decimal(38,2)")
    found = sales.sales_level_shifts(table, shortest=4).collect()
    assert {(r.store, r.since) for r in found} == expected and len(expected) > 5
    assert all(r.level_before != r.level_after for r in found)


def test_history_does_not_depend_on_the_order_of_merges(spark, scratch):
    schema = "author_id bigint, export_no bigint, reputation bigint, gold bigint, silver bigint, bronze bigint"
    records = [(1, 1, 5, 0, 0, 0), (1, 2, 7, 0, 0, None), (1, 3, 5, 0, 0, 0), (1, 3, 4, 9, 9, 9), (1, 4, 5, 0, 0, 0), (2, 4, None, None, None, None)]
    users = spark.createDataFrame([(1, 5, 0, 0, 0), (2, None, None, None, None)], schema.replace("export_no bigint, ", ""))
    expected = {(1, None, 2, 5, 0, 0, 0), (1, 2, 3, 7, 0, 0, None), (1, 3, None, 5, 0, 0, 0), (2, None, None, None, None, None, None)}
    for name, order in (("in-order", records), ("late", records[::-1])):
        path = f"{scratch}/{name}"
        merge_user_records(spark, users, path)
        for part in (order[:3], order[3:], order):
            merge_user_records(spark, spark.createDataFrame(part, schema), path)
        assert spark.read.parquet(path).count() == len(records) + 2
        assert {tuple(r) for r in versions.user_history(spark.read.parquet(path)).collect()} == expected
