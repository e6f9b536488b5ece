"""Reports stay exact when one thread and one author hold a third of all posts.

The author join runs as a sort-merge join with adaptive skew splitting forced
on (the test checks the final plan), so the hot author's partition is cut into
pieces; results are compared with plain Python over the same rows.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from contextlib import contextmanager

import pytest

from ravel.operators import forum, graph
from tests.helpers import nodes, users


@contextmanager
def _settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _skewed_rows():
    rng = random.Random(7)
    rows = []
    for q in range(1, 31):
        rows.append((q, f"T{q}", "t", rng.randint(1, 50), "q", "question", None, None, f"2012-01-{q:02d} 10:00:00", 0))
    next_id = 100
    for q in range(1, 31):
        for _ in range(400 if q == 1 else 25):
            author = 7 if rng.random() < 0.34 else rng.choice([None, *range(1, 60)])
            kind = rng.choice(["answer", "comment", "Answer"])
            parent = q if kind.lower() == "answer" else rng.choice([q, 9999])
            hour = rng.randint(0, 23)
            rows.append((next_id, None, None, author, "b", kind, parent, q, f"2012-02-01 {hour:02d}:00:00", 1))
            next_id += 1
    return rows + rows[:40]


@pytest.fixture(scope="module")
def skewed(spark):
    rows = _skewed_rows()
    people = [(a, 10 * a, 0, 1, 2) for a in range(1, 46)] + [(7, 999, 1, 1, 1)]
    return rows, nodes(spark, rows), people, users(spark, people)


def _thread(r):
    return r[0] if r[5].lower() == "question" else r[7]


def test_the_data_is_skewed(skewed):
    rows = skewed[0]
    assert sum(1 for r in rows if _thread(r) == 1) > len(rows) / 3
    assert sum(1 for r in rows if r[3] == 7) > len(rows) / 4


def test_thread_summary_under_skew(spark, skewed):
    rows, df = skewed[0], skewed[1]
    want = {}
    by_thread = defaultdict(list)
    for r in rows:
        by_thread[_thread(r)].append(r)
    for t, rs in by_thread.items():
        answers = {r[0] for r in rs if r[5].lower() == "answer"}
        comments = {r[0] for r in rs if r[5].lower() == "comment"}
        authors = {r[3] for r in rs if r[3] is not None}
        stamps = [r[8] for r in rs if r[8] is not None]
        want[t] = (len(answers), len(comments), len(authors), min(stamps), max(stamps))
    with _settings(spark, **{"spark.sql.shuffle.partitions": "16"}):
        got = {r.thread_id: tuple(r)[1:] for r in forum.thread_summary(df).collect()}
    assert got == want


def test_author_join_under_forced_skew_split(spark, skewed):
    rows, df, people, udf = skewed
    posts = {tuple(r[i] for i in (0, 1, 2, 3, 5, 6, 7, 8, 9)) for r in rows}
    people_by = defaultdict(set)
    for p in people:
        people_by[p[0]].add(p[1:])
    want = Counter(p + u for p in posts for u in people_by.get(p[3], ()))
    with _settings(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined = forum.posts_with_authors(df, udf)
        got = Counter(tuple(r) for r in joined.collect())
        final_plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in final_plan
    assert got == want


def test_busiest_hours_and_groups_under_skew(spark, skewed):
    rows, df = skewed[0], skewed[1]
    counts = Counter((r[3], int(r[8][11:13])) for r in rows if r[3] is not None)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = {(a, h, n) for (a, h), n in counts.items() if n == best[a]}
    assert {tuple(r) for r in forum.most_active_hours(df).collect()} == want

    groups = {r.author_id: r.group_id for r in graph.study_group_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for t, authors in _authors_by_thread(rows).items():
        first = min(authors)
        for a in authors:
            ra, rf = find(a), find(first)
            if ra != rf:
                parent[max(ra, rf)] = min(ra, rf)
    want_groups = {a: min(b for b in parent if find(b) == find(a)) for a in parent}
    assert groups == want_groups


def _authors_by_thread(rows):
    out = defaultdict(set)
    for r in rows:
        if r[3] is not None:
            out[_thread(r)].add(r[3])
    return out


def test_thread_roots_under_skew(spark, skewed):
    rows, df = skewed[0], skewed[1]
    parents = defaultdict(set)
    for r in rows:
        parents[r[0]]
        if r[6] is not None:
            parents[r[0]].add(r[6])

    def walk(n):
        depth, seen = 0, set()
        while True:
            if n not in parents or len(parents[n]) > 1 or n in seen:
                return (None, None)
            if not parents[n]:
                return (n, depth)
            seen.add(n)
            n = next(iter(parents[n]))
            depth += 1

    want = {n: walk(n) for n in parents}
    got = {r.node_id: (r.thread_root_id, r.depth) for r in graph.thread_roots_resolved(df).collect()}
    assert got == want
