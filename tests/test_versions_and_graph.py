"""Version merging, thread-root walking and author study groups."""

from __future__ import annotations

import random

import pytest

from ravel.operators import graph, versions
from tests.helpers import nodes


def _row(node_id, parent, activity=None, revision=None, body="b", node_type="answer", author=1, root=None):
    return (node_id, None, "t", author, body, node_type, parent, root, "2012-01-01 10:00:00", 0,
            "", None, None, activity, revision, None, None, None, False)


def test_latest_version_wins(spark):
    df = nodes(spark, [
        _row(1, None, "2012-01-01", 1, body="old", node_type="question"),
        _row(1, None, "2012-01-02", 1, body="new", node_type="question"),
        _row(2, 1, None, 5, body="no time"),
        _row(2, 1, "2012-01-01", None, body="with time"),
        _row(3, 1, "2012-01-01", None, body="r-null"),
        _row(3, 1, "2012-01-01", 2, body="r-2"),
    ])
    got = {r.node_id: r.body for r in versions.current_forum_nodes(df).collect()}
    assert got == {1: "new", 2: "with time", 3: "r-2"}


def test_merge_is_idempotent_and_order_free(spark):
    a = nodes(spark, [_row(1, None, "2012-01-01", 1, body="a1"), _row(2, 1, "2012-01-05", 1, body="a2")])
    b = nodes(spark, [_row(1, None, "2012-01-03", 1, body="b1"), _row(3, 1, "2012-01-01", 1, body="b3")])
    one = versions.current_forum_nodes(b, versions.current_forum_nodes(a))
    other = versions.current_forum_nodes(a, versions.current_forum_nodes(b))
    again = versions.current_forum_nodes(b, one)
    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(one) == rows(other) == rows(again)
    assert {r.node_id: r.body for r in one.collect()} == {1: "b1", 2: "a2", 3: "b3"}


def test_thread_roots(spark):
    df = nodes(spark, [
        _row(1, None, node_type="question"),
        _row(2, 1), _row(3, 2), _row(4, 3), _row(5, 4), _row(6, 5),
        _row(10, 11), _row(11, 10), _row(12, 10),
        _row(20, 21), _row(20, 22), _row(23, 20),
        _row(30, 999),
        _row(40, None), _row(40, 1),
    ])
    got = {r.node_id: (r.thread_root_id, r.depth) for r in graph.thread_roots_resolved(df).collect()}
    assert got[1] == (1, 0)
    assert got[6] == (1, 5)
    assert got[40] == (1, 1)
    for n in (10, 11, 12, 20, 23, 30):
        assert got[n] == (None, None), n
    assert len(got) == 15 - 2


def _components(edges, authors):
    parent = {a: a for a in authors}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_thread = {}
    for a, t in edges:
        by_thread.setdefault(t, []).append(a)
    for members in by_thread.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in authors:
        groups.setdefault(find(a), []).append(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_study_groups_match_union_find(spark):
    rng = random.Random(7)
    rows, edges = [], []
    node = 1
    for thread in range(1, 40):
        question_author = rng.randint(1, 60)
        rows.append(_row(thread * 1000, None, node_type="question", author=question_author))
        edges.append((question_author, thread * 1000))
        for _ in range(rng.randint(0, 3)):
            a = rng.randint(1, 60)
            rows.append(_row(thread * 1000 + node, thread * 1000, author=a, root=thread * 1000))
            edges.append((a, thread * 1000))
            node += 1
    loner = _row(999999, None, node_type="answer", author=77, root=None)
    rows.append(loner)
    df = nodes(spark, rows)
    got = {r.author_id: r.group_id for r in graph.study_group_components(df).collect()}
    authors = {a for a, _ in edges} | {77}
    assert got == _components(edges, authors)


def test_study_groups_long_chain(spark):
    rows = []
    for i in range(1, 30):
        rows.append(_row(i * 10, None, node_type="question", author=i))
        rows.append(_row(i * 10 + 1, i * 10, author=i + 1, root=i * 10))
    got = {r.author_id: r.group_id for r in graph.study_group_components(nodes(spark, rows)).collect()}
    assert set(got.values()) == {1} and len(got) == 30


def test_thread_roots_of_long_chains(spark):
    from pyspark.sql import functions as F

    # Chain 0 <- 1 <- ... <- 499 ends at a root; chain 1000 <- ... <- 1499 ends at missing 999.
    ids = spark.range(0, 500).unionByName(spark.range(1000, 1500))
    chain = ids.select(
        F.col("id").alias("node_id"),
        F.when(F.col("id").isin(0), F.lit(None).cast("bigint")).otherwise(F.col("id") - 1).alias("parent_id"),
    )
    got = {r.node_id: (r.thread_root_id, r.depth) for r in graph.thread_roots_resolved(chain).collect()}
    assert len(got) == 1000
    assert all(got[i] == (0, i) for i in range(500))
    assert all(got[i] == (None, None) for i in range(1000, 1500))


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chains_need_few_rounds(spark, monkeypatch, order):
    ids = list(range(1000, 1, -1)) if order == "descending" else random.Random(1).sample(range(2, 1001), 999)
    chain = [1, *ids]
    cuts = []
    cut = graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: cuts.append(1) or cut(df))
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a bigint, b bigint")
    found = graph.connected_components(links).collect()
    assert sorted(found) == [(i, 1) for i in range(1, 1001)]
    assert len(cuts) <= 2 * 20 + 1
