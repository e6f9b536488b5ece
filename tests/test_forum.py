"""Joins, thread keys and author aggregates on the forum sample."""

from __future__ import annotations

import pytest

from ravel.operators import forum
from tests.helpers import FORUM_ROWS, USER_ROWS, nodes, users


@pytest.fixture(scope="module")
def posts(spark):
    return nodes(spark, FORUM_ROWS).cache()


@pytest.fixture(scope="module")
def people(spark):
    return users(spark, USER_ROWS).cache()


def test_posts_with_authors(posts, people):
    rows = forum.posts_with_authors(posts, people).collect()
    assert len(rows) == 7
    assert sorted(r.node_id for r in rows) == [1, 2, 2, 3, 5, 5, 6]
    assert len(rows[0]) == 13


def test_duplicating_inputs_changes_nothing(posts, people):
    once = sorted(map(tuple, forum.posts_with_authors(posts, people).collect()), key=str)
    twice = forum.posts_with_authors(posts.unionByName(posts), people.unionByName(people))
    assert sorted(map(tuple, twice.collect()), key=str) == once


def test_posts_without_author(posts, people):
    got = sorted(tuple(r) for r in forum.posts_without_author(posts, people).collect())
    assert got == [(4, 30), (7, 40)]


def test_question_answer_lengths(posts):
    got = {r.question_id: (r.question_length, r.avg_answer_length) for r in forum.question_answer_lengths(posts).collect()}
    assert got == {1: (14, 15.5), 5: (6, None), 7: (6, None), 99: (None, 7.0)}


def test_question_types_ignore_case(spark):
    df = nodes(spark, [
        (1, "t", "x", 1, "abcd", "Question", None, None, None, 0),
        (2, None, "x", 2, "ab", "ANSWER", 1, 1, None, 0),
    ])
    got = [tuple(r) for r in forum.question_answer_lengths(df).collect()]
    assert got == [(1, 4, 2.0)]


def test_correlation_and_fit(spark):
    qs = [(i, "t", "x", 1, "q" * (10 * i), "question", None, None, None, 0) for i in range(1, 5)]
    ans = [(100 + i, None, "x", 2, "a" * (5 * i + 3), "answer", i, i, None, 0) for i in range(1, 5)]
    lengths = forum.question_answer_lengths(nodes(spark, qs + ans))
    corr = forum.question_answer_length_correlation(lengths).first()
    assert corr.n_pairs == 4 and abs(corr.correlation - 1.0) < 1e-12
    fit = forum.answer_length_fit(lengths).first()
    assert abs(fit.slope - 0.5) < 1e-12 and abs(fit.intercept - 3.0) < 1e-9


def test_correlation_null_without_variance(spark, posts):
    lengths = forum.question_answer_lengths(posts)
    corr = forum.question_answer_length_correlation(lengths).first()
    fit = forum.answer_length_fit(lengths).first()
    assert (corr.n_pairs, corr.correlation) == (1, None)
    assert (fit.n_pairs, fit.slope, fit.intercept) == (1, None, None)


def test_unanswered_and_orphans(posts):
    assert sorted(r.node_id for r in forum.unanswered_questions(posts).collect()) == [5, 7]
    assert [tuple(r) for r in forum.orphan_nodes(posts).collect()] == [(6, "answer", 99)]


def test_thread_participants(posts):
    got = {r.thread_id: r.author_ids for r in forum.thread_participants(posts).collect()}
    assert got == {1: [10, 10, 20, 30], 5: [20], 7: [40], 99: [10]}
    sets = {r.thread_id: (r.author_ids, r.n_authors) for r in forum.thread_participant_sets(posts).collect()}
    assert sets[1] == ([10, 20, 30], 3)


def test_thread_participant_sizes_add_up(spark, sf001):
    from ravel.plans import forum as jobs
    from ravel.plans.tables import forum_nodes

    total = sum(len(r.author_ids) for r in jobs.thread_participants(spark, sf001).collect())
    counted = forum._thread_authors(forum_nodes(spark, sf001)).count()
    assert total == counted


def test_thread_summary(posts):
    got = {r.thread_id: tuple(r)[1:] for r in forum.thread_summary(posts).collect()}
    assert got[1] == (2, 1, 3, "2012-02-25 08:09:06", "2012-02-26 23:00:00")
    assert got[7] == (0, 0, 1, "2012-02-28", "2012-02-28")


def test_most_active_hours_keeps_ties(posts):
    got = sorted(tuple(r) for r in forum.most_active_hours(posts).collect())
    assert got == [(10, 8, 2), (20, 9, 1), (20, 10, 1), (30, 23, 1)]


def test_top_tags(posts):
    assert [(r.tag, r.n) for r in forum.top_tags(posts).collect()] == [("a b", 2), ("a", 1)]
    assert [(r.tag, r.n) for r in forum.top_tags(posts, split_tags=True).collect()] == [("a", 3), ("b", 2)]


def test_author_activity_counts_distinct_nodes(spark, posts):
    twice = posts.unionByName(posts)
    got = {r.author_id: tuple(r)[1:] for r in forum.author_activity_summary(twice).collect()}
    assert got[10] == (3, 1, 2, 0)
    assert got[30] == (1, 0, 0, 1)


def test_daily_activity(posts):
    got = {str(r.day): tuple(r)[1:] for r in forum.daily_forum_activity(posts).collect()}
    assert got["2012-02-25"] == (1, 1, 0)
    assert got["2012-02-28"] == (1, 0, 0)


def _quoted_export(rows):
    out = []
    for r in rows:
        fields = ["" if v is None else str(v) for v in r] + ["x"] * 9
        out.append("\t".join(f'"{f}"' for f in fields))
    return out


def test_quoted_export_reads_like_the_typed_table(spark, posts):
    from ravel.sources.forum import NODE_SCHEMA, parse_records
    from tests.helpers import lines

    parsed = parse_records(lines(spark, _quoted_export(FORUM_ROWS)), NODE_SCHEMA)
    cols = ["node_id", "tags", "author_id", "body", "node_type", "parent_id", "root_id", "added_at", "score"]
    got = sorted(map(tuple, parsed.select(cols).collect()), key=str)
    want = sorted(map(tuple, posts.select(cols).collect()), key=str)
    assert got == want
    assert parse_records(lines(spark, ["a\tb"]), NODE_SCHEMA).count() == 0


def test_labels_for_quoted_types(spark):
    from ravel.sources.forum import NODE_SCHEMA, parse_records
    from tests.helpers import lines

    raw = parse_records(lines(spark, _quoted_export(FORUM_ROWS)), NODE_SCHEMA, unquote=False)
    assert forum.top_tags(raw).count() == 0
    got = [(r.tag, r.n) for r in forum.top_tags(raw, question='"question"').collect()]
    assert got == [('"a b"', 2), ('"a"', 1)]


def test_strict_records_fail_on_bad_numbers(spark):
    from ravel.sources.forum import USER_SCHEMA, parse_records
    from tests.helpers import lines

    data = ["10\t500\t1\t2\t3", "11\tlots\t0\t0\t0"]
    assert [r.reputation for r in parse_records(lines(spark, data), USER_SCHEMA).orderBy("author_id").collect()] == [500, None]
    with pytest.raises(Exception):
        parse_records(lines(spark, data), USER_SCHEMA, strict=True).collect()


def test_top_tags_one_per_count(spark):
    rows = [(i, "t", tag, 1, "b", "question", None, None, None, 0)
            for i, tag in enumerate(["x", "x", "y", "y", "z", "w"], start=1)]
    got = [(r.tag, r.n) for r in forum.top_tags(nodes(spark, rows), one_per_score=True).collect()]
    assert got == [("x", 2), ("w", 1)]


def test_multiline_export_keeps_a_body_with_line_breaks_whole(spark, scratch):
    import os

    from ravel.sources.forum import read_forum_nodes

    def record(node_id, body):
        fields = [str(node_id), "t", "a", "7", body, "question", "", "", "2012-02-25 08:00:00+00", "1"]
        fields += [""] * 9
        return "\t".join('"' + f.replace('"', '""') + '"' for f in fields)

    path = os.path.join(scratch, "nodes.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(record(1, "first line\nsecond line") + "\n" + record(2, 'say "hi"') + "\n")
    whole = {r.node_id: r.body for r in read_forum_nodes(spark, path, multiline=True).collect()}
    assert whole == {1: "first line\nsecond line", 2: 'say "hi"'}
    by_line = read_forum_nodes(spark, path).collect()
    assert [r.node_id for r in by_line] == [2]


def test_thread_participant_rows_expand_to_the_lists(spark, sf001):
    from collections import Counter

    from ravel.plans import forum as jobs

    lists = {r.thread_id: Counter(r.author_ids) for r in jobs.thread_participants(spark, sf001).collect()}
    rows = {}
    for r in jobs.thread_participant_rows(spark, sf001).collect():
        rows.setdefault(r.thread_id, Counter())[r.author_id] += r.n_posts
    assert rows == lists
