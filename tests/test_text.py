"""Tokenizing, word counts, inverted indexes, sentence filtering and longest texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ravel.operators import text
from tests.helpers import FORUM_ROWS, lines, nodes


@pytest.fixture(scope="module")
def posts(spark):
    return nodes(spark, FORUM_ROWS).cache()


def words_of(spark, body):
    df = spark.createDataFrame([(1, body)], "node_id bigint, body string")
    return [r.word for r in text.tokenize(df).collect()]


def test_tokenizer_splits_and_lowercases(spark):
    assert words_of(spark, "Don't <b>re-use</b> a_b") == ["don't", "b", "re", "use", "b", "a_b"]


def test_tokenizer_keeps_control_only_piece_as_empty_word(spark):
    # Made-up text with a control character between spaces, as dirty inputs carry.
    assert words_of(spark, "a \x01 b\x02") == ["a", "", "b"]


def test_tokenizer_splits_lines_and_null_has_no_words(spark):
    assert words_of(spark, "one\ntwo\r\nthree") == ["one", "two", "three"]
    assert words_of(spark, None) == []


def test_word_counts(posts):
    got = {r.word: r.n for r in text.word_counts(posts).collect()}
    assert got["sort"] == 4
    assert {w for w, n in got.items() if n == 1} == {
        "how", "do", "i", "use", "then", "merge", "thanks", "why", "orphan", "what"
    }


def test_inverted_index_repeats_and_sorts(posts):
    got = {r.word: r.node_ids for r in text.inverted_index(posts).collect()}
    assert got["sort"] == [1, 2, 3, 3]
    assert got["orphan"] == [6]
    assert len(got) == 11


def test_inverted_index_gathers_bare_ids_and_keeps_null_ones(spark):
    rows = [(3, "sort"), (1, "sort sort"), (1, "merge"), (None, "sort"), (None, "merge merge"), (2, "sort"), (4, None)]
    index = text.inverted_index(spark.createDataFrame(rows, "node_id bigint, body string"))
    assert index.dtypes == [("word", "string"), ("node_ids", "array<bigint>")]
    gathered = re.findall(r"partial_collect_list\(CASE WHEN .*? THEN (\w+)", index._jdf.queryExecution().executedPlan().toString())
    assert gathered[:2] == ["node_id", "struct"]
    assert {r.word: r.node_ids for r in index.collect()} == {"sort": [None, 1, 1, 2, 3], "merge": [None, None, 1]}


def test_inverted_index_agrees_with_word_counts_and_rows(spark, sf001):
    from ravel.plans import text as jobs

    counts = {r.word: r.n for r in jobs.word_counts(spark, sf001).collect()}
    index = {r.word: len(r.node_ids) for r in jobs.inverted_index(spark, sf001).collect()}
    assert index == counts
    rows = jobs.inverted_index_rows(spark, sf001).groupBy("word").agg(F.sum("n").alias("n"))
    assert {r.word: r.n for r in rows.collect()} == counts


def exchange_keys(df) -> list[str]:
    """First key of each shuffle that ``df`` ran, last shuffle first."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"(?<!Reused)Exchange hashpartitioning\((\w+)#", final)


def test_index_rows_shuffle_texts_and_not_their_words(spark):
    df = spark.createDataFrame([(i, f"one two {i}") for i in range(50)], "node_id bigint, body string")
    assert exchange_keys(text.inverted_index_rows(df)) == ["node_id"]


def test_index_rows_with_a_busy_post_and_odd_rows(spark):
    rows = [(i % 90, f"Some words, some w{i}") for i in range(180)] + [(100, f"busy busy w{i % 7}") for i in range(60)]
    rows += [(None, "no id"), (None, "no id"), (200, None), (201, ""), (202, "..."), (203, "a \x01 b")]
    df = spark.createDataFrame(rows, "node_id bigint, body string").repartition(5)
    assert [r.node_id for r in text.busy_keys(df, "node_id", share=10).collect()] == [100]
    want = Counter((r.word, r.node_id) for r in text.tokenize(df).collect())
    got = text.inverted_index_rows(df).collect()
    assert {(r.word, r.node_id): r.n for r in got} == want
    assert len(got) == len(want)


def test_keywords_shuffle_only_rare_words_to_their_counts(spark):
    # 1,200 posts share two words and have one of their own, which one post in 1,200 holds.
    df = spark.createDataFrame([(i, f"common shared w{i}") for i in range(1200)], "node_id bigint, body string")
    keywords = text.post_keywords(df)
    plan = keywords._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+) \[word#\d+\], \[word#\d+\], (\w+)", plan)
    assert set(joins) == {("BroadcastHashJoin", "Inner"), ("BroadcastHashJoin", "LeftAnti"), ("SortMergeJoin", "Inner")}
    rows = keywords.collect()
    assert len(rows) == 3600
    assert {(r.rank, r.word, r.weight) for r in rows if r.node_id == 7} == {(1, "w7", 7.090077), (2, "common", 0.0), (3, "shared", 0.0)}


def test_keywords_equal_a_plain_count(spark):
    rows = [(i % 1100, f"the {'the ' * (i % 3)}w{i % 1050} x{i % 7}, W{i}") for i in range(1300)]
    rows += [(None, "the id is missing"), (2000, None), (2001, "..."), (2002, "\x01 the")]  # made-up odd rows
    df = spark.createDataFrame(rows, "node_id bigint, body string").repartition(3)
    by_post, holding = {}, Counter()
    for r in text.tokenize(df).where("word != ''").collect():
        by_post.setdefault(r.node_id, Counter())[r.word] += 1
    for words in by_post.values():
        holding.update(words.keys())
    posts = len(by_post.keys() - {None})
    want = set()
    for post, words in by_post.items():
        best = sorted((-round(n * math.log(posts / holding[w]), 6), w) for w, n in words.items())[:5]
        want |= {(post, i, w, -weight) for i, (weight, w) in enumerate(best, 1)}
    got = {tuple(r) for r in text.post_keywords(df).collect()}
    assert {r[:3] for r in got} == {r[:3] for r in want}
    assert sorted(r[3] for r in got) == pytest.approx(sorted(r[3] for r in want), abs=2e-6)


def test_busy_keys_are_those_with_a_large_share_of_several_rows(spark):
    df = spark.createDataFrame([(k,) for k in [1] * 30 + [2] * 2 + [*range(3, 40)]], "key int")
    assert [r.key for r in text.busy_keys(df, "key", share=5).collect()] == [1]
    assert sorted(r.key for r in text.busy_keys(df, "key").collect()) == [1, 2]
    assert text.busy_keys(df.limit(0), "key").count() == 0


def test_posts_with_all_words(posts, spark):
    assert [r.node_id for r in text.posts_with_all_words(posts).collect()] == [2]
    assert [r.node_id for r in text.posts_with_all_words(posts, ["SORT"]).orderBy("node_id").collect()] == [1, 2, 3]
    assert text.posts_with_all_words(posts, []).count() == 0


def test_posts_with_all_words_needs_one_row_to_hold_all(spark):
    df = spark.createDataFrame([(1, "sort it"), (1, "merge it"), (2, "Merge-sort")], "node_id bigint, body string")
    assert [r.node_id for r in text.posts_with_all_words(df).collect()] == [2]


def test_single_sentence_posts_on_sample(posts):
    got = {r.node_id: r.body for r in text.single_sentence_posts(posts).collect()}
    assert sorted(got) == [1, 3, 4, 5, 6]
    assert got[6] == "Orphan"


@pytest.mark.parametrize(
    "body,kept",
    [("Hi.", "Hi."), ("Hi...", "Hi..."), (".Hi", "Hi"), ("...", ".."), (" ", ""), ("Hi\n", "Hi"),
     (".", None), ("", None), ("..Hi", None), ("Hi?!", None), ("3.14", None), ("A. B", None),
     ("Hi.\nThere", None)],
)
def test_single_sentence_edge_cases(spark, body, kept):
    df = spark.createDataFrame([(1, body)], "node_id bigint, body string")
    got = [r.body for r in text.single_sentence_posts(df).collect()]
    assert got == ([] if kept is None else [kept])


def test_longest_lines(spark):
    data = ["a" * n for n in range(1, 13)] + ["b" * 12]
    top = text.longest_lines(lines(spark, data), "value", 10, tie_breakers=["line_no"]).collect()
    assert [r.length for r in top] == [12, 12, 11, 10, 9, 8, 7, 6, 5, 4]
    assert top[0].value == "a" * 12 and top[1].value == "b" * 12
    one = text.longest_lines_one_per_length(lines(spark, data), "value", 10).collect()
    assert [r.length for r in one] == [12, 11, 10, 9, 8, 7, 6, 5, 4, 3]
    assert one[0].value == "a" * 12


def test_length_counts_code_points(spark):
    top = text.longest_lines(lines(spark, ["\U0001F600", "ab"]), "value", 10).collect()
    assert [(r.value, r.length) for r in top] == [("ab", 2), ("\U0001F600", 1)]


def test_vocabulary_estimate_is_close(spark, sf001):
    from ravel.plans import text as jobs

    exact = jobs.word_counts(spark, sf001).count()
    est = jobs.approx_vocabulary_size(spark, sf001).first().n_words
    assert abs(est - exact) <= 0.05 * exact


def test_vocabulary_estimate_of_no_words_is_zero(spark):
    empty = spark.createDataFrame([], "node_id bigint, body string")
    nulls = spark.createDataFrame([(1, None), (2, None)], "node_id bigint, body string")
    assert text.approx_vocabulary_size(empty).first().n_words == 0
    assert text.approx_vocabulary_size(nulls).first().n_words == 0
