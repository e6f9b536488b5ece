"""Results do not depend on how the input is split.

List order, top-k tie-breaks, tied hours and graph labels are where a
split-dependent result would show, so each operator runs on the same rows
read as one partition and spread over seven.
"""

from __future__ import annotations

import os

import pytest

from ravel.operators import forum, graph, text


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def splits(spark, sf001):
    nodes = spark.read.parquet(os.path.join(sf001, "forum_nodes.parquet"))
    return nodes.coalesce(1), nodes.repartition(7)


@pytest.mark.parametrize(
    "op",
    [
        text.inverted_index,
        text.word_counts,
        text.approx_vocabulary_size,
        lambda df: text.longest_lines(df, "body"),
        forum.thread_participants,
        forum.thread_participant_sets,
        forum.most_active_hours,
        forum.question_answer_lengths,
        lambda df: forum.top_tags(df, split_tags=True),
        lambda df: forum.top_tags(df, one_per_score=True),
    ],
    ids=[
        "inverted_index", "word_counts", "approx_vocabulary_size", "longest_lines", "thread_participants", "thread_participant_sets",
        "most_active_hours", "question_answer_lengths", "top_tags_split", "top_tags_one_per_score",
    ],
)
def test_operator_ignores_input_split(splits, op):
    one, seven = splits
    assert _rows(op(one)) == _rows(op(seven))


def test_study_groups_ignore_input_split(splits):
    one, seven = splits
    assert _rows(graph.study_group_components(one)) == _rows(graph.study_group_components(seven))


def test_estimated_hosts_ignore_input_split(spark, sf001):
    from ravel.operators import weblog
    from ravel.sources.access_log import valid_requests

    req = valid_requests(spark.read.parquet(os.path.join(sf001, "access_log_lines.parquet")), with_host=True)
    one = weblog.approx_distinct_hosts_per_page(req.coalesce(1))
    many = weblog.approx_distinct_hosts_per_page(req.repartition(13))
    assert _rows(one) == _rows(many)


def test_dense_sketch_estimate_ignores_input_split(spark):
    from pyspark.sql import functions as F

    from ravel.functions.text import distinct_estimate

    # 300,000 distinct values: far past the coupon lists, so the sketch is dense.
    values = spark.range(300_000).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"))
    estimates = {values.repartition(n).agg(distinct_estimate("v")).first()[0] for n in (1, 2, 7, 40)}
    assert len(estimates) == 1
    assert abs(estimates.pop() - 300_000) <= 0.05 * 300_000
