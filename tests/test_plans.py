"""Plan shape: no Python in any job, pruned scans, no shuffle where none is needed."""

from __future__ import annotations

import pytest

from ravel.cli import jobs
from ravel.operators.weblog import requests_per_hour
from ravel.plans import forum, sales, text, weblog
from ravel.plans.tables import Tables
from ravel.sources.access_log import valid_requests
from ravel.sources.text import write_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
ITERATIVE = {"thread_roots_resolved", "study_group_components"}
IN_PANDAS = {"sales_level_shifts"}  # a search over one store's days


def _jobs():
    return [(name, fn) for name, (fn, _) in sorted(jobs().items()) if name not in ITERATIVE | IN_PANDAS]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_python_evaluation(spark, sf001, name, fn):
    plan = plan_text(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_single_sentence_posts_has_no_exchange(spark, sf001):
    import os

    from ravel.operators import text as ops

    posts = spark.read.parquet(os.path.join(sf001, "forum_nodes.parquet"))
    assert "Exchange" not in plan_text(ops.single_sentence_posts(posts))
    job = plan_text(text.single_sentence_posts(spark, sf001))
    assert "Exchange" not in job


def test_paths_and_uris_read_alike(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/purchase_lines.parquet").repartition(2).write.parquet(f"{scratch}/lines")
    counts = [
        sales.sales_totals(spark, tables).first()
        for tables in (sf001, f"file://{sf001}", *(Tables(fmt="parquet", purchase_lines=p + scratch + "/lines") for p in ("", "file://")))
    ]
    assert len(set(counts)) == 1


def test_text_output_has_one_line_per_row(spark, scratch):
    rows = spark.createDataFrame([("a\tb", "c\r\nd"), ("e", None)], "x string, y string")
    write_text(rows, f"{scratch}/out")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["a\\tb\tc\\r\\nd", "e\t"]


def test_text_output_keeps_times_in_any_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT TIMESTAMP_NTZ '2013-03-10 02:30:00.5' AS t UNION ALL SELECT TIMESTAMP_NTZ '2013-03-10 02:30:00'")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_text(times, f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["2013-03-10 02:30:00", "2013-03-10 02:30:00.5"]


def test_hours_are_kept_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    lines = [f'h - - [10/Mar/2013:0{h}:30:00 +0000] "GET /a HTTP/1.1" 200 1' for h in range(1, 5)]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    for name in ("UTC", "America/New_York", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", name)
        try:
            hours = requests_per_hour(valid_requests(table, with_time=True)).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
        assert sorted((r.hour_start.hour, r.hits) for r in hours) == [(h, 1) for h in range(1, 5)]


@pytest.mark.parametrize("job", [text.longest_posts, text.longest_snippets, forum.top_tags, weblog.top_pages])
def test_top_k_has_no_global_sort(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(text.word_counts(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("title" not in line and "author_id" not in line for line in read)


def test_purchase_lines_are_split_once(spark, sf001):
    optimized = sales.read_purchase_records(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1


def test_grouped_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(sales.sales_by_store(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan
