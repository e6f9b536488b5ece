"""The command line runs a job from an input path to a new text folder."""

from __future__ import annotations

import glob
import os

import pytest

from ravel.cli import jobs, main
from tests.helpers import PURCHASE_LINES


def _read(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_every_registered_job_is_known():
    known = jobs()
    for name in ("sales_by_category", "requests_per_page", "word_counts", "posts_with_authors", "longest_snippets"):
        assert name in known
    assert known["longest_snippets"][1] == "snippet_lines"


def test_run_writes_key_tab_value_lines_and_refuses_existing_folder(spark, scratch):
    src = os.path.join(scratch, "purchases.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(PURCHASE_LINES) + "\n")
    out = os.path.join(scratch, "out")
    main(["run", "sales_by_category", "--input", src, "--output", out])
    assert sorted(_read(out)) == ["Books\t120.25", "Music\t10.00", "Toys\t12.75"]
    with pytest.raises(Exception):
        main(["run", "sales_by_category", "--input", src, "--output", out])


def test_run_with_two_inputs_and_lists(spark, sf001, scratch):
    out = os.path.join(scratch, "joined")
    main([
        "run", "posts_with_authors", "--input", os.path.join(sf001, "forum_nodes.parquet"),
        "--users", os.path.join(sf001, "forum_users.parquet"), "--output", out,
    ])
    rows = _read(out)
    assert rows and all(len(r.split("\t")) == 13 for r in rows)
    index = os.path.join(scratch, "index")
    main(["run", "inverted_index", "--tables", sf001, "--output", index])
    word, ids = _read(index)[0].split("\t")
    assert ids == ",".join(sorted(ids.split(","), key=int))


def test_compact_keeps_the_newest_row_per_key(spark, scratch):
    log = os.path.join(scratch, "log")
    rows = [("Reno", 1, 1), ("Omaha", 1, 1), ("Reno", 3, 2), ("Reno", 4, 3)]
    spark.createDataFrame(rows, "store string, n_sales bigint, batch_id bigint").write.partitionBy(
        "batch_id"
    ).parquet(log)
    main(["compact", "sales_by_store", "--log", log, "--output", os.path.join(scratch, "snap")])
    snap = {(r.store, r.n_sales, r.batch_id) for r in spark.read.parquet(os.path.join(scratch, "snap")).collect()}
    assert snap == {("Reno", 4, 3), ("Omaha", 1, 1)}
    with pytest.raises(Exception):
        main(["compact", "sales_by_store", "--log", log, "--output", os.path.join(scratch, "snap")])


def test_stream_once_over_text_files_and_rerun(spark, scratch):
    from decimal import Decimal

    from ravel.streaming import read_running_table

    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    staging = os.path.join(scratch, "part-1.txt")
    with open(staging, "w", encoding="utf-8") as fh:
        fh.write("\n".join(PURCHASE_LINES) + "\n")
    os.rename(staging, os.path.join(source, "part-1.txt"))
    args = [
        "stream", "sales_by_store", "--source", source, "--format", "text",
        "--output", os.path.join(scratch, "totals"), "--quarantine", os.path.join(scratch, "rejects"),
        "--checkpoint", os.path.join(scratch, "ck"), "--once",
    ]
    main(args)
    main(args)
    got = {r.store: (r.n_sales, r.total) for r in read_running_table(spark, os.path.join(scratch, "totals"), "store").collect()}
    assert got == {
        "Reno": (4, Decimal("40.75")), "Omaha": (2, Decimal("105.75")), "Tulsa": (1, Decimal("-3.50"))
    }
    assert spark.read.parquet(os.path.join(scratch, "rejects")).count() == 2


def test_merge_keeps_the_newest_version(spark, scratch, sf001):
    from pyspark.sql import functions as F

    first = os.path.join(scratch, "v1")
    main(["merge", "nodes", "--updates", os.path.join(sf001, "forum_nodes.parquet"), "--output", first])
    current = spark.read.parquet(first)
    n = current.count()
    assert n == current.select("node_id").distinct().count()

    one = current.orderBy("node_id").limit(1)
    newer = one.withColumn("body", F.lit("edited")).withColumn(
        "last_activity_at", F.lit("2099-01-01 00:00:00+00")
    )
    updates = os.path.join(scratch, "updates")
    newer.write.parquet(updates)
    second = os.path.join(scratch, "v2")
    main(["merge", "nodes", "--table", first, "--updates", updates, "--output", second])
    merged = spark.read.parquet(second)
    node = one.first().node_id
    assert merged.count() == n
    assert merged.where(F.col("node_id") == node).first().body == "edited"


def test_run_passes_search_words(spark, scratch, sf001):
    from ravel.operators import text as ops
    from ravel.plans.tables import forum_nodes

    out = os.path.join(scratch, "found")
    main(["run", "posts_with_all_words", "--tables", sf001, "--words", "How,merge", "--output", out])
    want = sorted(str(r.node_id) for r in ops.posts_with_all_words(forum_nodes(spark, sf001), ["how", "merge"]).collect())
    assert sorted(_read(out)) == want and want
    with pytest.raises(SystemExit):
        main(["run", "word_counts", "--tables", sf001, "--words", "x", "--output", os.path.join(scratch, "w")])
