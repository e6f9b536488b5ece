"""Streaming jobs: running totals survive a restart, late lines are dropped, rejects are kept."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ravel.streaming import (
    compact_running_table,
    line_stream,
    read_running_table,
    read_window_counts,
    start_stream_requests_per_minute,
    start_stream_requests_per_page,
    start_stream_sales_by_store,
)


def _arrive(folder: str, name: str, rows: list[tuple[int, str]]) -> None:
    staging = os.path.join(folder, f".{name}.tmp")
    pq.write_table(pa.table({"line_no": [r[0] for r in rows], "value": [r[1] for r in rows]}), staging)
    os.rename(staging, os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.02)


def _run(start, spark, source, run):
    lines = line_stream(spark, source, max_files_per_trigger=1)
    for q in start(lines, f"{run}/out", f"{run}/rejects", f"{run}/ck"):
        q.awaitTermination()


def test_running_sales_survive_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    _arrive(source, "a", [(1, "2012-01-01\t09:00\tReno\tToys\t10.50\tCash"), (2, "junk")])
    _arrive(source, "b", [(3, "2012-01-02\t09:00\tOmaha\tToys\t1.00\tCash")])
    _run(start_stream_sales_by_store, spark, source, scratch)
    first = {r.store: (r.n_sales, r.total) for r in read_running_table(spark, f"{scratch}/out", "store").collect()}
    assert first == {"Reno": (1, Decimal("10.50")), "Omaha": (1, Decimal("1.00"))}

    _arrive(source, "c", [(4, "2012-01-03\t09:00\tReno\tBooks\t-0.50\tCash"), (5, "2012-01-03\tbad")])
    _run(start_stream_sales_by_store, spark, source, scratch)
    again = {r.store: (r.n_sales, r.total) for r in read_running_table(spark, f"{scratch}/out", "store").collect()}
    assert again == {"Reno": (2, Decimal("10.00")), "Omaha": (1, Decimal("1.00"))}

    _run(start_stream_sales_by_store, spark, source, scratch)
    unchanged = {r.store: (r.n_sales, r.total) for r in read_running_table(spark, f"{scratch}/out", "store").collect()}
    assert unchanged == again
    rejects = sorted(r.line_no for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == [2, 5]


def test_running_page_hits(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    line = '1.1.1.1 - - [01/Mar/2013:10:00:00 +0000] "GET {} HTTP/1.1" 200 1'
    _arrive(source, "a", [(1, line.format("/a")), (2, line.format("/b"))])
    _arrive(source, "b", [(3, line.format("/a")), (4, '"-"')])
    _run(start_stream_requests_per_page, spark, source, scratch)
    got = {r.page: r.hits for r in read_running_table(spark, f"{scratch}/out", "page").collect()}
    assert got == {"/a": 2, "/b": 1}


def test_minute_windows_tolerate_an_hour_of_lateness(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)

    def req(n, stamp):
        return (n, f'1.1.1.1 - - [{stamp} +0000] "GET /a HTTP/1.1" 200 1')

    # One file per micro-batch. Line 4 is within the hour of the latest time
    # seen before it; line 5 is over an hour late, one batch after the watermark
    # moved; line 6 is over an hour late two batches after it moved.
    _arrive(source, "a", [req(1, "01/Mar/2013:10:00:10"), req(2, "01/Mar/2013:10:00:50"), req(3, "01/Mar/2013:12:00:00")])
    _arrive(source, "b", [req(4, "01/Mar/2013:11:30:00"), req(5, "01/Mar/2013:10:40:00")])
    _arrive(source, "c", [req(6, "01/Mar/2013:10:30:00")])
    _arrive(source, "d", [req(7, "01/Mar/2013:14:00:00")])
    _run(start_stream_requests_per_minute, spark, source, scratch)
    got = {r.window_start: r.hits for r in read_window_counts(spark, f"{scratch}/out", f"{scratch}/ck").collect()}

    def minute(h, m):
        return dt.datetime(2013, 3, 1, h, m)

    assert got[minute(10, 0)] == 2
    assert got[minute(11, 30)] == 1 and got[minute(12, 0)] == 1 and got[minute(14, 0)] == 1
    assert got.get(minute(10, 40), 0) <= 1
    assert minute(10, 30) not in got
    closed = {r.window_start for r in read_window_counts(spark, f"{scratch}/out", f"{scratch}/ck", include_open=False).collect()}
    assert minute(10, 0) in closed and minute(14, 0) not in closed


def test_compacted_snapshot_reads_like_the_whole_log(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    _arrive(source, "a", [(1, "2012-01-01\t09:00\tReno\tToys\t10.50\tCash")])
    _arrive(source, "b", [(2, "2012-01-02\t09:00\tOmaha\tToys\t1.00\tCash")])
    _run(start_stream_sales_by_store, spark, source, scratch)
    log = f"{scratch}/out"
    snap1 = compact_running_table(spark, log, "store", f"{scratch}/snap1")
    assert snap1.agg({"batch_id": "max"}).first()[0] == 1

    _arrive(source, "c", [(3, "2012-01-03\t09:00\tReno\tBooks\t2.00\tCash")])
    _arrive(source, "d", [(4, "2012-01-03\t09:00\tTulsa\tBooks\t3.00\tCash")])
    _run(start_stream_sales_by_store, spark, source, scratch)

    def state(df):
        return {r.store: (r.n_sales, r.total) for r in df.collect()}

    whole = state(read_running_table(spark, log, "store"))
    assert whole == {"Reno": (2, Decimal("12.50")), "Omaha": (1, Decimal("1.00")), "Tulsa": (1, Decimal("3.00"))}
    assert state(read_running_table(spark, log, "store", snapshot_path=f"{scratch}/snap1")) == whole
    snap2 = compact_running_table(spark, log, "store", f"{scratch}/snap2", snapshot_path=f"{scratch}/snap1")
    assert state(snap2.drop("batch_id")) == whole
    assert state(read_running_table(spark, log, "store", snapshot_path=f"{scratch}/snap2")) == whole

    # A log from which retention removed what the first snapshot covers.
    spark.read.parquet(log).where("batch_id > 1").write.partitionBy("batch_id").parquet(f"{scratch}/recent")
    snap3 = compact_running_table(spark, f"{scratch}/recent", "store", f"{scratch}/snap3", snapshot_path=f"{scratch}/snap1")
    assert state(snap3.drop("batch_id")) == whole
