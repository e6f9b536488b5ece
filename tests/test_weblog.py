"""Access-log parsing and the page and time aggregates."""

from __future__ import annotations

import datetime as dt

import pytest

from ravel.operators import weblog
from ravel.sources.access_log import request_rejects, valid_requests
from tests.helpers import ACCESS_LINES, lines


def test_only_three_part_requests_are_kept(spark):
    df = lines(spark, ACCESS_LINES)
    assert sorted(r.line_no for r in valid_requests(df).collect()) == [1, 2, 3]
    assert sorted(r.line_no for r in request_rejects(df).collect()) == [4, 5, 6]


def test_requests_per_page_keeps_query_strings(spark):
    got = {r.page: r.hits for r in weblog.requests_per_page(valid_requests(lines(spark, ACCESS_LINES))).collect()}
    assert got == {"/a": 2, "/a?x=1": 1}


@pytest.mark.parametrize(
    "line,words",
    [
        ('h - - [x] "get /A HTTP/1.0" 200 1', ("get", "/A", "HTTP/1.0")),
        ('h - - [x] "GET /a  HTTP/1.1" 200 1', None),
        ('h - - [x] "GET /a b HTTP/1.1" 200 1', None),
        ('h - - [x] "-" 400 0', None),
        ('h - - [x] "GET /a HTTP/1.1', None),
        ('h - - [x] "GET /a HTTP/1.1"', None),
        ('h - - [x] "GET /a HTTP/1.1 " 200 1', ("GET", "/a", "HTTP/1.1")),
        ("", None),
    ],
)
def test_request_shapes(spark, line, words):
    rows = valid_requests(lines(spark, [line])).collect()
    assert [(r.method, r.page, r.protocol) for r in rows] == ([words] if words else [])


@pytest.mark.parametrize(
    "stamp,expected",
    [
        ("[05/Mar/2013:13:06:03 -0700]", dt.datetime(2013, 3, 5, 20, 6, 3)),
        ("[05/Mar/2013:23:30:00 +0130]", dt.datetime(2013, 3, 5, 22, 0, 0)),
        ("[31/Dec/2012:23:59:59 -0100]", dt.datetime(2013, 1, 1, 0, 59, 59)),
        ("[30/Feb/2013:10:00:00 +0000]", None),
        ("[05/mar/2013:13:06:03 -0700]", None),
        ("[05/Mar/2013:13:06:03]", None),
        ("[-]", None),
        ("", None),
    ],
)
def test_event_time_in_utc(spark, stamp, expected):
    line = f'10.0.0.1 - - {stamp} "GET / HTTP/1.1" 200 1'
    assert valid_requests(lines(spark, [line]), with_time=True).first().event_time == expected


def test_event_time_uses_the_first_bracket_group(spark):
    line = '10.0.0.1 - - [05/Mar/2013:13:06:03 +0000] "GET /[x] HTTP/1.1" 200 1'
    assert valid_requests(lines(spark, [line]), with_time=True).first().event_time == dt.datetime(2013, 3, 5, 13, 6, 3)


def test_event_time_does_not_depend_on_session_zone(spark):
    line = '10.0.0.1 - - [05/Mar/2013:13:06:03 -0700] "GET / HTTP/1.1" 200 1'
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = valid_requests(lines(spark, [line]), with_time=True).first().event_time
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2013, 3, 5, 20, 6, 3)


def test_hour_and_day_buckets(spark):
    data = [
        '1.1.1.1 - - [01/Mar/2013:23:10:00 +0000] "GET /a HTTP/1.1" 200 1',
        '1.1.1.1 - - [01/Mar/2013:23:50:00 +0000] "GET /a HTTP/1.1" 200 1',
        '1.1.1.1 - - [01/Mar/2013:17:10:00 -0700] "GET /a HTTP/1.1" 200 1',
        '1.1.1.1 - - no stamp "GET /a HTTP/1.1" 200 1',
    ]
    req = valid_requests(lines(spark, data), with_time=True)
    hours = {r.hour_start: r.hits for r in weblog.requests_per_hour(req).collect()}
    assert hours == {dt.datetime(2013, 3, 1, 23): 2, dt.datetime(2013, 3, 2, 0): 1}
    days = {(r.page, r.day): r.hits for r in weblog.requests_per_page_per_day(req).collect()}
    assert days == {("/a", dt.date(2013, 3, 1)): 2, ("/a", dt.date(2013, 3, 2)): 1}


def test_distinct_hosts_exact_and_estimated(spark, sf001):
    from ravel.plans import weblog as jobs

    exact = {r.page: r.hosts for r in jobs.distinct_hosts_per_page(spark, sf001).collect()}
    approx = {r.page: r.hosts for r in jobs.approx_distinct_hosts_per_page(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for page, n in exact.items():
        assert abs(approx[page] - n) <= max(1, 0.05 * n)


def test_top_pages_ranks(spark, sf001):
    from ravel.plans import weblog as jobs

    top = jobs.top_pages(spark, sf001).collect()
    all_hits = sorted(((-r.hits, r.page) for r in jobs.requests_per_page(spark, sf001).collect()))[:10]
    assert [(r["rank"], r.page, r.hits) for r in top] == [(i + 1, p, -h) for i, (h, p) in enumerate(all_hits)]


def test_estimated_hosts_for_one_busy_page_among_many_quiet_ones(spark):
    from pyspark.sql import functions as F

    # One page with 200,000 distinct hosts (dense sketch, each host seen twice),
    # 3,000 pages with one to three hosts (coupon lists) and a page with a null host.
    busy = spark.range(400_000).select(
        F.lit("/busy").alias("page"), F.concat(F.lit("10.0."), (F.col("id") % 200_000).cast("string")).alias("host")
    )
    quiet = spark.range(6_000).select(
        F.concat(F.lit("/q"), (F.col("id") % 3_000).cast("string")).alias("page"),
        F.concat(F.lit("h"), (F.col("id") % 3).cast("string")).alias("host"),
    )
    nulls = spark.createDataFrame([("/none", None)], "page string, host string")
    req = busy.unionByName(quiet).unionByName(nulls).repartition(8)
    exact = {r.page: r.hosts for r in weblog.distinct_hosts_per_page(req).collect()}
    approx = {r.page: r.hosts for r in weblog.approx_distinct_hosts_per_page(req).collect()}
    assert approx.keys() == exact.keys()
    assert exact["/busy"] == 200_000 and exact["/none"] == 0
    for page, n in exact.items():
        assert abs(approx[page] - n) <= max(1, 0.05 * n), page


def test_status_and_size_after_the_request(spark):
    data = [
        '192.0.2.1 - - [x] "GET /a HTTP/1.1" 200 10',
        '192.0.2.2 - - [x] "GET /a HTTP/1.1" 304 -',
        '192.0.2.2 - - [x] "GET /a HTTP/1.1"  200 7 ',
        '192.0.2.3 - - [x] "GET /a HTTP/1.1" 20x 5',
        '192.0.2.3 - - [x] "GET /a HTTP/1.1" 200 1.5',
        '192.0.2.3 - - [x] "GET /b HTTP/1.1"   ',
        '192.0.2.3 - - [x] "GET /b HTTP/1.1" 500  9',
    ]
    req = valid_requests(lines(spark, data), with_response=True)
    got = sorted(((r.line_no, r.status, r.size) for r in req.collect()))
    assert got == [(1, 200, 10), (2, 304, 0), (3, 200, 7), (4, None, 5), (5, 200, None), (6, None, None), (7, 500, None)]
    counts = {(r.page, r.status): r.hits for r in weblog.status_counts_per_page(req).collect()}
    assert counts == {("/a", 200): 3, ("/a", 304): 1, ("/a", None): 1, ("/b", None): 1, ("/b", 500): 1}
    served = {r.page: (r.hits, r.bytes) for r in weblog.bytes_served_per_page(req).collect()}
    assert served == {"/a": (5, 22), "/b": (2, 0)}


def test_bytes_served_add_up_to_the_whole_log(spark, sf001):
    from pyspark.sql import functions as F

    from ravel.plans import weblog as jobs

    served = jobs.bytes_served_per_page(spark, sf001).agg(F.sum("hits"), F.sum("bytes")).first()
    statuses = jobs.status_counts_per_page(spark, sf001).agg(F.sum("hits")).first()[0]
    assert served[0] == statuses == jobs.read_access_log(spark, sf001).count()
    assert served[1] > 0


def test_a_filter_on_the_time_does_not_parse_stamps_again(spark):
    timed = valid_requests(lines(spark, []), with_time=True).where("event_time IS NOT NULL")
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
