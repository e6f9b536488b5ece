"""Forecasts, standing, visits and table loads, tested where reference SQL does not reach."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np

from ravel.operators import graph, tags
from ravel.operators.sales import sales_forecast_by_store
from ravel.operators.weblog import visitor_sessions
from ravel.plans import sales
from ravel.plans.tables import forum_nodes, purchases
from tests.helpers import PURCHASE_LINES, lines, nodes


def _forecasts(df) -> dict:
    return {(r.store, r.day): (float(r.actual), r.forecast) for r in df.collect()}


def test_forecasts_are_near_the_mean_or_better(spark, sf001):
    sold = purchases(spark, sf001)
    found = _forecasts(sales_forecast_by_store(sold))
    daily = defaultdict(float)
    for r in sold.where("sale_date IS NOT NULL").select("store", "sale_date", "amount").collect():
        daily[r.store, r.sale_date] += float(r.amount)
    last = max(day for _, day in daily) - dt.timedelta(28)
    known = defaultdict(dict)
    for (store, day), total in daily.items():
        if day <= last:
            known[store][day] = total
    mean = {s: sum(t.values()) / ((last - min(t)).days + 1) for s, t in known.items()}
    assert set(found) == {(s, last + dt.timedelta(i)) for s in mean for i in range(1, 29)}
    ours = np.sqrt(np.mean([(a - f) ** 2 for a, f in found.values()]))
    plain = np.sqrt(np.mean([(daily.get(k, 0.0) - mean[k[0]]) ** 2 for k in found]))
    assert ours <= 1.1 * plain


def test_forecasts_follow_a_weekly_rhythm_and_ignore_the_tested_days(spark):
    start = dt.date(2012, 1, 1)
    rows = [("Reno", start + dt.timedelta(i), Decimal(700 if i % 7 == 2 else 10)) for i in range(20 * 7)]
    late = [(s, d, Decimal(999) if d > start + dt.timedelta(16 * 7) else a) for s, d, a in rows]
    schema = "store string, sale_date date, amount decimal(18,2)"
    found, changed = (_forecasts(sales_forecast_by_store(spark.createDataFrame(r, schema))) for r in (rows, late))
    assert len(found) == 28
    assert all(abs(actual - forecast) < 50 for actual, forecast in found.values())
    assert {k: f for k, (_, f) in found.items()} == {k: f for k, (_, f) in changed.items()}
    short = spark.createDataFrame(rows[:28], schema)
    assert sales_forecast_by_store(short).count() == 0
    assert sales_forecast_by_store(short.limit(0)).count() == 0


def test_standing_solves_its_equation(spark, odd_dir):
    posts = forum_nodes(spark, odd_dir)
    rows = posts.select("node_id", "parent_id", "author_id", "node_type").collect()
    askers = defaultdict(set)
    for r in rows:
        if r.node_type and r.node_type.lower() == "question":
            askers[r.node_id].add(r.author_id)
    given = {
        (r.node_id, asker, r.author_id)
        for r in rows if r.node_type and r.node_type.lower() == "answer" and r.author_id is not None
        for asker in askers.get(r.parent_id, ()) if asker is not None and asker != r.author_id
    }
    authors = sorted({r.author_id for r in rows} - {None})
    at = {a: i for i, a in enumerate(authors)}
    passes = np.zeros((len(authors), len(authors)))
    for _, asker, answerer in given:
        passes[at[answerer], at[asker]] += 1
    n_answers = passes.sum(axis=1)
    out = passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / len(authors))
    exact = np.linalg.solve(np.eye(len(authors)) - 0.85 * passes, np.full(len(authors), 0.15))
    found = {r.author_id: r for r in graph.answerer_rank(posts).collect()}
    assert sorted(found) == authors
    np.testing.assert_allclose([found[a].score for a in authors], exact, rtol=1e-3)
    assert [found[a].n_answers for a in authors] == n_answers.tolist()
    assert graph.answerer_rank(posts.limit(0)).count() == 0


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    day = dt.datetime(2013, 3, 1)
    times = [(1, "23:50:00", "/a"), (2, "24:20:00", "/b"), (3, "24:50:01", "/c"), (4, "24:50:01", "/d"), (5, "23:59:00", "/e")]
    rows = []
    for line_no, clock, page in times:
        hours, minutes, seconds = map(int, clock.split(":"))
        rows.append((line_no, "10.0.0.1", day + dt.timedelta(hours=hours, minutes=minutes, seconds=seconds), page))
    requests = spark.createDataFrame(rows, "line_no bigint, host string, event_time timestamp_ntz, page string")
    found = visitor_sessions(requests).orderBy("visit_start").collect()
    assert [(r.n_requests, r.entry_page, r.exit_page) for r in found] == [(3, "/a", "/b"), (2, "/c", "/d")]


def test_median_wait_of_an_even_number_of_answers(spark):
    # Made-up posts: four questions, of which one is answered before it is asked.
    rows = []
    for i, wait in enumerate([-30, 10, 7200, 90000]):
        asked = dt.datetime(2012, 1, 1, 12)
        rows.append((i, "T", "b a", 1, "", "Question", None, None, f"{asked}.5+00", 0))
        rows.append((10 + i, None, "", 2, "", "answer", i, i, f"{asked + dt.timedelta(seconds=wait)}+00", 0))
    rows.append((20, "T", "a  c", 1, "", "question", None, None, "2012-02-30 12:00:00+00", 0))
    found = {r.tag: r[1:] for r in tags.first_answer_time_by_tag(nodes(spark, rows + rows)).collect()}
    assert found == {"a": (5, 4, 3604.5), "b": (4, 4, 3604.5), "c": (1, 0, None)}


def test_loading_a_delivery_again_adds_nothing(spark, scratch):
    table, quarantine = f"{scratch}/sales", f"{scratch}/rejects"
    everything = lines(spark, PURCHASE_LINES)
    sales.load_purchases(spark, everything.limit(0), table, quarantine)
    assert sales.load_report(spark, table, quarantine).count() == 0
    for delivery in (everything.where("line_no > 4"), everything, everything.unionByName(everything)):
        sales.load_purchases(spark, delivery, table, quarantine)
    stored = [r.line_no for p in (table, quarantine) for r in spark.read.parquet(p).collect()]
    assert sorted(stored) == list(range(1, len(PURCHASE_LINES) + 1))
    report = {(r.outcome, str(r.sale_month)): (r.n_lines, r.total) for r in sales.load_report(spark, table, quarantine).collect()}
    assert report["field_count", "None"] == (2, None)
    assert sum(n for n, _ in report.values()) == len(PURCHASE_LINES)
