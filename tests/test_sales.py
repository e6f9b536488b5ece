"""Purchase parsing and the sales aggregates on a small hand-checked sample."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ravel.operators import sales
from ravel.sources.purchases import purchase_rejects, purchase_text_lines, valid_purchases
from tests.helpers import PURCHASE_LINES, lines


@pytest.fixture(scope="module")
def purchases(spark):
    return valid_purchases(lines(spark, PURCHASE_LINES)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_parse_keeps_seven_lines(purchases):
    assert sorted(r.line_no for r in purchases.collect()) == [1, 2, 3, 4, 5, 6, 8]


def test_parse_types_and_null_date(purchases):
    row = {r.line_no: r for r in purchases.collect()}
    assert row[1].sale_date == dt.date(2012, 1, 1) and row[1].amount == Decimal("10.50")
    assert row[6].sale_date is None and row[6].category == "Music"
    assert row[8].payment == "Cash"


def test_rejects_with_reason(spark):
    rows = purchase_rejects(lines(spark, PURCHASE_LINES)).collect()
    assert {(r.line_no, r.reason) for r in rows} == {(7, "field_count"), (9, "field_count")}


@pytest.mark.parametrize(
    "amount,ok",
    [("15", True), ("15.5", True), ("-3.50", True), ("abc", False), ("12,50", False), ("$19.99", False),
     ("", False), ("N/A", False), ("1.234", False), ("15.", False), ("+5", False), (" 5", False)],
)
def test_amount_numerals(spark, amount, ok):
    line = f"2012-01-01\t09:00\tReno\tToys\t{amount}\tCash"
    valid = valid_purchases(lines(spark, [line])).count()
    rejected = purchase_rejects(lines(spark, [line])).collect()
    assert valid == (1 if ok else 0)
    assert [r.reason for r in rejected] == ([] if ok else ["amount"])


@pytest.mark.parametrize(
    "text,expected",
    [("2012-02-29", dt.date(2012, 2, 29)), ("2012-02-30", None), ("2012-13-01", None),
     ("2012-3-1", None), ("2012/03/01", None), ("\ufeff2012-01-01", None), ("2012-01-01 ", None)],
)
def test_dates_must_be_real_and_exact(spark, text, expected):
    line = f"{text}\t09:00\tReno\tToys\t1.00\tCash"
    assert valid_purchases(lines(spark, [line])).first().sale_date == expected


def test_sales_by_category(purchases):
    got = as_dict(sales.sales_by_category(purchases), "category", "total")
    assert got == {"Books": Decimal("120.25"), "Music": Decimal("10.00"), "Toys": Decimal("12.75")}


def test_highest_sale_per_store(purchases):
    got = as_dict(sales.highest_sale_per_store(purchases), "store", "highest")
    assert got == {"Omaha": Decimal("100.00"), "Reno": Decimal("20.25"), "Tulsa": Decimal("-3.50")}
    floored = as_dict(sales.highest_sale_per_store(purchases, floor=0), "store", "highest")
    assert floored["Tulsa"] == Decimal("0.00") and floored["Reno"] == Decimal("20.25")


def test_sales_totals_and_empty_input(spark, purchases):
    assert tuple(sales.sales_totals(purchases).first()) == (7, Decimal("143.00"))
    assert tuple(sales.sales_totals(purchases.limit(0)).first()) == (0, None)


def test_average_by_weekday(purchases):
    got = as_dict(sales.average_sale_by_weekday(purchases), "weekday", "average")
    assert got == {1: 15.375, 2: 51.0, 3: 5.75, 4: -3.5}


def test_average_by_weekday_as_written(purchases):
    got = as_dict(sales.average_sale_by_weekday(purchases, month_shift=1, truncate=True), "weekday", "average")
    assert got == {4: 15.0, 5: 33.0, 6: 5.0}


def test_month_shift_rolls_over(spark):
    df = spark.createDataFrame([(dt.date(2012, 1, 31),), (dt.date(2012, 12, 31),)], "d date")
    got = [r.m for r in df.select(sales.shift_month_ahead(F.col("d")).alias("m")).collect()]
    assert got == [dt.date(2012, 3, 2), dt.date(2013, 1, 31)]


def test_share_adds_up_to_one(purchases):
    shares = [r.share for r in sales.category_share_of_sales(purchases).collect()]
    assert abs(sum(shares) - 1.0) < 1e-12


def test_share_is_null_when_total_is_zero(spark):
    zero = valid_purchases(lines(spark, ["2012-01-01\t09:00\tReno\tToys\t0\tCash"]))
    assert [r.share for r in sales.category_share_of_sales(zero).collect()] == [None]


def test_rollup_rows(purchases):
    rows = {(r.store, r.category): (r.n_sales, r.total) for r in sales.sales_rollup_store_category(purchases).collect()}
    assert rows[(None, None)] == (7, Decimal("143.00"))
    assert rows[("Reno", None)] == (4, Decimal("40.75"))
    assert rows[("Reno", "Music")] == (2, Decimal("10.00"))


def test_top_stores_rank_and_ties(spark):
    data = [f"2012-01-01\t09:00\tS{i:02d}\tToys\t{10 if i % 2 else 20}.00\tCash" for i in range(14)]
    ranked = sales.top_stores_by_sales(valid_purchases(lines(spark, data))).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 11))
    assert [r.store for r in ranked[:7]] == ["S00", "S02", "S04", "S06", "S08", "S10", "S12"]
    assert [r.store for r in ranked[7:]] == ["S01", "S03", "S05"]


def test_quantiles_are_amounts_of_the_store(spark):
    data = [f"2012-01-01\t09:00\tReno\tToys\t{i}.00\tCash" for i in range(1, 101)]
    row = sales.approx_sale_amount_quantiles_by_store(valid_purchases(lines(spark, data))).first()
    assert row.n_sales == 100
    assert abs(float(row.p50) - 50) <= 1 and abs(float(row.p90) - 90) <= 1


def test_text_export_round_trip(spark, purchases, scratch):
    out = f"{scratch}/export"
    purchase_text_lines(purchases).write.mode("errorifexists").text(out)
    again = valid_purchases(spark.read.text(out))
    cols = ["sale_date", "sale_time", "store", "category", "amount", "payment"]
    assert sorted(map(tuple, again.select(cols).collect()), key=str) == sorted(
        map(tuple, purchases.select(cols).collect()), key=str
    )
    with pytest.raises(Exception):
        purchase_text_lines(purchases).write.mode("errorifexists").text(out)


def test_totals_add_up_across_categories(spark, sf001):
    from ravel.plans import sales as jobs

    by_category = sum(r.total for r in jobs.sales_by_category(spark, sf001).collect())
    assert by_category == jobs.sales_totals(spark, sf001).first().total


def test_repartitioning_changes_nothing(spark, sf001):
    from ravel.plans.tables import purchases as load

    base = load(spark, sf001)
    for op in (sales.sales_by_store, sales.average_sale_by_weekday, sales.monthly_sales_by_category):
        a = sorted(map(tuple, op(base).collect()))
        b = sorted(map(tuple, op(base.repartition(7)).collect()))
        assert a == b


def test_header_line_is_dropped_when_asked(spark):
    data = ["date\ttime\tstore\tcategory\t1\tpayment", *PURCHASE_LINES, "date\ttime\tstore\tcategory\t1\tpayment"]
    assert valid_purchases(lines(spark, data)).count() == 9
    assert valid_purchases(lines(spark, data), header=True).count() == 7


def test_strict_fails_on_a_bad_amount(spark):
    bad = [*PURCHASE_LINES, "2012-01-01\t09:00\tReno\tToys\tabc\tCash"]
    assert valid_purchases(lines(spark, bad)).count() == 7
    with pytest.raises(Exception, match="amount is not a number"):
        valid_purchases(lines(spark, bad), strict=True).collect()


def test_sales_by_payment_method_trims_line_endings(spark):
    data = [*PURCHASE_LINES, "2012-01-03\t09:00\tReno\tToys\t1.00\tCash\r", "2012-01-03\t09:00\tReno\tToys\t4.00\t Card "]
    got = {r.payment: (r.n_sales, r.total) for r in sales.sales_by_payment_method(valid_purchases(lines(spark, data))).collect()}
    assert got == {"Cash": (6, Decimal("23.75")), "Card": (3, Decimal("124.25"))}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quantile_ranks_are_within_one_percent(spark, request, which):
    from ravel.plans import sales as jobs
    from ravel.plans.tables import purchases as load

    folder = request.getfixturevalue(which)
    got = jobs.approx_sale_amount_quantiles_by_store(spark, folder)
    amounts = load(spark, folder).select("store", "amount")
    ranks = (
        amounts.join(got, "store")
        .groupBy("store", "n_sales", "p50", "p90")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("amount") < F.col("p50")).cast("int")).alias("below50"),
            F.sum((F.col("amount") <= F.col("p50")).cast("int")).alias("upto50"),
            F.sum((F.col("amount") < F.col("p90")).cast("int")).alias("below90"),
            F.sum((F.col("amount") <= F.col("p90")).cast("int")).alias("upto90"),
        )
        .collect()
    )
    assert len(ranks) == got.count() > 0
    for r in ranks:
        assert r.n == r.n_sales
        for q, below, upto in ((0.5, r.below50, r.upto50), (0.9, r.below90, r.upto90)):
            assert upto > below, "the reported value must be one of the store's amounts"
            # Positions the value occupies, 1-based, are below+1 .. upto.
            slack = 0.01 * r.n + 1
            assert below + 1 - slack <= q * r.n <= upto + slack, (r.store, q)


def test_wide_amounts_count_everywhere(spark):
    wide, long = "12345678901234567.00", "0" * 60 + "12.5"
    amounts = [wide, "-0.01", long, "9" * 37]
    got = valid_purchases(lines(spark, [f"2012-01-01\t09:00\tReno\tToys\t{a}\tCash" for a in amounts]))
    assert [r.amount for r in got.orderBy("line_no").collect()] == [Decimal(wide), Decimal("-0.01"), Decimal("12.50"), None]
    assert sales.sales_totals(got).first().total == Decimal("12345678901234579.49")
    assert sales.average_sale_by_weekday(got, truncate=True).first().average == pytest.approx(12345678901234579 / 3)
    written = [r.line for r in purchase_text_lines(got).collect()]
    assert all(line.count("\t") == 5 for line in written) and any(f"\t{wide}\t" in line for line in written)


def test_sums_beyond_their_type_are_null(spark):
    got = valid_purchases(lines(spark, [f"2012-01-01\t09:00\tReno\tToys\t{'9' * 36}\tCash"] * 12))
    assert sales.sales_totals(got).first() == (12, None)
    assert sales.sales_rollup_store_category(got).where("store IS NULL").first().total is None
    assert sales.highest_sale_per_store(got).first().highest is None
