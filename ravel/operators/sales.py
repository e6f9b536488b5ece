"""Aggregates over typed purchase records.

Each function takes the output of :func:`ravel.sources.valid_purchases` (or
any table with the same columns) and returns a new DataFrame. Sums are exact
decimals, so results do not depend on how the data is split. Every grouped
aggregate plans as a partial aggregate before the shuffle, so a store holding
a large share of all lines costs no more than any other: only one partial row
per task and key crosses the network.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravel.functions.text import trim_control

from ravel.operators.ranking import top_k


def _total(amount: str = "amount") -> Column:
    """Exact sum; null if it has more than 26 whole digits."""
    return F.try_sum(amount).try_cast("decimal(28,2)").alias("total")


def _mean(amount: Column) -> Column:
    """Mean of an exact decimal column: exact sum, one division in double."""
    return (F.try_sum(amount).cast("double") / F.count(amount)).alias("average")


def sales_by_category(purchases: DataFrame) -> DataFrame:
    """Total amount per category text (refunds included): ``category, total``."""
    return purchases.groupBy("category").agg(_total())


def highest_sale_per_store(purchases: DataFrame, floor: float | None = None) -> DataFrame:
    """Largest single amount per store: ``store, highest``.

    The true maximum is reported, so a store with only refunds reports its
    largest refund. ``floor=0`` reports ``greatest(max, 0)`` instead, as a
    running maximum that starts at zero would. A maximum of more than 16 whole digits is null.
    """
    highest = F.max("amount")
    if floor is not None:
        highest = F.greatest(highest, F.lit(floor).cast("decimal(38,2)"))
    return purchases.groupBy("store").agg(highest.try_cast("decimal(18,2)").alias("highest"))


def sales_totals(purchases: DataFrame) -> DataFrame:
    """One row ``n_sales, total`` over all purchases; ``(0, null)`` for no input."""
    return purchases.agg(F.count(F.lit(1)).alias("n_sales"), _total())


def shift_month_ahead(d: Column) -> Column:
    """Move a date to the same day-of-month offset in the following month.

    The date lands ``dayofmonth(d) - 1`` days after the first day of the next
    month, so excess days roll over: 2012-01-31 becomes 2012-03-02. This is
    what a 1-based month fed to a 0-based calendar produces.
    """
    return F.date_add(F.add_months(F.trunc(d, "MM"), 1), F.dayofmonth(d) - 1)


def average_sale_by_weekday(
    purchases: DataFrame, month_shift: int = 0, truncate: bool = False
) -> DataFrame:
    """Mean amount per day of the week (1 Sunday .. 7 Saturday): ``weekday, average``.

    Purchases without a date are left out; each line weighs once. With
    ``month_shift=1`` each date is first moved by :func:`shift_month_ahead`,
    and with ``truncate=True`` each amount is cut to a whole number toward
    zero; together they reproduce the figures of the earlier weekday report
    for reconciliation.
    """
    d = F.col("sale_date")
    if month_shift:
        for _ in range(month_shift):
            d = shift_month_ahead(d)
    amount = F.col("amount")
    if truncate:
        amount = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount))
    dated = purchases.where(F.col("sale_date").isNotNull())
    return dated.groupBy(F.dayofweek(d).alias("weekday")).agg(_mean(amount))


def sales_by_store(purchases: DataFrame) -> DataFrame:
    """Number of sales and exact total per store: ``store, n_sales, total``."""
    return purchases.groupBy("store").agg(F.count(F.lit(1)).alias("n_sales"), _total())


def sales_by_payment_method(purchases: DataFrame) -> DataFrame:
    """Number of sales and exact total per payment method: ``payment, n_sales, total``.

    The payment text is taken with control characters and spaces removed from
    both ends, so a line ending in a carriage return counts with the others.
    """
    method = trim_control(F.col("payment")).alias("payment")
    return purchases.groupBy(method).agg(F.count(F.lit(1)).alias("n_sales"), _total())


def daily_sales_by_store(purchases: DataFrame) -> DataFrame:
    """Sales count and total per store and calendar day; undated purchases are left out."""
    dated = purchases.where(F.col("sale_date").isNotNull())
    return dated.groupBy("store", "sale_date").agg(F.count(F.lit(1)).alias("n_sales"), _total())


def category_share_of_sales(purchases: DataFrame) -> DataFrame:
    """Each category's total and its share of the grand total: ``category, total, share``.

    The grand total is a scalar subquery over the per-category totals, so it is
    computed once and broadcast as a single value; the categories are never
    gathered into one task. ``share`` is null when the grand total is zero.
    """
    per_category = sales_by_category(purchases)
    grand = per_category.select(F.sum("total").cast("double")).scalar()
    share = F.when(grand != 0, F.col("total").cast("double") / grand)
    return per_category.select("category", "total", share.alias("share"))


def top_stores_by_sales(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest totals, ties by store text: ``rank, store, total``."""
    totals = purchases.groupBy("store").agg(_total())
    return top_k(totals, k, [F.desc("total"), F.asc("store")], ["store", "total"])


def weekday_average_by_category(purchases: DataFrame) -> DataFrame:
    """Sales count and mean amount per category and weekday; undated purchases are left out."""
    dated = purchases.where(F.col("sale_date").isNotNull())
    return dated.groupBy("category", F.dayofweek("sale_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_sales"), _mean(F.col("amount"))
    )


def monthly_sales_by_category(purchases: DataFrame) -> DataFrame:
    """Sales count and total per category and month (first day of the month)."""
    dated = purchases.where(F.col("sale_date").isNotNull())
    month = F.trunc("sale_date", "MM").alias("month")
    return dated.groupBy("category", month).agg(F.count(F.lit(1)).alias("n_sales"), _total())


def approx_sale_amount_quantiles_by_store(
    purchases: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 90th percentile of amounts per store.

    ``percentile_approx`` keeps a mergeable quantile summary per store and task,
    so memory per group is bounded by ``accuracy`` whatever the store's size;
    the rank error is at most ``n / accuracy``. ``n_sales`` is exact.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        purchases.groupBy("store")
        .agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
        .select(
            "store",
            "n_sales",
            F.get("q", 0).try_cast("decimal(18,2)").alias("p50"),
            F.get("q", 1).try_cast("decimal(18,2)").alias("p90"),
        )
    )


def sales_rollup_store_category(purchases: DataFrame) -> DataFrame:
    """Totals per (store, category), per store (category null) and overall (both null).

    The purchases are first aggregated per (store, category); the rollup then
    expands only those groups, not the raw lines.
    """
    pairs = purchases.groupBy("store", "category").agg(
        F.count(F.lit(1)).alias("n"), F.try_sum("amount").alias("t")
    )
    return pairs.rollup("store", "category").agg(
        F.sum("n").alias("n_sales"), F.try_sum("t").try_cast("decimal(28,2)").alias("total")
    )


def _daily_totals(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("sale_date").isNotNull()).groupBy("store", F.col("sale_date").alias("day")).agg(_total())


def unusual_sales_days(purchases: DataFrame, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Days on which a store sold far more or less than lately: ``store, day, total, usual, deviation``.

    ``usual`` is the mean of the store's ``days`` daily totals before, days without purchases left
    out, and ``deviation`` the distance from it in standard deviations of those totals. Days with
    fewer totals before them, or with equal ones only, are left out. The window sees one row per
    store and day.
    """
    before = Window.partitionBy("store").orderBy("day").rowsBetween(-days, -1)
    total = F.col("total").cast("double")
    compared = _daily_totals(purchases).select(
        "store", "day", "total",
        F.count("*").over(before).alias("n"),
        (F.min("total").over(before) != F.max("total").over(before)).alias("varies"),
        (F.sum("total").over(before).cast("double") / days).alias("usual"),
        F.stddev_pop(total).over(before).alias("spread"),
    )
    deviation = (total - F.col("usual")) / F.col("spread")
    return (
        compared.where((F.col("n") == days) & F.col("varies"))
        .select("store", "day", "total", "usual", deviation.alias("deviation"))
        .where(F.abs("deviation") > limit)
    )


def sales_forecast_by_store(purchases: DataFrame, days: int = 28) -> DataFrame:
    """Forecasts of the last ``days`` days from all earlier ones: ``store, day, actual, forecast``.

    A store's forecast is its mean daily total plus the usual difference of that day of the week.
    Differences that chance alone explains are shrunk away (James-Stein), so a store without a
    weekly rhythm gets its plain mean. Days without sales since the store's first sale count as 0.
    Stores that sold nothing before the last ``days`` days have no forecast.
    """
    daily = _daily_totals(purchases)
    last = daily.select(F.date_sub(F.max("day"), days)).scalar()  # of the days to learn from
    training = daily.where(F.col("day") <= last)
    amount = F.col("total").cast("double")
    stores = training.groupBy("store").agg(
        F.min("day").alias("first"), F.sum("total").cast("double").alias("sum"), F.sum(amount * amount).alias("squares"),
        *[F.coalesce(F.sum(F.when(F.dayofweek("day") == w, F.col("total"))).cast("double"), F.lit(0.0)).alias(f"sum_{w}") for w in range(1, 8)],
    ).withColumn("n_days", F.datediff(last, "first") + 1).withColumn("mean", F.col("sum") / F.col("n_days"))

    def times(w: int) -> Column:
        """How often weekday ``w`` occurs from the store's first day on."""
        until_first = F.pmod(F.lit(w) - F.dayofweek("first"), F.lit(7))
        return F.floor((F.col("n_days") - 1 - until_first) / 7) + 1

    differences = F.array(*[
        F.when(times(w) > 0, F.col(f"sum_{w}") / times(w) - F.col("mean")).otherwise(0.0) for w in range(1, 8)
    ])
    variance = F.greatest(F.col("squares") / F.col("n_days") - F.col("mean") * F.col("mean"), F.lit(0.0))
    seen = F.aggregate("differences", F.lit(0.0), lambda s, d: s + d * d)
    by_chance = 6 * variance * 7 / F.col("n_days")  # expected sum of squares without a weekly rhythm
    share = F.when(seen > by_chance, 1 - by_chance / seen).otherwise(0.0)
    learned = stores.withColumn("differences", differences).select("store", "mean", "differences", share.alias("share"))
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("day")
    forecast = F.col("mean") + F.col("share") * F.get("differences", F.dayofweek("day") - 1)
    actual = F.coalesce("total", F.lit(0)).cast("decimal(28,2)")
    return (
        learned.select("*", ahead)
        .join(daily.where(F.col("day") > last), ["store", "day"], "left")
        .select("store", "day", actual.alias("actual"), forecast.alias("forecast"))
    )


def _boundaries(totals: np.ndarray, shortest: int) -> list[int]:
    """Where to divide ``totals`` into stretches of at least ``shortest`` that cost least; see :func:`sales_level_shifts`."""
    n = len(totals)
    if n < 2 * shortest or (totals == totals[0]).all():
        return []
    penalty = 1.5 * np.mean(np.diff(totals) ** 2) * np.log(n)
    centred = totals - totals.mean()  # smaller numbers, smaller rounding errors
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    cost, parts, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = cost[starts] + np.maximum(spread, 0) + penalty
        tied = np.flatnonzero(costs <= costs.min() + 1e-9 * (abs(costs.min()) + penalty))
        begins[end] = tied[parts[tied].argmin()]
        cost[end], parts[end] = costs[begins[end]], parts[begins[end]] + 1
    found, end = [], n
    while begins[end]:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def sales_level_shifts(purchases: DataFrame, shortest: int = 28) -> DataFrame:
    """Days from which a store sold at a new level: ``store, since, level_before, level_after``.

    A store's daily totals are divided into stretches of at least ``shortest`` days with sales, so that the squared
    distances from each stretch's mean, plus a charge for every boundary, are least. The charge is three
    times the day-to-day variance times the logarithm of the number of days, so chance makes no boundary.
    The levels are the means of the stretches on both sides. One task sees a store's days, a row each.
    """

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        totals = days["total"].to_numpy(float)
        at = _boundaries(totals, shortest)
        levels = [part.mean() for part in np.split(totals, at)]
        return pd.DataFrame({
            "store": days["store"].iloc[0], "since": days["day"].to_numpy()[at], "level_before": levels[:-1], "level_after": levels[1:],
        })

    daily = _daily_totals(purchases).select("store", "day", F.col("total").cast("double").alias("total"))
    return daily.where("total IS NOT NULL").groupBy("store").applyInPandas(shifts, "store string, since date, level_before double, level_after double")


def lines_by_outcome(purchases: DataFrame, rejects: DataFrame) -> DataFrame:
    """Purchase lines per outcome and month: ``outcome, sale_month, n_lines, total``."""
    month = F.trunc("sale_date", "MM").alias("sale_month")
    loaded = purchases.groupBy(F.lit("loaded").alias("outcome"), month).agg(F.count("*").alias("n_lines"), _total())
    rejected = rejects.groupBy(F.col("reason").alias("outcome")).agg(F.count("*").alias("n_lines"))
    return loaded.unionByName(rejected, allowMissingColumns=True)
