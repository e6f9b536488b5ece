"""Sales jobs: read purchase lines, keep the valid purchases, aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravel.operators import sales as ops
from ravel.plans.tables import Tables, purchase_lines, purchases
from ravel.sources.purchases import purchase_rejects, purchase_text_lines, valid_purchases


def read_purchase_records(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Typed valid purchases, one row per valid line."""
    return purchases(spark, tables)


def purchase_line_rejects(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Quarantine: lines that are not valid purchases, with the reason."""
    return purchase_rejects(purchase_lines(spark, tables))


def sales_by_category(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_by_category(purchases(spark, tables))


def highest_sale_per_store(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.highest_sale_per_store(purchases(spark, tables))


def highest_sale_per_store_floored(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.highest_sale_per_store(purchases(spark, tables), floor=0)


def sales_totals(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_totals(purchases(spark, tables))


def average_sale_by_weekday(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.average_sale_by_weekday(purchases(spark, tables))


def average_sale_by_weekday_as_written(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.average_sale_by_weekday(purchases(spark, tables), month_shift=1, truncate=True)


def sales_by_store(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_by_store(purchases(spark, tables))


def sales_by_payment_method(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_by_payment_method(purchases(spark, tables))


def daily_sales_by_store(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.daily_sales_by_store(purchases(spark, tables))


def category_share_of_sales(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.category_share_of_sales(purchases(spark, tables))


def top_stores_by_sales(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.top_stores_by_sales(purchases(spark, tables))


def weekday_average_by_category(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.weekday_average_by_category(purchases(spark, tables))


def monthly_sales_by_category(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.monthly_sales_by_category(purchases(spark, tables))


def approx_sale_amount_quantiles_by_store(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.approx_sale_amount_quantiles_by_store(purchases(spark, tables))


def sales_rollup_store_category(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_rollup_store_category(purchases(spark, tables))


def unusual_sales_days(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.unusual_sales_days(purchases(spark, tables))


def sales_level_shifts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_level_shifts(purchases(spark, tables))


def sales_forecast_by_store(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.sales_forecast_by_store(purchases(spark, tables))


def purchases_text_export(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Valid purchases rendered as clean tab-separated ``line`` text."""
    return purchase_text_lines(purchases(spark, tables))


def export_purchases(spark: SparkSession, tables: str | Tables, out_path: str) -> None:
    """Write valid purchases as tab-separated text files into the new folder ``out_path``."""
    purchases_text_export(spark, tables).write.mode("errorifexists").text(out_path)


def load_purchases(spark: SparkSession, delivery: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Add a delivery of purchase lines to the sales table, and its rejected lines to the quarantine.

    Both are Parquet folders, made by the first delivery. A line is known by its ``line_no``: those
    that either folder holds already are left out, so a delivery that was loaded twice, or whose
    load broke off half-way, can be loaded again. Only stored lines in the delivery's range of
    numbers are looked up. One load at a time may write to a table.
    """
    delivery = delivery.groupBy("line_no").agg(F.min("value").alias("value"))
    for rows, path in ((valid_purchases(delivery), table_path), (purchase_rejects(delivery), quarantine_path)):
        rows.limit(0).write.mode("ignore").parquet(path)
    low, high = delivery.agg(F.min("line_no"), F.max("line_no")).first()
    numbers = [spark.read.parquet(p).select("line_no").where(F.col("line_no").between(low, high)) for p in (table_path, quarantine_path)]
    new = delivery.join(numbers[0].unionByName(numbers[1]), "line_no", "left_anti")
    valid_purchases(new).write.mode("append").parquet(table_path)
    purchase_rejects(new).write.mode("append").parquet(quarantine_path)


def load_report(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """What :func:`load_purchases` has stored so far: ``outcome, sale_month, n_lines, total``.

    ``outcome`` is ``loaded`` or the reason of the rejection; rejected lines have no month and total.
    """
    return ops.lines_by_outcome(spark.read.parquet(table_path), spark.read.parquet(quarantine_path))


# Reference SQL (DuckDB dialect) over the raw ``purchase_lines`` table, stating
# independently what each job returns; the tests compare the jobs with it.

VALID_PURCHASES_CTE = r"""
purchase_fields AS (
    SELECT line_no, value, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
    FROM purchase_lines
),
valid_purchases AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS sale_date,
           f[2] AS sale_time, f[3] AS store, f[4] AS category,
           TRY_CAST(f[5] AS DECIMAL(38,2)) AS amount, f[6] AS payment
    FROM purchase_fields
    WHERE len(f) = 6 AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?')
)
"""

READ_PURCHASE_RECORDS_SQL = f"WITH {VALID_PURCHASES_CTE} SELECT * FROM valid_purchases"

PURCHASE_LINE_REJECTS_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT line_no, value,
       CASE WHEN len(f) <> 6 THEN 'field_count' ELSE 'amount' END AS reason
FROM purchase_fields
WHERE len(f) <> 6 OR NOT regexp_full_match(f[5], '-?[0-9]+(\\.[0-9]{{1,2}})?')
"""

SALES_BY_CATEGORY_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT category, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM valid_purchases GROUP BY category
"""

HIGHEST_SALE_PER_STORE_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT store, TRY_CAST(max(amount) AS DECIMAL(18,2)) AS highest FROM valid_purchases GROUP BY store
"""

HIGHEST_SALE_PER_STORE_FLOORED_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT store, TRY_CAST(greatest(max(amount), 0) AS DECIMAL(18,2)) AS highest
FROM valid_purchases GROUP BY store
"""

SALES_TOTALS_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM valid_purchases
"""

AVERAGE_SALE_BY_WEEKDAY_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average
FROM valid_purchases WHERE sale_date IS NOT NULL GROUP BY 1
"""

AVERAGE_SALE_BY_WEEKDAY_AS_WRITTEN_SQL = f"""
WITH {VALID_PURCHASES_CTE},
moved AS (
    SELECT CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH
                + (day(sale_date) - 1) * INTERVAL 1 DAY AS DATE) AS d,
           trunc(amount) AS whole
    FROM valid_purchases WHERE sale_date IS NOT NULL
)
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS weekday, CAST(sum(whole) AS DOUBLE) / count(*) AS average
FROM moved GROUP BY 1
"""

SALES_BY_STORE_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT store, count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM valid_purchases GROUP BY store
"""

SALES_BY_PAYMENT_METHOD_SQL = rf"""
WITH {VALID_PURCHASES_CTE}
SELECT regexp_replace(payment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payment,
       count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM valid_purchases GROUP BY 1
"""

DAILY_SALES_BY_STORE_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT store, sale_date, count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM valid_purchases WHERE sale_date IS NOT NULL GROUP BY store, sale_date
"""

CATEGORY_SHARE_OF_SALES_SQL = f"""
WITH {VALID_PURCHASES_CTE},
per_category AS (SELECT category, sum(amount) AS total FROM valid_purchases GROUP BY category),
grand AS (SELECT sum(total) AS g FROM per_category)
SELECT category, CAST(total AS DECIMAL(28,2)) AS total,
       CASE WHEN g <> 0 THEN CAST(total AS DOUBLE) / CAST(g AS DOUBLE) END AS share
FROM per_category, grand
"""

TOP_STORES_BY_SALES_SQL = f"""
WITH {VALID_PURCHASES_CTE},
per_store AS (SELECT store, sum(amount) AS total FROM valid_purchases GROUP BY store),
ranked AS (SELECT row_number() OVER (ORDER BY total DESC, store ASC) AS rank, store, total FROM per_store)
SELECT CAST(rank AS INTEGER) AS rank, store, CAST(total AS DECIMAL(28,2)) AS total
FROM ranked WHERE rank <= 10
"""

WEEKDAY_AVERAGE_BY_CATEGORY_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT category, CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday, count(*) AS n_sales,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average
FROM valid_purchases WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n_sales,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM valid_purchases WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

SALES_ROLLUP_STORE_CATEGORY_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT store, category, count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM valid_purchases GROUP BY ROLLUP (store, category)
"""

PURCHASES_TEXT_EXPORT_SQL = f"""
WITH {VALID_PURCHASES_CTE}
SELECT concat_ws(chr(9), coalesce(strftime(sale_date, '%Y-%m-%d'), ''), sale_time, store, category,
                 CAST(amount AS VARCHAR), payment) AS line
FROM valid_purchases
"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH {VALID_PURCHASES_CTE},
daily AS (
    SELECT store, sale_date AS day, sum(amount) AS total FROM valid_purchases WHERE sale_date IS NOT NULL GROUP BY 1, 2
),
compared AS (
    SELECT store, day, total, count(*) OVER w AS n, min(total) OVER w AS least, max(total) OVER w AS most,
           avg(CAST(total AS DOUBLE)) OVER w AS usual, stddev_pop(CAST(total AS DOUBLE)) OVER w AS spread
    FROM daily WINDOW w AS (PARTITION BY store ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store, day, CAST(total AS DECIMAL(28,2)) AS total, usual, (CAST(total AS DOUBLE) - usual) / spread AS deviation
FROM compared WHERE n = 28 AND least <> most AND abs((CAST(total AS DOUBLE) - usual) / spread) > 3
"""
