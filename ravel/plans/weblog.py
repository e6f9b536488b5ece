"""Access-log jobs: read log lines, keep the valid requests, aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravel.operators import weblog as ops
from ravel.plans.tables import Tables, access_log_lines, requests
from ravel.sources.access_log import request_rejects


def read_access_log(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Method, page and protocol of every valid request line."""
    return requests(spark, tables)


def access_log_rejects(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Quarantine: lines that are not valid requests, unchanged."""
    return request_rejects(access_log_lines(spark, tables))


def requests_per_page(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.requests_per_page(requests(spark, tables))


def top_pages(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.top_pages(requests(spark, tables))


def requests_per_hour(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.requests_per_hour(requests(spark, tables, with_time=True))


def requests_per_page_per_day(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.requests_per_page_per_day(requests(spark, tables, with_time=True))


def status_counts_per_page(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.status_counts_per_page(requests(spark, tables, with_response=True))


def bytes_served_per_page(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.bytes_served_per_page(requests(spark, tables, with_response=True))


def distinct_hosts_per_page(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.distinct_hosts_per_page(requests(spark, tables, with_host=True))


def approx_distinct_hosts_per_page(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.approx_distinct_hosts_per_page(requests(spark, tables, with_host=True))


def visitor_sessions(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.visitor_sessions(requests(spark, tables, with_time=True, with_host=True))


def peak_visitors(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.peak_visitors(visitor_sessions(spark, tables))


# Reference SQL (DuckDB dialect) over the raw ``access_log_lines`` table, stating
# independently what each job returns; the tests compare the jobs with it.

VALID_REQUESTS_CTE = r"""
request_pieces AS (
    SELECT line_no, value, string_split(regexp_replace(value, '"+$', ''), '"') AS q
    FROM access_log_lines
),
request_words AS (
    SELECT line_no, value,
           CASE WHEN len(q) = 3 THEN string_split(regexp_replace(q[2], ' +$', ''), ' ') END AS w,
           CASE WHEN len(q) = 3 THEN string_split(trim(q[3], ' '), ' ') END AS r
    FROM request_pieces
),
valid_requests AS (
    SELECT line_no, value, w[1] AS method, w[2] AS page, w[3] AS protocol,
           split_part(value, ' ', 1) AS host, r
    FROM request_words WHERE len(w) = 3
),
responses AS (
    SELECT *,
           CASE WHEN regexp_full_match(r[1], '[0-9]{3}') THEN CAST(r[1] AS INTEGER) END AS status,
           CASE WHEN r[2] = '-' THEN CAST(0 AS BIGINT)
                WHEN regexp_full_match(r[2], '[0-9]{1,18}') THEN CAST(r[2] AS BIGINT) END AS size
    FROM valid_requests
),
timed_requests AS (
    SELECT *,
           CAST(try_strptime(substr(stamp, 1, 20), '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP)
             - (CASE WHEN substr(stamp, 22, 1) = '-' THEN -1 ELSE 1 END
                * (CAST(substr(stamp, 23, 2) AS INTEGER) * 60 + CAST(substr(stamp, 25, 2) AS INTEGER)))
               * INTERVAL 1 MINUTE AS event_time
    FROM (SELECT *, regexp_extract(value, '\[([^\]]*)\]', 1) AS stamp FROM valid_requests) s
    WHERE regexp_full_match(stamp,
        '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-]([01][0-9]|2[0-3])[0-5][0-9]')
)
"""

READ_ACCESS_LOG_SQL = f"WITH {VALID_REQUESTS_CTE} SELECT line_no, method, page, protocol FROM valid_requests"

STATUS_COUNTS_PER_PAGE_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT page, status, count(*) AS hits FROM responses GROUP BY page, status
"""

BYTES_SERVED_PER_PAGE_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT page, count(*) AS hits, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM responses GROUP BY page
"""

ACCESS_LOG_REJECTS_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT line_no, value FROM access_log_lines
WHERE line_no NOT IN (SELECT line_no FROM valid_requests)
"""

REQUESTS_PER_PAGE_SQL = f"WITH {VALID_REQUESTS_CTE} SELECT page, count(*) AS hits FROM valid_requests GROUP BY page"

TOP_PAGES_SQL = f"""
WITH {VALID_REQUESTS_CTE},
hits AS (SELECT page, count(*) AS hits FROM valid_requests GROUP BY page),
ranked AS (SELECT row_number() OVER (ORDER BY hits DESC, page ASC) AS rank, page, hits FROM hits)
SELECT CAST(rank AS INTEGER) AS rank, page, hits FROM ranked WHERE rank <= 10
"""

REQUESTS_PER_HOUR_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS hits
FROM timed_requests WHERE event_time IS NOT NULL GROUP BY 1
"""

REQUESTS_PER_PAGE_PER_DAY_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT page, CAST(event_time AS DATE) AS day, count(*) AS hits
FROM timed_requests WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_HOSTS_PER_PAGE_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT page, count(DISTINCT host) AS hosts FROM valid_requests GROUP BY page
"""

VISITOR_SESSIONS_SQL = f"""
WITH {VALID_REQUESTS_CTE},
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS begins
    FROM timed_requests WHERE event_time IS NOT NULL
    WINDOW w AS (PARTITION BY host ORDER BY event_time, line_no)
),
numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time, line_no) AS visit FROM marked
)
SELECT host, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS n_requests,
       first(page ORDER BY event_time, line_no) AS entry_page, last(page ORDER BY event_time, line_no) AS exit_page
FROM numbered GROUP BY host, visit
"""

PEAK_VISITORS_SQL = f"""
WITH visits AS ({VISITOR_SESSIONS_SQL}),
instants AS (
    SELECT DISTINCT visit_start AS instant FROM visits
    UNION SELECT unnest(generate_series(date_trunc('day', visit_start) + INTERVAL 1 DAY, visit_end, INTERVAL 1 DAY)) FROM visits
),
present AS (
    SELECT instant, count(*) AS n FROM instants JOIN visits ON instant BETWEEN visit_start AND visit_end GROUP BY instant
)
SELECT CAST(instant AS DATE) AS day, max(n) AS peak, first(instant ORDER BY n DESC, instant) AS peak_at FROM present GROUP BY 1
"""
