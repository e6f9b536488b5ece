"""Aggregates over parsed access-log requests.

Inputs come from :func:`ravel.sources.valid_requests`. One page takes a large
share of all hits; counting plans as partial then final aggregation, so that
page costs one partial row per task, not one task holding its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ravel.functions.text import distinct_estimate
from ravel.operators.ranking import top_k


def requests_per_page(requests: DataFrame) -> DataFrame:
    """Hits per raw request target (query string included): ``page, hits``."""
    return requests.groupBy("page").agg(F.count(F.lit(1)).alias("hits"))


def top_pages(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested pages, ties by page text: ``rank, page, hits``."""
    return top_k(requests_per_page(requests), k, [F.desc("hits"), F.asc("page")], ["page", "hits"])


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Hits per UTC hour of event time: ``hour_start`` (timestamp_ntz), ``hits``.

    Needs the ``event_time`` column; requests without one are left out. The hour is
    added to the date, so no hour is lost where the session's zone changes its clocks.
    """
    timed = requests.where(F.col("event_time").isNotNull())
    start_of_day = F.to_date("event_time").cast("timestamp_ntz")
    hour = F.timestamp_add("HOUR", F.hour("event_time"), start_of_day).alias("hour_start")
    return timed.groupBy(hour).agg(F.count(F.lit(1)).alias("hits"))


def requests_per_page_per_day(requests: DataFrame) -> DataFrame:
    """Hits per page and UTC date of event time: ``page, day, hits``."""
    timed = requests.where(F.col("event_time").isNotNull())
    return timed.groupBy("page", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("hits")
    )


def status_counts_per_page(requests: DataFrame) -> DataFrame:
    """Hits per page and HTTP status: ``page, status, hits`` (status null when unreadable).

    Needs the ``status`` column of ``valid_requests(..., with_response=True)``.
    """
    return requests.groupBy("page", "status").agg(F.count(F.lit(1)).alias("hits"))


def bytes_served_per_page(requests: DataFrame) -> DataFrame:
    """Requests and total response bytes per page: ``page, hits, bytes``.

    A response without a body (``-``) counts 0 bytes; a request whose size is
    unreadable counts as a hit but adds nothing. Needs the ``size`` column.
    """
    return requests.groupBy("page").agg(
        F.count(F.lit(1)).alias("hits"), F.coalesce(F.sum("size"), F.lit(0).cast("bigint")).alias("bytes")
    )


def distinct_hosts_per_page(requests: DataFrame) -> DataFrame:
    """Exact number of distinct client hosts per page: ``page, hosts``.

    Spark plans a single distinct aggregate in two steps: (page, host) pairs
    are de-duplicated with a partial aggregate first, then counted per page.
    """
    return requests.groupBy("page").agg(F.countDistinct("host").alias("hosts"))


def approx_distinct_hosts_per_page(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct hosts per page from one HLL sketch per page: ``page, hosts``.

    The sketches are Spark's DataSketches HLL (``hll_sketch_agg``): a page with
    few hosts keeps a short list of hashed coupons, nearly exact, and only a
    busy page grows into the dense form of ``2**lg_config_k`` buckets (about
    0.8% relative standard error at 14). Sketches merge across tasks, so a
    page's traffic costs one sketch per task, not a shuffle of its hosts.
    """
    return requests.groupBy("page").agg(
        distinct_estimate("host", lg_config_k).alias("hosts")
    )


def visitor_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client: ``host, visit_start, visit_end, n_requests, entry_page, exit_page``.

    A request more than ``gap_minutes``, a divisor of 60, after the host's previous one starts a new
    visit. Needs ``line_no``, ``host`` and ``event_time``; requests without a time are left out.

    Requests of one host in the same slot of ``gap_minutes`` always belong together, so they are
    summed up first, and visits are put together from slots. A busy client costs a row per slot,
    not a sort of all its requests in one task.
    """
    slot = [F.to_date("event_time").alias("day"), F.hour("event_time").alias("hour"), F.floor(F.minute("event_time") / gap_minutes).alias("part")]
    request = F.struct("event_time", "line_no", "page")
    slots = (
        requests.where(F.col("event_time").isNotNull())
        .groupBy("host", *slot)
        .agg(F.min(request).alias("first"), F.max(request).alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("host").orderBy("day", "hour", "part")
    previous = F.lag("last.event_time").over(in_order)
    begins = F.coalesce(F.col("first.event_time") > F.timestamp_add("MINUTE", F.lit(gap_minutes), previous), F.lit(True))
    return (
        slots.withColumn("begins", begins.cast("int"))
        .withColumn("visit", F.sum("begins").over(in_order))
        .groupBy("host", "visit")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_requests"))
        .select(
            "host", F.col("first.event_time").alias("visit_start"), F.col("last.event_time").alias("visit_end"),
            "n_requests", F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page"),
        )
    )


def peak_visitors(visits: DataFrame) -> DataFrame:
    """The most clients on the site at one instant of each UTC day, and the first such instant: ``day, peak, peak_at``.

    ``visits`` has ``visit_start`` and ``visit_end``, both of which belong to the visit. A visit over midnight counts
    on both days. Starts and ends are counted per instant first, so a day is at most a row for each second that
    saw one, however many visits it had.
    """
    days = F.explode(F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))).alias("day")
    parts = visits.select("visit_start", "visit_end", days).withColumn("midnight", F.col("day").cast("timestamp_ntz"))
    starts = parts.select("day", F.greatest("visit_start", "midnight").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("ended"))
    ends = parts.where(F.to_date("visit_end") == F.col("day")).select("day", F.col("visit_end").alias("at"), F.lit(0).alias("began"), F.lit(1).alias("ended"))
    instants = starts.unionByName(ends).groupBy("day", "at").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    upto = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = F.sum(F.col("began") - F.col("ended")).over(upto) + F.col("ended")  # who leaves at this instant is still there
    counted = instants.select("day", "at", present.alias("present"))
    of_day = counted.withColumn("peak", F.max("present").over(Window.partitionBy("day")))
    return of_day.where("present = peak").groupBy("day", "peak").agg(F.min("at").alias("peak_at"))
