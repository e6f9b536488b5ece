"""Incremental jobs: running totals, event-time windows and deadlines over arriving files."""

from ravel.streaming.jobs import (
    compact_running_table,
    read_running_table,
    read_window_counts,
    start_stream_requests_per_minute,
    start_stream_requests_per_page,
    start_stream_sales_by_store,
)
from ravel.streaming.sources import LINE_SCHEMA, line_stream

__all__ = [
    "LINE_SCHEMA",
    "compact_running_table",
    "line_stream",
    "read_running_table",
    "read_window_counts",
    "start_stream_requests_per_minute",
    "start_stream_requests_per_page",
    "start_stream_sales_by_store",
]
