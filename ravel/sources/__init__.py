"""Readers of the raw inputs and the delimited-text sink."""

from ravel.sources.access_log import classify_access_log, request_rejects, valid_requests
from ravel.sources.forum import (
    NODE_COLUMNS,
    NODE_SCHEMA,
    USER_COLUMNS,
    USER_SCHEMA,
    drop_header,
    parse_records,
    read_forum_nodes,
    read_multiline_records,
    read_records,
    read_forum_users,
)
from ravel.sources.purchases import (
    PURCHASE_COLUMNS,
    classify_purchase_lines,
    purchase_rejects,
    purchase_text_lines,
    valid_purchases,
)
from ravel.sources.text import delimited_lines, read_lines, read_table, write_text

__all__ = [
    "NODE_COLUMNS",
    "NODE_SCHEMA",
    "PURCHASE_COLUMNS",
    "USER_COLUMNS",
    "USER_SCHEMA",
    "classify_access_log",
    "classify_purchase_lines",
    "delimited_lines",
    "drop_header",
    "parse_records",
    "purchase_rejects",
    "purchase_text_lines",
    "read_forum_nodes",
    "read_forum_users",
    "read_lines",
    "read_multiline_records",
    "read_records",
    "read_table",
    "request_rejects",
    "valid_purchases",
    "valid_requests",
    "write_text",
]
