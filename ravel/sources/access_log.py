"""Web server access-log lines.

A line is a valid request when splitting it on ``"`` (dropping trailing empty
pieces) gives exactly three pieces and the middle piece, split on single
spaces the same way, gives exactly three: method, page and protocol, kept as
written. A line that carries a quoted referrer or user agent has more pieces
and is therefore not a request here. Parsing is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravel.functions.parse import clf_host, clf_size, clf_stamp_time, clf_status, first_bracket_group
from ravel.functions.text import split_dropping_trailing

REQUEST_COLUMNS = ["line_no", "method", "page", "protocol"]


def classify_access_log(lines: DataFrame) -> DataFrame:
    """Every line with ``valid``, its request ``words`` and its time ``stamp`` text.

    The pieces, then their parts, are computed in a one-element ``explode``: a generator's output
    is an attribute the optimizer cannot copy into a pushed-down filter, so each
    line is split and searched once, whatever reads the results.
    """
    pieces = F.col("_pieces")
    parts = F.struct(
        F.size(pieces).alias("n_pieces"),
        split_dropping_trailing(F.get(pieces, 1), " ").alias("words"),
        first_bracket_group(F.col("value")).alias("stamp"),
        F.get(pieces, 2).alias("response"),
    )
    split = lines.select(*lines.columns, F.explode(F.array(split_dropping_trailing(F.col("value"), '"'))).alias("_pieces"))
    once = split.select(*lines.columns, F.explode(F.array(parts)).alias("_p"))
    valid = (F.col("_p.n_pieces") == 3) & (F.coalesce(F.size("_p.words"), F.lit(-1)) == 3)
    return once.select(
        *lines.columns,
        valid.alias("valid"),
        F.col("_p.words").alias("words"),
        F.col("_p.stamp").alias("stamp"),
        F.col("_p.response").alias("response"),
    )


def valid_requests(
    lines: DataFrame, with_time: bool = False, with_host: bool = False, with_response: bool = False
) -> DataFrame:
    """Requests of the valid lines: ``line_no`` (if present), ``method``, ``page``, ``protocol``.

    ``with_time`` adds ``event_time``, the UTC wall time of the line's stamp
    (null when it has none); ``with_host`` adds ``host``, the text before the
    first space; ``with_response`` adds ``status`` and ``size`` from the text
    after the request (see :func:`ravel.functions.parse.clf_status`).
    """
    w = F.col("words")
    keep = [F.col("line_no")] if "line_no" in lines.columns else []
    extra = []
    if with_time:
        extra.append(F.explode(F.array(clf_stamp_time(F.col("stamp")))).alias("event_time"))  # parsed once, as above
    if with_host:
        extra.append(clf_host(F.col("value")).alias("host"))
    if with_response:
        extra.append(clf_status(F.col("response")).alias("status"))
        extra.append(clf_size(F.col("response")).alias("size"))
    return (
        classify_access_log(lines)
        .where(F.col("valid"))
        .select(
            *keep,
            F.get(w, 0).alias("method"),
            F.get(w, 1).alias("page"),
            F.get(w, 2).alias("protocol"),
            *extra,
        )
    )


def request_rejects(lines: DataFrame) -> DataFrame:
    """The lines that are not valid requests, unchanged: ``line_no``, ``value``."""
    keep = ["line_no"] if "line_no" in lines.columns else []
    return classify_access_log(lines).where(~F.col("valid")).select(*keep, "value")
