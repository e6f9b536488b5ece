"""Scalar column expressions shared by the sources and operators."""

from ravel.functions.parse import (
    clf_event_time,
    clf_host,
    clf_stamp_time,
    first_bracket_group,
    hour_of_day,
    instant_to_utc_wall,
    is_decimal_numeral,
    leading_date,
    strict_date,
    to_amount,
    utc_wall_to_instant,
)
from ravel.functions.text import (
    code_points,
    split_dropping_trailing,
    trim_control,
    words,
)

__all__ = [
    "clf_event_time",
    "clf_host",
    "clf_stamp_time",
    "first_bracket_group",
    "code_points",
    "hour_of_day",
    "instant_to_utc_wall",
    "is_decimal_numeral",
    "leading_date",
    "split_dropping_trailing",
    "strict_date",
    "to_amount",
    "trim_control",
    "utc_wall_to_instant",
    "words",
]
