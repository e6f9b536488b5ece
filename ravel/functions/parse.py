"""Column expressions that validate and convert raw text fields.

All conversions are total: a value that does not parse becomes null instead of
raising, so that ANSI mode never fails a whole job on one dirty line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money amount as written in purchase files: optional minus, digits, and
# optionally a point followed by one or two digits. No sign '+', no spaces.
DECIMAL_NUMERAL = r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z"

# A calendar date written yyyy-MM-dd with exactly these digit counts.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# English month abbreviations used by web server access logs, in calendar order.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Content of the time stamp group of a common-log-format line:
# dd/Mon/yyyy:HH:mm:ss followed by a space and a +hhmm or -hhmm offset whose
# hours are 00-23 and minutes 00-59. Impossible dates and times of day are
# left to the timestamp cast, which turns them into null.
CLF_STAMP = (
    r"\A([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4})"
    r":([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([01][0-9]|2[0-3])([0-5][0-9])\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_numeral(text: Column | str) -> Column:
    """True when ``text`` is a decimal numeral as defined by :data:`DECIMAL_NUMERAL`."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMERAL), F.lit(False))


def to_amount(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal value of a money amount; null unless it is a decimal numeral."""
    c = _col(text)
    return F.when(is_decimal_numeral(c), c.try_cast(f"decimal({precision},{scale})"))


def strict_date(text: Column | str) -> Column:
    """The date written ``yyyy-MM-dd`` in ``text``, or null if it is not a real date.

    ``2012-02-30``, ``2012-13-01``, ``2012/03/01`` and ``2012-3-1`` are all null.
    The shape is checked first, so the fast string-to-date cast only ever sees
    ``yyyy-MM-dd`` text and rejects impossible days itself.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def first_bracket_group(line: Column | str) -> Column:
    """Text between the first ``[`` and the next ``]``; null when there is no such pair."""
    line = _col(line)
    opened = F.instr(line, "[") > 0
    rest = F.substring(line, F.instr(line, "[") + 1, F.length(line))
    return F.when(opened & (F.instr(rest, "]") > 0), F.substring_index(rest, "]", 1))


def clf_stamp_time(stamp: Column | str) -> Column:
    """UTC wall time (``timestamp_ntz``) of access-log stamp text ``dd/Mon/yyyy:HH:mm:ss +hhmm``.

    The local time is shifted by the offset (``-hhmm`` too), so the result does
    not depend on the session time zone; text of any other shape is null. One
    regular expression checks the shape; the fields are then cut at their fixed
    positions and the wall time goes through the fast string cast. Pass a
    column (not an expression) so the stamp is computed once.
    """
    stamp = _col(stamp)

    def at(pos: int, n: int) -> Column:
        return F.substring(stamp, pos, n)

    month = ((F.instr(F.lit(MONTH_ABBREVIATIONS), at(4, 3)) + 2) / 3).cast("int")
    wall = F.concat(
        at(8, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), at(1, 2),
        F.lit(" "), at(13, 8),
    ).try_cast("timestamp_ntz")
    offset_minutes = at(23, 2).cast("int") * 60 + at(25, 2).cast("int")
    sign = F.when(at(22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    utc = F.timestamp_add("MINUTE", -sign * offset_minutes, wall)
    return F.when(stamp.rlike(CLF_STAMP), utc)


def clf_event_time(line: Column | str) -> Column:
    """UTC wall time of the first ``[...]`` group of an access-log line, or null."""
    return clf_stamp_time(first_bracket_group(line))


# The epoch as a zone-free wall time; instants and UTC wall times convert through
# microseconds since it, which keeps both directions independent of the session zone.
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_wall_to_instant(wall: Column | str) -> Column:
    """The instant (``timestamp``) whose UTC wall time is ``wall`` (``timestamp_ntz``)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(wall)))


def instant_to_utc_wall(instant: Column | str) -> Column:
    """UTC wall time (``timestamp_ntz``) of an instant (``timestamp``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))


def clf_host(line: Column | str) -> Column:
    """Client host of an access-log line: its text before the first space."""
    return F.substring_index(_col(line), " ", 1)


def _response_words(response: Column) -> Column:
    return F.split(F.trim(response, F.lit(" ")), " ")


def clf_status(response: Column | str) -> Column:
    """HTTP status of an access-log line from the text after its quoted request.

    The text, without leading and trailing spaces, is split on single spaces;
    the status is the first piece when it is three digits, otherwise null.
    """
    first = F.get(_response_words(_col(response)), 0)
    return F.when(first.rlike(r"\A[0-9]{3}\z"), first.cast("int"))


def clf_size(response: Column | str) -> Column:
    """Response size in bytes: the second piece after the request; ``-`` (no body) is 0, non-numbers null."""
    second = F.get(_response_words(_col(response)), 1)
    return F.when(second == "-", F.lit(0).cast("bigint")).when(
        second.rlike(r"\A[0-9]+\z"), second.try_cast("bigint")
    )


def hour_of_day(stamp_text: Column | str) -> Column:
    """Hour 0-23 from text ``<date> <HH>:...``; null unless it has exactly two space-separated parts."""
    parts = F.split(_col(stamp_text), " ")
    hour = F.substring_index(F.get(parts, 1), ":", 1).try_cast("int")
    return F.when((F.size(parts) == 2) & hour.between(0, 23), hour)


def leading_date(stamp_text: Column | str) -> Column:
    """Date from the first ten characters of a time stamp text, null unless a real ``yyyy-MM-dd``."""
    return strict_date(F.substring(_col(stamp_text), 1, 10))


# A point in time as forum exports write it: date, time, up to six digits of a fraction, UTC.
UTC_STAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\+00\z"


def utc_stamp_micros(stamp_text: Column | str) -> Column:
    """Microseconds since 1970 of text ``yyyy-MM-dd HH:mm:ss[.ffffff]+00``; null unless it is a real time."""
    c = _col(stamp_text)
    return F.when(c.rlike(UTC_STAMP), F.unix_micros(F.concat(c, F.lit(":00")).try_cast("timestamp")))
