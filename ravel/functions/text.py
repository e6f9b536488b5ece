"""Column expressions for splitting, trimming and tokenizing text.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation on the executors; nothing calls Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a classic ``String.trim`` removes
# from both ends of a string. Spark's one-argument ``trim`` removes spaces only.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Word delimiters of the word-count and inverted-index jobs: tab, line feed,
# carriage return, space and the punctuation . , ! ? : ; " ( ) < > [ ] # $ = / -
WORD_DELIMITERS = r'[\t\n\r .,!?:;"()<>\[\]#$=/-]+'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, delimiter: str) -> Column:
    """Split ``text`` on the single character ``delimiter`` and drop trailing empty pieces.

    This is the splitting rule of line-oriented record formats: ``a\\tb\\t\\t``
    has two fields, while an empty field in the middle or at the start is kept.
    Spark's ``split`` keeps trailing empties, so trailing delimiters are
    trimmed first (a plain character trim, no regular expression).
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    stripped = F.rtrim(_col(text), F.lit(delimiter))
    return F.split(stripped, "\\" + delimiter if delimiter in ".$|()[]{}^?*+\\" else delimiter)


def trim_control(text: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends of ``text``."""
    return F.trim(_col(text), F.lit(CONTROL_AND_SPACE))


def words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``, one element per occurrence.

    The text is split on runs of :data:`WORD_DELIMITERS`, empty pieces are
    dropped, each piece is trimmed of characters up to U+0020 and lower-cased.
    A piece made only of such characters becomes the empty word and is kept.
    A null text gives a null array, which explodes to no rows.
    """
    pieces = F.filter(F.split(_col(text), WORD_DELIMITERS), lambda p: p != F.lit(""))
    return F.transform(pieces, lambda p: F.lower(trim_control(p)))


def code_points(text: Column | str) -> Column:
    """Length of ``text`` in Unicode code points (an emoji counts one)."""
    return F.length(_col(text))


def distinct_estimate(col: Column | str, lg_config_k: int = 14) -> Column:
    """Aggregate: estimated number of distinct non-null values of ``col``, as bigint.

    Builds a DataSketches HLL sketch (``hll_sketch_agg``) of at most
    ``2**lg_config_k`` buckets. The sketch is unioned with itself before the
    estimate: a union always estimates from the final bucket values, which are
    the same however the rows were split across tasks, while an un-merged
    sketch would use an estimator that depends on the order rows arrived in.
    """
    sketch = F.hll_sketch_agg(_col(col), lg_config_k)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("bigint")
