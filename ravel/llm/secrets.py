"""Find secrets in text: fixed patterns, and strings that are news to a primed compressor.

Patterns catch assigned passwords and tokens, access keys and long hex strings.
Other secrets have no fixed shape, but they stand near words like "key" or
"auth" and cannot be predicted: a compressor that knows common identifiers and
the surrounding text still spends nearly a byte on each of their characters,
while names and paths cost it little. Such strings are reported as ``novel``.
They stand before or after the word, and keys wrapped into lines are taken whole.

A compressor counts whole bytes and has no idea of words, so that a rare name costs as much as a key.
So a string must also have unusual pairs of neighbouring characters, and a short one
must change between small letters, capitals and digits more often than names do.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE = re.compile(r"(?i:passw|secret|token|api.?key|auth|bearer|credential|private.?key|signature)", re.ASCII)
_STRING = re.compile(r"(?<!\\)[A-Za-z0-9+/_=~-]+")
_LINE_BREAK = re.compile(r"[ \t\"',+]*(?:\r?\n|\\r\\n|\\n)[ \t\"'>#*]*")  # also as written in string literals
_KEY_END = re.compile(_LINE_BREAK.pattern + "-----END")
_CLASS_CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z]{2})(?=[a-z])")
SHORTEST = 8  # characters; fewer do not tell a secret from a word
LONG = 20  # characters; from here on unusual pairs alone tell a secret from a name
SWITCH = 0.46  # bytes of information in a change of character class, which one in twelve characters of names makes
NAME_MARGIN = 0.3  # bytes per character by which rare names exceed common ones

# Names that code and configuration use often; they prime the compressor.
_IDENTIFIERS = (
    "access account address admin algorithm api application array async attribute auth authorization "
    "await backend base64 bearer boolean bucket buffer build callback certificate channel class client "
    "cluster column command config connection constant container content context controller cookie count "
    "create credentials current data database default delete description device digest directory document "
    "element email enable encoding endpoint environment error event example exception export expires field "
    "file filter float format function global group handler hash header host http https identifier import "
    "index input instance integer interface internal issuer json key language length library license list "
    "local location login manager message metadata method module name namespace network null number object "
    "option output package parameter password path permission platform plugin port prefix private process "
    "production project property protocol provider proxy public query queue read record redirect region "
    "register release remote request resource response result return role root route schema scope secret "
    "security select self server service session setting signature size source staging start state static "
    "status storage stream string subject system table target template test text thread time timeout title "
    "token type undefined update upload uri url user username util value variable vector version view "
    "webhook window worker write zone 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the fixed patterns, in code points."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return found


class Novelty:
    """Bytes of information per character of a string, given its surroundings."""

    def __init__(self, level: int = 3, around: int = 200) -> None:
        primer = zstandard.ZstdCompressionDict(
            _IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(level=level, dict_data=primer)
        self.around = around
        self.pairs = Counter(zip(_IDENTIFIERS, _IDENTIFIERS[1:]))
        self.singles = Counter(_IDENTIFIERS)

    def of_pairs(self, string: str) -> float:
        """Mean information of each character after the one before, as in common identifiers."""
        # Words read alike in capitals, and between any separators.
        plain = string.lower() if string.isupper() else re.sub("[A-Z][a-z]+", lambda m: m[0].lower(), string)
        plain = re.sub("[/_-]+", " ", plain)
        bits = 0.0
        for before, after in zip(" " + plain, plain):
            if before in " 0123456789" and after in " 0123456789":  # as in dates and numbers
                bits += 1 if after == " " else 1 + math.log2(10)
            else:
                bits -= math.log2((self.pairs[before, after] + 4 / 128) / (self.singles[before] + 4))
        return bits / 8 / len(string)

    def of(self, text: str, start: int, end: int) -> float:
        string = text[start:end]
        by_pairs = self.of_pairs(string)
        if len(string) < LONG:
            by_pairs += SWITCH * len(_CLASS_CHANGE.findall(string)) / len(string) - NAME_MARGIN
        return min(by_pairs, self.compressed(text, start, end))

    def compressed(self, text: str, start: int, end: int) -> float:
        """Marginal compressed bytes per character."""
        context = text[max(0, start - self.around) : start] + text[end : end + self.around]
        alone = len(self.compressor.compress(context.encode()))
        both = len(self.compressor.compress((context + text[start:end]).encode()))
        return (both - alone) / (end - start)


def _key_lines(text: str, strings: list[tuple[int, int]], at: int) -> range:
    """The strings that form one wrapped key with string ``at``: directly following lines of equal width.

    The last line of a key may be shorter if an end mark follows.
    """

    def width(i: int) -> int:
        return strings[i][1] - strings[i][0]

    def follows(i: int) -> bool:
        return 0 < i < len(strings) and bool(_LINE_BREAK.fullmatch(text, strings[i - 1][1], strings[i][0]))

    def ends_key(i: int) -> bool:
        return bool(_KEY_END.match(text, strings[i][1]))

    first, last = at, at
    if follows(at) and width(at) < width(at - 1) and ends_key(at):
        first -= 1
    size = width(first)
    while follows(first) and width(first - 1) == size:
        first -= 1
    while follows(last + 1) and width(last) == size and (width(last + 1) == size or width(last + 1) < size and ends_key(last + 1)):
        last += 1
    return range(first, last + 1)


def _merged(spans: list[tuple[int, str, int]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover, in order and apart from each other."""
    covered: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if covered and start < covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]))
        else:
            covered.append((start, end))
    return covered


def novel_spans(
    text: str, known: list[tuple[int, str, int]], novelty: Novelty, threshold: float, reach: int
) -> list[tuple[int, str, int]]:
    """Unpredictable strings within ``reach`` characters of a sensitive word, with all lines of a wrapped key.

    A string that holds sensitive words is judged by the parts between them. Every string is judged once, so the
    time grows with the text's length. The spans overlap neither each other nor ``known`` ones.
    """
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    if not words:
        return []
    strings = [m.span() for m in _STRING.finditer(text)]
    ends = [end for _, end in strings]
    word_starts = [start for start, _ in words]
    covered = _merged(known)
    covered_ends = [end for _, end in covered]
    found: list[tuple[int, str, int]] = []
    judged: set[int] = set()

    def is_free(start: int, end: int) -> bool:
        at = bisect_right(covered_ends, start)
        return at == len(covered) or covered[at][0] >= end

    def judge(spans: list[tuple[int, int]]) -> None:
        free = [(a, "novel", b) for a, b in spans if is_free(a, b)]
        if free and novelty.of(text, spans[0][0], spans[-1][1]) >= threshold:
            found.extend(free)

    def parts(start: int, end: int) -> Iterator[tuple[int, int]]:
        """What is left of a string between the sensitive words in it."""
        at = max(bisect_right(word_starts, start) - 1, 0)
        while at < len(words) and words[at][0] < end:
            if words[at][1] > start:
                yield start, words[at][0]
                start = words[at][1]
            at += 1
        yield start, end

    for word_start, word_end in words:
        at = bisect_left(ends, word_start - reach)
        while at < len(strings) and strings[at][0] <= word_end + reach:
            if at not in judged:
                lines = _key_lines(text, strings, at)
                if len(lines) > 1 and judged.isdisjoint(lines):
                    judge([strings[i] for i in lines])
                else:
                    lines = range(at, at + 1)
                    for a, b in parts(*strings[at]):
                        if b - a >= SHORTEST:
                            judge([(a, b)])
                judged.update(lines)
            at += 1
    return found


def find_secrets(documents: DataFrame, threshold: float = 0.7, reach: int = 64) -> DataFrame:
    """``doc_id`` and ``spans``: array of (kind, start, end), by start and then in the order of ``KINDS``.

    Positions count code points and the end is exclusive. The whole text is
    searched; a null or empty text has no spans. Each row gives one row, so
    repeated rows repeat. Strings of under 8 characters are never ``novel``. ``threshold`` is the least number of bytes of information
    per character of a ``novel`` string, ``reach`` its greatest distance from
    a sensitive word before or after it.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        order = {kind: i for i, kind in enumerate(KINDS)}
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = pattern_spans(text)
                spans = known + novel_spans(text, known, novelty, threshold, reach)
                spans.sort(key=lambda s: (s[0], order[s[1]]))
                rows.append([{"kind": k, "start": a, "end": b} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, spans_type)], ["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )
