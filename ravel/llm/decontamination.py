"""Find and remove passages of benchmark items in documents.

All items together form one suffix automaton over words: following a document's
words through it gives, at every word, the longest run that ends there and occurs
in some item. A run of ``window`` words is a hit, and so is a whole item that is shorter.
The automaton is sent to every task; a large set of items is cut into blocks of
bounded size, whose automata see the documents one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters (lower-cased), digits and all bytes of non-ASCII characters make words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_RUN = re.compile(rb"[^ ]+")
BLOCK_WORDS = 1_000_000


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and a space for each byte outside words; positions stay."""
    return (text or "").encode().translate(_WORD_BYTES)


class ItemAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.ids: list[str] = []
        self._sequences: list[list[bytes]] = []

    def add(self, item_id: str, words: list[bytes]) -> None:
        self.ids.append(item_id)
        self._sequences.append(words)
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, longest: int, link: int, moves: dict[bytes, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.moves) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of exactly ``parent``'s longest run plus ``word``."""
        target = self.moves[parent][word]
        if self.longest[target] == self.longest[parent] + 1:
            return target
        copy = self._state(self.longest[parent] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = copy
        while parent >= 0 and self.moves[parent].get(word) == target:
            self.moves[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:  # an earlier item goes on alike
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.moves[at]:
            self.moves[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def finish(self) -> ItemAutomaton:
        """Note per state which windows end there, and of which items."""
        n = len(self.moves)
        self.window_state = [-1] * n
        self.items: list[set[int]] = [set() for _ in range(n)]
        short: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for number, words in enumerate(self._sequences):
            if 0 < len(words) < self.window:
                state = 0
                for word in words:
                    state = self.moves[state][word]
                short[state].append((len(words), number))
        #: Whole short items that end any run of the state, as (length, item).
        self.short: list[tuple[tuple[int, int], ...]] = [()] * n
        self.least = [1 << 60] * n
        for state in sorted(range(1, n), key=self.longest.__getitem__):
            link = self.link[state]
            if self.longest[state] >= self.window:
                self.window_state[state] = state if self.longest[link] < self.window else self.window_state[link]
            self.short[state] = self.short[link] + tuple(short[state])
            lengths = [length for length, _ in self.short[state]]
            self.least[state] = min([*lengths, self.window if self.longest[state] >= self.window else 1 << 60])
        for number, words in enumerate(self._sequences):
            state = 0
            for position, word in enumerate(words, 1):
                state = self.moves[state][word]
                if position >= self.window:
                    self.items[self.window_state[state]].add(number)
        self._sequences = []
        return self

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit runs of words as [start, end), merged, and the ids of the items they come from."""
        moves, link, longest, least = self.moves, self.link, self.longest, self.least
        runs: list[list[int]] = []
        found: set[int] = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            to = moves[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = moves[state].get(word)
                if to is None:
                    length = 0
                    continue
                length = longest[state]
            state = to
            length += 1
            if length < least[state]:
                continue
            covered = 0
            if length >= self.window:
                covered = length
                found |= self.items[self.window_state[state]]
            for n, number in self.short[state]:
                if n <= length:
                    covered = max(covered, n)
                    found.add(number)
            start = end - covered
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append([start, end])
        return runs, {self.ids[i] for i in found}


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """One automaton for every ``BLOCK_WORDS`` words of items, built one at a time."""
    automaton, held = ItemAutomaton(window), 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").toLocalIterator():
        words = normalised(row[1]).split()
        automaton.add(row[0], words)
        held += len(words)
        if held >= BLOCK_WORDS:
            yield automaton.finish()
            automaton, held = ItemAutomaton(window), 0
    yield automaton.finish()


_FOUND = pa.struct([("runs", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string())), ("n_words", pa.int64())])


def find_passages(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` plus ``found``: struct of hit ``runs`` of words, ``items`` and ``n_words``.

    ``documents`` needs ``text``; ``items`` has ``item_id`` and ``text``. Words are letters,
    digits and non-ASCII characters, A-Z lower-cased. A hit run is [start, end) in
    words. Ids are given as strings, each once; a null id counts as ``null``. Null and
    empty texts have no words and hit nothing. A column named ``found`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.withColumn(
        "found", F.lit(None).cast("struct<runs:array<array<int>>,items:array<string>,n_words:bigint>")
    )
    schema = rows.schema
    for automaton in _automata(items, window):
        shared = context.broadcast(automaton)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                at = batch.schema.get_field_index("found")
                results = []
                for text, before in zip(batch.column("text"), batch.column(at)):
                    words = normalised(text.as_py()).split()
                    runs, ids = automaton.search(words)
                    if (before := before.as_py()) is not None:
                        runs, ids = merged(runs + before["runs"]), ids | set(before["items"])
                    results.append({"runs": runs, "items": sorted(ids), "n_words": len(words)})
                columns = batch.columns
                columns[at] = pa.array(results, _FOUND)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        rows = rows.mapInArrow(search, schema)
    return rows


def merged(runs: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching runs joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_words(text: str, runs: list[list[int]]) -> str:
    """``text`` without the given runs of words and what stands between their words."""
    spans = [m.span() for m in _RUN.finditer(normalised(text))]
    data, kept, at = text.encode(), [], 0
    for start, end in runs:
        kept.append(data[at : spans[start][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def hit_words(runs: str) -> Column:
    """Number of words in an array of runs."""
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + F.get(run, F.lit(1)) - F.get(run, F.lit(0)))


def remove_passages(
    documents: DataFrame, items: DataFrame, window: int = 10, max_run: int = 0, max_coverage: float = 0.5
) -> DataFrame:
    """``documents`` without benchmark passages, in the same columns.

    Hit runs of more than ``max_run`` words are cut out of the text. A document of whose
    words more than ``max_coverage`` are hit is dropped. Other rows stay as they are.
    """
    others = [c for c in documents.columns if c != "text"]  # kept in one column, so that no name clashes
    rest = (F.struct(*[documents[c] for c in others]) if others else F.lit(0)).alias("rest")
    found = find_passages(documents.select("text", rest), items, window)
    kept = found.where(hit_words("found.runs") <= max_coverage * F.col("found.n_words"))
    schema = kept.select("text", "rest").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, result in enumerate(batch.column("found")):
                if runs := [r for r in result["runs"].as_py() if r[1] - r[0] > max_run]:
                    texts[i] = without_words(texts[i], runs)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    cleaned = kept.mapInArrow(cut, schema)
    return cleaned.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in documents.columns])
