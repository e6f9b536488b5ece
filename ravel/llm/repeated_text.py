"""Remove text that occurs twice: every byte covered by a 200-byte string found elsewhere too.

Sorting all suffixes would move far more data than the texts hold, so the sort is kept
for the places where repeated text begins and ends:

1.  Anchors. In every 200-byte string the 88-byte piece with the smallest hash is its
    anchor, wherever the string occurs. An anchor's context is the stretch
    of all the strings anchored there. Pieces that occur once rule out all their strings,
    contexts that occur twice settle them as repeated. What remains are contexts that
    share a piece with a different one.
2.  Sorted runs. The strings of those contexts become suffixes that start at the anchor:
    first the string's bytes from the anchor on, then those before it, backwards. Each task
    sorts its suffixes, drops the equal ones that it has settled itself and writes each
    suffix without the prefix it shares with the one before (front coding).
3.  Merge. The runs are dealt out by ranges of suffixes and merged by a tree of losers that
    keeps the length of the prefix each loser shares with its winner, so
    no prefix known to be shared is compared again. Equal neighbours are repeated strings.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ravel.llm.decontamination import merged
from ravel.llm.hashing import StretchHashes
from ravel.session import new_shared_folder

LENGTH = 200
PIECE = 88
RUN = 150_000  # suffixes in a sorted run
RANGE = 600_000  # suffixes in a range, roughly
SAMPLE = 2_000  # contexts that set the borders of the ranges
_PLACE_BITS = np.uint64(28)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: place, first and last start of the strings anchored there, piece and context hash."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    hashes = StretchHashes(data)
    at = np.arange(len(data) - PIECE + 1)
    pieces = hashes.of(at, at + PIECE)
    # The hash above, the place below: the minimum is the leftmost of the smallest.
    ranked = (pieces >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    place = (_sliding_minimum(ranked, LENGTH - PIECE + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    last = np.r_[first[1:], len(place)] - 1
    place = place[first]
    context = hashes.of(first, last + LENGTH) + (place - first).astype(np.uint64)
    return place, first, last, pieces[place].view(np.int64), context.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima to both sides of block borders."""
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def suffixes(context: bytes, anchor: int) -> list[bytes]:
    """The context's strings, as the bytes from the anchor on, those before it backwards, and their number."""
    backwards = context[:anchor][::-1]
    low = anchor - (len(context) - LENGTH)
    return [
        context[anchor : anchor - before + LENGTH] + backwards[:before] + bytes([before])
        for before in range(low, anchor + 1)
    ]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which the first ``known`` bytes need no comparison."""
    low, high = known, min(len(a), len(b))
    step = 1
    while low < high:
        to = min(low + step, high)
        if a[low:to] == b[low:to]:
            low, step = to, step * 2
        elif step == 1:
            return low
        else:
            high, step = to - 1 if to - low > 1 else low, 1
    return low


def front_coded(sorted_suffixes: list[bytes], refs: list[int]) -> bytes:
    """A run as the count, shared prefix lengths, references and what is left of each suffix."""
    rows = np.frombuffer(b"".join(sorted_suffixes), np.uint8).reshape(-1, LENGTH + 1)
    differ = rows[1:] != rows[:-1]
    shared = np.r_[0, np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH + 1)].astype(np.uint8)
    rest = b"".join(s[n:] for s, n in zip(sorted_suffixes, shared.tolist()))
    head = len(shared).to_bytes(4, "little")
    return zstandard.compress(head + shared.tobytes() + np.array(refs, np.int64).tobytes() + rest, 1)


def decoded(block: bytes) -> Iterator[tuple[int, bytes, int]]:
    """(prefix shared with the one before, suffix, reference) of a front-coded run, one by one."""
    data = zstandard.decompress(block)
    count = int.from_bytes(data[:4], "little")
    refs = np.frombuffer(data, np.int64, count, 4 + count).tolist()
    at, suffix = 4 + 9 * count, b""
    for shared, ref in zip(data[4 : 4 + count], refs):
        to = at + LENGTH + 1 - shared
        suffix = suffix[:shared] + data[at:to]
        at = to
        yield shared, suffix, ref


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs; gives (prefix shared with the one before, suffix, reference) in order.

    Inner nodes 1 to n-1 of a tournament hold the loser of their match. A loser's
    shared prefix is the one with its winner. The next winner comes up the path of the last
    one, and all losers there lost to it; so of two candidates the one that shares
    more with the last winner is smaller, and only on a tie are bytes compared, from there on.
    """
    n = len(runs)
    done = (-1, b"", 0)
    heads = [next(run, done) for run in runs]
    tree = [-1] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's head notes what it shares with the winner."""
        (x, p, _), (y, q, _) = heads[a], heads[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        same = shared_prefix(p, q, x)
        winner, loser = (a, b) if p[same:] <= q[same:] else (b, a)
        heads[loser] = (same, *heads[loser][1:])
        return winner, loser

    def first_round(node: int) -> int:
        if node >= n:
            return node - n
        winner, tree[node] = play(first_round(2 * node), first_round(2 * node + 1))
        return winner

    winner = first_round(1) if n > 1 else 0
    while heads[winner][0] >= 0:
        yield heads[winner]
        heads[winner] = next(runs[winner], done)
        node = (winner + n) // 2
        while node:
            winner, tree[node] = play(winner, tree[node])
            node //= 2


def _with_row(documents: DataFrame) -> DataFrame:
    """``doc_id, text, row``; the hash ``row`` tells rows apart also when ids repeat or are null."""
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def _find_anchors(rows: DataFrame) -> DataFrame:
    """``row, place, reach, piece, context`` of all anchors.

    ``reach`` is 256 times how far before the anchor its first string starts, plus the same of its last.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                place, first, last, piece, context = anchors(np.frombuffer((text.as_py() or "").encode(), np.uint8))
                reach = (place - first) * 256 + place - last
                parts.append((np.full(len(place), row), place, reach, piece, context))
            if parts:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)]
                columns[1:3] = [c.cast(pa.int32()) for c in columns[1:3]]
                yield pa.RecordBatch.from_arrays(columns, ["row", "place", "reach", "piece", "context"])

    schema = "row bigint, place int, reach int, piece bigint, context bigint"
    return rows.select("row", "text").mapInArrow(find, schema)


def _make_runs(texts: DataFrame, borders: list[bytes]) -> DataFrame:
    """Sorted runs of the suffixes of the given places: ``range, block``; a negative range holds settled ones.

    ``texts`` has ``text`` and ``places``, the anchors whose contexts are wanted.
    """

    def cut(held: list[tuple[bytes, int]]) -> Iterator[tuple[int, bytes]]:
        held.sort()
        kept: list[tuple[bytes, int]] = []
        settled: set[tuple[int, int]] = set()
        for suffix, ref in held:
            if kept and kept[-1][0] == suffix:
                settled |= {(kept[-1][1], suffix[-1]), (ref, suffix[-1])}
            else:
                kept.append((suffix, ref))
        if settled:
            yield -1 - (kept[0][1] % 1024), np.array(sorted(settled), np.int64).tobytes()
        keys = [suffix for suffix, _ in kept]
        start = 0
        while start < len(keys):
            part = bisect_right(borders, keys[start])
            end = bisect_right(keys, borders[part], start) if part < len(borders) else len(keys)
            if part < len(borders) and end > start and keys[end - 1] == borders[part]:
                end -= 1  # a border belongs to the range above it
            yield part, front_coded(keys[start:end], [ref for _, ref in kept[start:end]])
            start = end

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int]] = []
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places")):
                for context, anchor, ref in contexts(text.as_py(), places.as_py()):
                    held += [(s, ref) for s in suffixes(context, anchor)]
                    if len(held) >= RUN:
                        yield _blocks(cut(held))
                        held = []
        yield _blocks(cut(held))

    return texts.select("text", "places").mapInArrow(make, "range int, block binary")


def _blocks(rows: Iterator[tuple[int, bytes]]) -> pa.RecordBatch:
    rows = list(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([r for r, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], ["range", "block"]
    )


def contexts(text: str, wanted: list[dict]) -> Iterator[tuple[bytes, int, int]]:
    """(context, position of the anchor in it, context hash) of the wanted anchors."""
    data = text.encode()
    for anchor in wanted:
        before, after = divmod(anchor["reach"], 256)
        place = anchor["place"]
        yield data[place - before : place - after + LENGTH], before, anchor["context"]


def _merge_ranges(runs: DataFrame, ranges: int) -> DataFrame:
    """Repeated strings as ``context, before``: a context and how far before its anchor they start."""

    def repeated(blocks: list[bytes]) -> Iterator[tuple[int, int]]:
        last, told = None, True
        for _, suffix, ref in merge_runs([decoded(b) for b in blocks]):
            if last and last[0] == suffix:
                if not told:
                    yield last[1], suffix[-1]
                yield ref, suffix[-1]
                told = True
            else:
                told = False
            last = (suffix, ref)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = None, []
        for batch in batches:
            for number, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number < 0:
                    yield _starts(np.frombuffer(block, np.int64).reshape(-1, 2))
                    continue
                if number != part and blocks:
                    yield _starts(np.array(list(repeated(blocks)), np.int64).reshape(-1, 2))
                    blocks = []
                part = number
                blocks.append(block)
        if blocks:
            yield _starts(np.array(list(repeated(blocks)), np.int64).reshape(-1, 2))

    dealt = runs.repartition(ranges, "range").sortWithinPartitions("range")
    return dealt.mapInArrow(merge, "context bigint, before int")


def _starts(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(pairs[:, 0], pa.int64()), pa.array(pairs[:, 1], pa.int32())], ["context", "before"]
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read from there."""
    folder = new_shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text, spans``: the byte ranges [start, end) of each text that occur elsewhere too.

    A byte is in a span when a string of ``LENGTH`` bytes around it also starts at another place,
    in the same text or another. Spans are in order and apart from each other. Texts are UTF-8
    bytes; null and short texts have no spans. Repeated rows are copies of each other.
    """
    rows = _with_row(documents)
    same_piece = Window.partitionBy("piece")
    found = (
        _find_anchors(rows)
        .withColumn("n", F.count("*").over(same_piece))
        .withColumn("differ", F.min("context").over(same_piece) != F.max("context").over(same_piece))
    )
    shared = _stored(found.where("n > 1").select("row", "place", "reach", "context", "differ"), "anchors")
    examples = shared.where("differ").groupBy("context").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "place", "reach")).alias("at")
    )
    examples = _stored(examples.select("context", "n", "at.*"), "contexts")
    anchor = F.struct("place", "reach", "context")
    by_row = rows.repartition("row")
    places = examples.groupBy("row").agg(F.collect_list(anchor).alias("places"))
    sample = examples.orderBy(F.xxhash64("context")).limit(SAMPLE).groupBy("row").agg(F.collect_list(anchor).alias("places"))
    keys = sorted(
        s
        for r in rows.join(F.broadcast(sample), "row").dropDuplicates(["row"]).select("text", "places").toLocalIterator()
        for context, anchor, _ in contexts(r.text, r.places)
        for s in suffixes(context, anchor)[::8]
    )
    ranges = max(1, examples.count() * 70 // RANGE)
    borders = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    starts = _merge_ranges(_make_runs(by_row.join(places, "row"), borders), ranges)
    partly = starts.groupBy("context").agg(F.min("before").alias("low"), F.max("before").alias("high"))
    # A context that occurs twice is repeated as a whole.
    whole = examples.where("n > 1").select("context", F.lit(True).alias("whole"))
    judged = shared.join(partly, "context", "left").join(whole, "context", "left")
    judged = judged.where(~F.col("differ") | F.col("whole") | F.col("low").isNotNull())
    full = ~F.col("differ") | F.coalesce("whole", F.lit(False))
    earliest = F.when(full, F.floor(F.col("reach") / 256)).otherwise(F.col("high"))
    latest = F.when(full, F.col("reach") % 256).otherwise(F.col("low"))
    span = F.array(F.col("place") - earliest, F.col("place") - latest + LENGTH)
    spans = judged.groupBy("row").agg(F.collect_list(span).alias("found"))
    return _as_spans(by_row.join(spans, "row", "left"))


def _as_spans(texts: DataFrame) -> DataFrame:
    """Merge the spans found at the anchors of each text."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merged(found or []) for found in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "text", "spans"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "found").mapInArrow(
        spread, f"doc_id {id_type}, text string, spans array<array<bigint>>"
    )


def kept_bytes(text: str | None, spans: list[list[int]]) -> bytes:
    data, kept, at = (text or "").encode(), [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def removal_digests(spans: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of what :func:`repeated_spans` gives."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_py() or ""
                kept = kept_bytes(data, found)
                removed = sum(end - start for start, end in found)
                rows.append((len(kept) + removed, removed, len(found), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    id_type = spans.schema["doc_id"].dataType.simpleString()
    return spans.mapInArrow(
        measure, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
