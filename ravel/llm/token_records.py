"""Write documents as token ids in length-delimited binary files, with an index for random reads.

A part file is a row of records, in ascending order of document id:

    length of the data, 8 bytes | its masked checksum, 4 bytes | data | its masked checksum, 4 bytes

The data is a byte that says whether the document has an id, a byte with the width of
a token id (2 or 4), the document id in 8 bytes, and the token ids. All numbers are
little-endian and unsigned, but for the signed document id. A checksum is the
CRC-32, rotated right by 15 bits plus 0xA282EAD8, so that checksums of data holding
checksums stay sound.

The index is a Parquet table with the part, file, offset and length of every record. A task
that runs twice leaves two files; the index names only the one that counts.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<BBq"

# White space as Unicode defines it, which byte-level tokenizers split at.
_SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"  # ASCII punctuation without the apostrophe, which contractions join to letters
_CHUNK = re.compile(
    f" ?[{_LETTERS}]+(?=[{_MARKS}{_SPACE}]|$)| ?[{_MARKS}]+(?=[{_SPACE}]|$)| ?[^{_SPACE}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


_WORD = re.compile(f" ?[{_LETTERS}]+")
_LONG = 40  # characters from which a chunk is hardly met again

# Byte-level tokenizers write every byte as a visible character: itself, or the next one free from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_VISIBLE = dict(zip((b for b in range(0x100) if b not in _SHOWN), range(0x100, 0x200)))


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class _Remembered(dict):
    """Token ids by chunk. A missing one is taken from the ``older`` ones or encoded."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        self.encode, self.older = encode, older

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk) or self.encode(chunk)
        if len(chunk) <= _LONG:
            self[chunk] = ids
        return ids


class ChunkEncoder:
    """Token ids of texts, as bytes.

    A byte-level tokenizer never joins text across the start of a word or between letters
    and punctuation, so a text's ids are those of such chunks one after the other. Chunks
    met lately are remembered, unless they are long, and not encoded again; plain words go straight
    to the tokenizer's model. Texts that hold a special token, and all texts of other kinds of
    tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 200_000) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.width == 2 else "I"
        before = spec.get("pre_tokenizer") or {}
        self.by_chunk = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not (spec.get("normalizer") or spec.get("truncation") or spec.get("padding"))
        )
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.remembered = remembered
        self.known = _Remembered(self._encode, {})

    def _encode(self, text: str) -> bytes:
        if self.by_chunk and _WORD.fullmatch(text):
            shown = text.replace(" ", "\u0120") if text.isascii() else text.encode().decode("latin-1").translate(_VISIBLE)
            return array(self.code, [t.id for t in self.model.tokenize(shown)]).tobytes()
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array(self.code, encoded[0].ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_chunk or any(s in text for s in self.special):
            return self._encode(text)
        if len(self.known) > self.remembered:
            self.known = _Remembered(self._encode, dict(self.known))
        return b"".join(map(self.known.__getitem__, _CHUNK.findall(text)))


@cache
def encoder(tokenizer_file: str) -> ChunkEncoder:
    """One per worker process, so that later tasks profit from what earlier ones met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return ChunkEncoder(tokenizer_file)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def write_token_records(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write ``doc_id`` and ``text`` of all rows into the new ``folder``.

    ``end_id`` is appended to every document, so a null or empty text has one
    token. Rows are in ascending order of ``doc_id``, a null id first; rows with the same
    id stand together, ordered by text. ``tokenizer_file`` must exist on every executor.
    """
    ordered = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, name = task.partitionId(), f"part-{task.partitionId():06}-{task.taskAttemptId()}.records"
        tokens = encoder(tokenizer_file)
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        end, at = end_id.to_bytes(tokens.width, "little"), 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                index = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = tokens.encode(text.as_py() or "") + end
                    data = struct.pack(_HEAD, doc_id is not None, tokens.width, doc_id or 0) + ids
                    length = struct.pack(_LENGTH, len(data))
                    out.write(
                        length
                        + struct.pack(_CHECKSUM, masked_checksum(length))
                        + data
                        + struct.pack(_CHECKSUM, masked_checksum(data))
                    )
                    index.append((part, name, at, len(data), doc_id, len(ids) // tokens.width))
                    at += len(data) + 16
                yield pa.RecordBatch.from_pylist([dict(zip(_INDEX.names, row, strict=True)) for row in index], _INDEX)

    columns = "part int, file string, offset bigint, length bigint, doc_id bigint, n_tokens bigint"
    ordered.mapInArrow(write, columns).write.parquet(f"{folder}/index")


_INDEX = pa.schema(
    [
        ("part", pa.int32()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def read_record(source, where: str) -> tuple[int | None, np.ndarray] | None:
    """The next record of an open file as (document id, token ids); None at the end."""
    if not (length := source.read(8)):
        return None
    frame = length + source.read(4)
    if len(frame) < 12 or struct.unpack(_CHECKSUM, frame[8:])[0] != masked_checksum(length):
        raise ValueError(f"{where}: damaged record length")
    size = struct.unpack(_LENGTH, length)[0]
    data, checksum = source.read(size), source.read(4)
    if len(data) < size or len(checksum) < 4 or struct.unpack(_CHECKSUM, checksum)[0] != masked_checksum(data):
        raise ValueError(f"{where}: damaged record data")
    has_id, width, doc_id = struct.unpack_from(_HEAD, data)
    return (doc_id if has_id else None), np.frombuffer(data, f"<u{width}", offset=struct.calcsize(_HEAD))


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of tokens in all documents before; ``ids_crc32`` the CRC-32 of
    the token ids as 4-byte little-endian numbers. Damaged records are an error.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part file, not per document, so one task can sum them up.
    starts = files.withColumn("first", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).select("file", "first")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                with store.open_input_stream(f"{path}/{name}", buffer_size=1 << 20) as source:
                    while record := read_record(source, name):
                        doc_id, ids = record
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # Each file is one row here; dealt out by count, or adaptive execution would read all in one task.
    return starts.repartition(max(1, files.count()), "file").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
