"""Count the tokens of texts with a cache of counts, so that no text is encoded twice.

A text is known by the SHA-256 digest of its normalised content, a tokenizer by that of its
file. The cache is a Parquet table of counts by both digests, with a folder for each tokenizer. Texts are
looked up by digest; those that are missing are encoded once each, however many copies there are, and
their counts are appended. So a second run over a grown corpus encodes only what is new, and a
run that broke off leaves nothing wrong behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravel.llm.token_records import encoder
from ravel.session import checkpointed

CACHE_SCHEMA = "digest binary, n_tokens bigint, version string"
BROADCAST_ROWS = 200_000  # digests that may be sent to every task, 32 bytes each
HOT_SHARE = 1_000  # a digest of more than this part of all rows is looked up without a shuffle


class TokenCounter:
    """Numbers of tokens from the ``tokenizers`` library for ``.json`` files and ``sentencepiece`` for ``.model`` files.

    Begin, end and other added tokens are not counted, and nothing is cut off or padded. Special tokens written
    in a text are treated as each library does by default.
    """

    def __init__(self, tokenizer_file: str) -> None:
        if tokenizer_file.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=tokenizer_file)
            self.count = lambda text: len(pieces.encode(text))
            self.normalise = pieces.normalize
        else:
            tokens = encoder(tokenizer_file)
            tokens.tokenizer.no_truncation()
            tokens.tokenizer.no_padding()
            normalizer = tokens.tokenizer.normalizer
            self.count = lambda text: len(tokens.encode(text)) // tokens.width
            # Special tokens are found before the text is normalised, so such a text is known as it is.
            self.normalise = normalizer and (
                lambda text: text if any(s in text for s in tokens.special) else normalizer.normalize_str(text)
            )


@cache
def counter(tokenizer_file: str) -> TokenCounter:
    """One per worker process."""
    return TokenCounter(tokenizer_file)


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of the tokenizer's file."""
    with open(tokenizer_file, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _contents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` with ``digest``; texts become normalised ones if the tokenizer has a rule for it."""
    texts = documents.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    if counter(tokenizer_file).normalise:

        def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rule = counter(tokenizer_file).normalise
            for batch in batches:
                changed = pa.array([rule(t) for t in batch.column("text").to_pylist()], pa.string())
                yield batch.append_column("content", changed)

        texts = texts.mapInArrow(normalise, T.StructType([*texts.schema, T.StructField("content", T.StringType())]))
    else:
        texts = texts.withColumn("content", F.col("text"))
    return texts.withColumn("digest", F.unhex(F.sha2("content", 256)))


def _count_missing(texts: DataFrame, missing: DataFrame, tokenizer_file: str) -> DataFrame:
    """``digest, n_tokens`` of the ``missing`` digests, each from one of its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_file)
        for batch in batches:
            counts = pa.array([tokens.count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    rows = texts.select("digest", "text")
    if missing.count() <= BROADCAST_ROWS:
        wanted = rows.join(F.broadcast(missing), "digest", "left_semi").dropDuplicates(["digest"])
    else:  # copies go before the shuffle, and the digests follow to where their text is
        wanted = rows.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")
    return wanted.mapInArrow(count, "digest binary, n_tokens bigint")


def _looked_up(rows: DataFrame, digests: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` joined with ``counts`` by digest; the most frequent digests, a bounded number, are broadcast."""
    total = digests.agg(F.sum("n")).scalar()
    hot = F.broadcast(digests.where(F.col("n") * HOT_SHARE > total).select("digest"))
    frequent = F.broadcast(counts.join(hot, "digest", "left_semi"))
    return rows.join(frequent, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(counts, "digest"))


def count_tokens(documents: DataFrame, cache_folder: str, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row, from the cache where it has the text.

    ``cache_folder`` is made if it does not exist; it and ``tokenizer_file`` must be within reach of
    every executor. Null texts count as empty ones, with no bytes and tokens. Repeated ids are counted each
    for itself, and other columns are ignored. Needs a checkpoint folder.
    """
    spark, version = documents.sparkSession, tokenizer_version(tokenizer_file)
    stored = spark.createDataFrame([], CACHE_SCHEMA)
    stored.write.mode("ignore").partitionBy("version").parquet(cache_folder)

    def cached() -> DataFrame:
        """Counts by digest. Two runs at once may both have appended a text."""
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_folder).where(F.col("version") == version)
        return known.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    texts = _contents(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), tokenizer_file)
    rows = checkpointed(texts.select("doc_id", "n_bytes", "digest"))
    digests = checkpointed(rows.groupBy("digest").agg(F.count("*").alias("n")))
    missing = checkpointed(digests.select("digest").join(cached(), "digest", "left_anti"))
    if not missing.isEmpty():
        counted = _count_missing(texts, missing, tokenizer_file).withColumn("version", F.lit(version))
        counted.write.mode("append").partitionBy("version").parquet(cache_folder)
    return _looked_up(rows, digests, cached()).select("doc_id", "n_bytes", "n_tokens")
