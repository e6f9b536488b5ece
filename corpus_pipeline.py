"""Prepare a training corpus: from raw documents to shuffled-read token files.

Each stage takes the documents that the one before kept and returns them in the same columns;
the last one encodes them. Results are written as Parquet between stages, so a lost
executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravel.llm import decontamination, mixing, near_duplicates, quality, token_records
from ravel.llm.queries import MAX_REPEATS, SOURCE_WEIGHTS, table, tokenizer_file
from ravel.session import checkpoint_folder, new_shared_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble text labelled as bad."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality_model(docs, labels)
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    checkpoint_folder(spark)
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out and drop documents that mostly consist of them."""
    cleaned = decontamination.remove_passages(docs, table(spark, sf_dir, "benchmark"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target shares."""
    whole = F.struct("*").alias("document")  # in one column, so that no name clashes with those of the mix
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"), whole)
    mixed = mixing.mix_sources(sized, SOURCE_WEIGHTS, MAX_REPEATS)
    return mixing.repeat_taken(mixed).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return counts and checksums read back from the files."""
    out = new_shared_folder(spark, "token-records")
    token_records.write_token_records(docs, out, tokenizer_file())
    return token_records.read_token_digests(spark, out)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
