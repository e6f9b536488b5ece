"""Jobs over a folder of tables: each reads its whole tables and returns one row per input row.

The operators of this package keep texts, spans and files; these jobs reduce their
results to counts and digests, which are small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ravel.llm import (
    centroid_clustering,
    class_ngrams,
    decontamination,
    hamming_search,
    importance_resampling,
    mixing,
    near_duplicates,
    quality,
    repeated_text,
    secrets,
    token_counts,
    token_records,
    url_templates,
)
from ravel.session import checkpoint_folder, new_shared_folder

#: Rules that settle the verdict of a URL, the longest fitting one first.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
SOURCE_WEIGHTS = [1, 2, 3]
MAX_REPEATS = 3
CONTEXT_TOKENS = 1024  # a longer text does not fit a training example


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each document id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    A third of the ids is held out: their labels never reach the model.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = quality.fit_quality_model(documents, labels.where(~held_out))
    scored = quality.score_quality(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, source, copies``.

    Sizes are words. They are counted once and kept as a checkpoint, since the
    mix reads them twice.
    """
    checkpoint_folder(spark)
    documents = table(spark, folder, "documents")
    sizes = documents.select("doc_id", "source", mixing.word_count().alias("size")).checkpoint()
    mixed = mixing.mix_sources(sizes, SOURCE_WEIGHTS, MAX_REPEATS)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from the files written for training."""
    out = new_shared_folder(spark, "token-records")
    token_records.write_token_records(table(spark, folder, "documents"), out, tokenizer_file())
    return token_records.read_token_digests(spark, out)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class bigram model and under word frequencies.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. A tenth of
    the ids is held out of training.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    model, counts = class_ngrams.fit_class_model(documents.where(~held_out))
    scored = class_ngrams.score_texts(documents, model, counts)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``."""
    checkpoint_folder(spark)
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, table(spark, folder, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words("runs").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes, by Hamming distance, of every vector whose id is divisible by 100."""
    checkpoint_folder(spark)
    vectors = table(spark, folder, "embeddings")
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code"))
    codes = codes.checkpoint()
    return hamming_search.nearest_codes(codes.where("id % 100 = 0"), codes)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left without repeated text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return repeated_text.removal_digests(repeated_text.repeated_spans(table(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: ``page_id, host, path, rule, verdict, template, purity``."""
    checkpoint_folder(spark)
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    patterns = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark: ``doc_id, n_features, weight, score, rank``."""
    checkpoint_folder(spark)
    return importance_resampling.draw_like(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted into a new cache: ``doc_id, n_bytes, n_tokens, over_limit``."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), new_shared_folder(spark, "token-counts"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of embeddings: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    checkpoint_folder(spark)
    return centroid_clustering.cluster_vectors(table(spark, folder, "embeddings"))
