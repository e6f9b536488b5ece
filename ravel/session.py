"""Spark session settings the jobs are designed for.

Adaptive execution re-plans each stage from measured sizes: it coalesces
small shuffle partitions, turns a join into a broadcast only when the side
it measured is under ``spark.sql.autoBroadcastJoinThreshold``, and splits
skewed join partitions (one store, one page and one author each hold a
large share of their table).

Streaming state lives in RocksDB with changelog checkpointing: state is kept
off the JVM heap and spills to local disk, so millions of running keys or
open windows do not have to fit in executor memory, and each micro-batch
uploads only the changes. A query restarted from an existing checkpoint keeps
the provider it was started with.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "ravel", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS` plus ``conf``.

    ``master`` is only set when given, so ``spark-submit`` keeps control of
    the cluster manager.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for checkpoints, which every executor must be able to reach.

    Takes the context's folder, else sets it from the session's
    ``spark.checkpoint.dir``; without either it is an error, because a folder
    on one machine's disk would be lost to the other executors.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and cut off from how it was made.

    The shuffle files behind it are removed at once. Spark keeps them otherwise until
    the driver collects garbage, so that jobs of many rounds fill the executors' disks.
    """
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()  # the setting holds for data frames made under it


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, as Parquet files, for jobs of many rounds or with large rows.

    A checkpoint runs its last stage twice and writes rows as they lie in memory; this runs it
    once and compresses. Rows come back in any order.
    """
    spark = df.sparkSession
    folder = new_shared_folder(spark, "stored")
    with shuffles_removed(spark):
        df.select("*").write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of data frames made inside are removed as soon as each has run."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
