"""Streaming jobs over arriving purchase and access-log lines.

Running totals (sales per store, hits per page) keep their per-key state in
Spark's state store and run in update mode: after each micro-batch the keys
that changed are appended, with their new totals, to a change-log table
partitioned by batch id. A replayed batch overwrites its own partition, so a
stop and restart never counts a line twice; :func:`read_running_table` reads
the newest row of every key. Rejected lines go to a quarantine table through
the exactly-once file sink.

Per-minute request counts use an event-time watermark of one hour in append
mode: a window is written once the watermark has passed its end, and its
state is dropped then. Windows still open when a bounded run ends remain in
the state store, where :func:`read_window_counts` reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ravel.functions.parse import instant_to_utc_wall, utc_wall_to_instant
from ravel.operators.versions import latest_versions
from ravel.sources.access_log import request_rejects, valid_requests
from ravel.sources.purchases import purchase_rejects, valid_purchases


WINDOW_SCHEMA = "window_start timestamp_ntz, hits bigint"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def _changelog_sink(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_path)
        )

    return write


def _start_running(
    totals: DataFrame, output_path: str, checkpoint: str, name: str, available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_changelog_sink(output_path))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return _trigger(writer, available_now, processing_time).start()


def _start_quarantine(
    rejects: DataFrame, quarantine_path: str, checkpoint: str, name: str, available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_stream_sales_by_store(
    lines: DataFrame, output_path: str, quarantine_path: str, checkpoint_root: str,
    available_now: bool = True, processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the running sales count and total per store over streaming purchase ``lines``.

    Returns the two queries: the running totals and the quarantine of rejected
    lines. Each keeps its progress under ``checkpoint_root``.
    """
    totals = valid_purchases(lines).groupBy("store").agg(
        F.count(F.lit(1)).alias("n_sales"), F.try_sum("amount").alias("total")
    )
    return [
        _start_running(
            totals, output_path, os.path.join(checkpoint_root, "totals"), "sales_by_store_totals",
            available_now, processing_time,
        ),
        _start_quarantine(
            purchase_rejects(lines), quarantine_path, os.path.join(checkpoint_root, "rejects"),
            "sales_by_store_rejects", available_now, processing_time,
        ),
    ]


def start_stream_requests_per_page(
    lines: DataFrame, output_path: str, quarantine_path: str, checkpoint_root: str,
    available_now: bool = True, processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the running hit count per page over streaming access-log ``lines``."""
    hits = valid_requests(lines).groupBy("page").agg(F.count(F.lit(1)).alias("hits"))
    return [
        _start_running(
            hits, output_path, os.path.join(checkpoint_root, "hits"), "requests_per_page_hits",
            available_now, processing_time,
        ),
        _start_quarantine(
            request_rejects(lines), quarantine_path, os.path.join(checkpoint_root, "rejects"),
            "requests_per_page_rejects", available_now, processing_time,
        ),
    ]


def read_running_table(
    spark: SparkSession, output_path: str, key: str, snapshot_path: str | None = None
) -> DataFrame:
    """Current state of a running-totals change log: the newest row of every key.

    With ``snapshot_path`` (written by :func:`compact_running_table`), only the
    log partitions after the snapshot's last batch are read, so the cost stays
    that of the snapshot plus the recent batches however long the stream runs.
    """
    newest = latest_versions(_changes(spark, output_path, snapshot_path), key, ["batch_id"])
    return newest.drop("batch_id")


def _changes(spark: SparkSession, output_path: str, snapshot_path: str | None) -> DataFrame:
    """The rows of a snapshot and of the log partitions after its last batch; the whole log without one."""
    log = spark.read.parquet(output_path)
    if snapshot_path is None:
        return log
    snapshot = spark.read.parquet(snapshot_path)
    upto = snapshot.agg(F.max("batch_id")).first()[0]
    return log if upto is None else snapshot.unionByName(log.where(F.col("batch_id") > F.lit(upto)))


def compact_running_table(
    spark: SparkSession, output_path: str, key: str, snapshot_out: str, snapshot_path: str | None = None
) -> DataFrame:
    """Write the newest row of every key, with its ``batch_id``, to the new folder ``snapshot_out``.

    With the previous ``snapshot_path``, only later batches are read, so older ones may be gone. The stream keeps
    appending to its log meanwhile; readers pass the new snapshot to
    :func:`read_running_table`, which then skips every batch the snapshot
    covers. Nothing is deleted: expiring old log partitions is left to the
    table's retention policy.
    """
    latest_versions(_changes(spark, output_path, snapshot_path), key, ["batch_id"]).write.mode("errorifexists").parquet(snapshot_out)
    return spark.read.parquet(snapshot_out)


def start_stream_requests_per_minute(
    lines: DataFrame, output_path: str, quarantine_path: str, checkpoint_root: str,
    lateness: str = "1 hour", available_now: bool = True, processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start per-minute request counts by event time, accepting lines up to ``lateness`` late.

    Rows are ``window_start`` (UTC wall time) and ``hits``. A line older than
    the watermark (the greatest event time seen in earlier batches minus
    ``lateness``) is dropped as late.
    """
    timed = valid_requests(lines, with_time=True).where(F.col("event_time").isNotNull())
    windows = (
        timed.select(utc_wall_to_instant("event_time").alias("event_instant"))
        .withWatermark("event_instant", lateness)
        .groupBy(F.window("event_instant", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(instant_to_utc_wall(F.col("w.start")).alias("window_start"), "hits")
    )
    writer = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", os.path.join(checkpoint_root, "windows"))
        .queryName("requests_per_minute_windows")
    )
    return [
        _trigger(writer, available_now, processing_time).start(),
        _start_quarantine(
            request_rejects(lines), quarantine_path, os.path.join(checkpoint_root, "rejects"),
            "requests_per_minute_rejects", available_now, processing_time,
        ),
    ]


def read_window_counts(
    spark: SparkSession, output_path: str, checkpoint_root: str, include_open: bool = True
) -> DataFrame:
    """Per-minute counts written so far, plus (``include_open``) the windows still open in state.

    Open windows are read with Spark's state data source from the query's
    checkpoint; they are the counts so far of windows the watermark has not
    yet closed.
    """
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(output_path)
    if not include_open:
        return closed
    state = spark.read.format("statestore").load(os.path.join(checkpoint_root, "windows"))
    still_open = state.select(
        instant_to_utc_wall(F.col("key.window.start")).alias("window_start"), F.col("value.*")
    ).toDF("window_start", "hits")
    return closed.unionByName(still_open.join(closed, "window_start", "left_anti"))
