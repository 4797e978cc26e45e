"""Streaming forms of the jobs.

Each ``start_*`` function takes a streaming DataFrame and output folders and
starts a Structured Streaming query; each ``read_*`` function reads the result
that the query has written so far. Restarting with the same checkpoint resumes
where the query stopped: sources replay from their committed offsets, state
comes back from the state store, and every sink is idempotent per batch id.

Sliding windows
---------------
A 300 s window sliding every second would make ``window()`` copy each row into
300 windows of state. Instead, each micro-batch counts its own rows per (key,
one-slide pane) and writes the counts under its batch id, laid out by block of
panes. The counts of a pane are the sum over all batches, so a row counts however
late it arrives, and a retried batch replaces its own counts. Only the window ends
that a batch's panes feed are slid again (``pane_segments`` and ``expand_segments``
with an end range, pruned to the top k when ranking), from the blocks they need. A
window's final rows are those of the newest batch that touched it, so open windows
at the end of input are included.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.windows import epoch_bucket, expand_segments, pane_segments, prune_below_top_k, top_k_per_group
from ..sinks.files import latest_per_key, read_batches, subfolders, write_batch
from .runner import start

log = logging.getLogger(__name__)


# ---- appends with exactly-once file output ---------------------------------------------------------------------

def start_append(rows: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stateless stream to a Parquet table; the file sink's log makes it exactly-once."""
    return start(rows.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, trigger)


def read_append(spark: SparkSession, output: str) -> DataFrame:
    """The rows an append stream has committed (files listed in the sink's log only)."""
    return spark.read.parquet(output)


# ---- complete tables --------------------------------------------------------------------------------------------

def start_complete(agg: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit the complete result of an aggregate each trigger, one folder per batch id."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return start(agg.writeStream.outputMode("complete").foreachBatch(emit), checkpoint, trigger)


def read_complete(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result."""
    table = read_batches(spark, output)
    newest = table.agg(F.max("batch_id").alias("_b"))
    return table.join(newest, table["batch_id"] == newest["_b"]).drop("_b", "batch_id")


# ---- update-mode aggregates with a change log -------------------------------------------------------------------

def start_updates(agg: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the rows an update-mode aggregate changed in each trigger to a change log."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return start(agg.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)


def read_updates(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key of an update-mode aggregate: its newest change."""
    return latest_per_key(read_batches(spark, output), keys).drop("batch_id")


# ---- partial results per micro-batch ----------------------------------------------------------------------------

def start_partials(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write what ``reduce`` makes of each micro-batch's own rows; no row is too late, and there is no state."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), output, batch_id)

    return start(rows.writeStream.foreachBatch(emit), checkpoint, trigger)


def read_counts(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Counts per key over all micro-batches: the sums of the columns that are not keys."""
    counts = read_batches(spark, output).drop("batch_id")
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


# ---- sliding windows --------------------------------------------------------------------------------------------

def start_sliding(
    rows: DataFrame,
    time_col: str,
    keys: Sequence[str],
    measures: Mapping[str, Column] | None,
    finish: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    window_seconds: int = 300,
    slide_seconds: int = 1,
    trigger: dict | None = None,
    prune_to_top_k: int | None = None,
    block_seconds: int = 3600,
) -> StreamingQuery:
    """Sliding-window totals per key, finished (ranked, judged) by ``finish`` as panes arrive.

    ``finish`` receives ``window_end, *keys, rows, *measures`` for the window
    ends a micro-batch touched and returns the rows to publish for them. When
    ``finish`` keeps only the top ``k`` keys of a single key column, pass
    ``prune_to_top_k=k`` to drop stretches that cannot reach it first.

    There is no watermark: no row is too late, and no state to keep. Pane counts are
    written per (block of ``block_seconds`` of panes, batch id).
    """
    measures = dict(measures or {})
    keys = list(keys)
    span = window_seconds // slide_seconds
    pane_log = f"{output}/panes"
    block = max(1, block_seconds // slide_seconds)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (
            batch.where(F.col(time_col).isNotNull())
            .groupBy(*keys, epoch_bucket(F.col(time_col), slide_seconds).alias("pane"))
            .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c.cast("bigint")).alias(n) for n, c in measures.items()])
            .persist()
        )
        lo, hi = counts.agg(F.min("pane"), F.max("pane")).first()
        if lo is None:  # an empty result still has its columns
            lo, hi, current = 0, 0, counts
        else:
            (counts.withColumn("pane_block", F.floor(F.col("pane") / block)).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("pane_block", "batch_id").parquet(pane_log))
            blocks = range((lo + 1 - span) // block, (hi + span - 1) // block + 1)
            folders = [f for f in subfolders(spark, pane_log) if int(f.rpartition("=")[2]) in blocks]
            current = spark.read.option("basePath", pane_log).parquet(*folders)
        current = (
            current.where(F.col("pane").between(lo + 1 - span, hi + span - 1))
            .groupBy(*keys, "pane").agg(*[F.sum(c).alias(c) for c in ("rows", *measures)])
        )
        segments = pane_segments(current, keys, list(measures), window_seconds, slide_seconds)
        if prune_to_top_k:
            segments = prune_below_top_k(segments, keys[0], prune_to_top_k, max(1, 120 // slide_seconds))
        windows = expand_segments(segments, keys, ["rows", *measures], slide_seconds, ends=(lo + 1, hi + span))
        write_batch(finish(windows), result_log, batch_id)
        counts.unpersist()
        log.info("batch %s: re-slid window ends %s..%s", batch_id, lo + 1, hi + span)

    result_log = f"{output}/windows"
    return start(rows.writeStream.foreachBatch(emit), checkpoint, trigger)


def read_sliding(spark: SparkSession, output: str) -> DataFrame:
    """Published rows of every window: those of the newest batch that touched the window."""
    return latest_per_key(read_batches(spark, f"{output}/windows"), ["window_end"]).drop("batch_id")


def ranker(key_col: str, k: int) -> Callable[[DataFrame], DataFrame]:
    """``finish`` step that keeps the top ``k`` keys per window: ``window_end, key, hits, rank``."""
    def rank(windows: DataFrame) -> DataFrame:
        ranked = top_k_per_group(windows.withColumnRenamed("rows", "hits"), ["window_end"],
                                 [F.col("hits").desc(), F.col(key_col).asc()], k)
        return ranked.select("window_end", key_col, "hits", F.col("rank").cast("int").alias("rank"))

    return rank
