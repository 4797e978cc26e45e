"""Live per-address sessions.

Each micro-batch reduces its own clicks to session pieces, one per address and stretch of time
no longer than the gap (see ``operators.sessions``), and writes them under its batch id. The
pieces of all batches, put together with the gap rule, are the exact sessions of all rows so
far, however late some of them arrived.

Beside them the job keeps a small table of the sessions that can still change: for each
address their bounds, length and first clicks. A batch joins its pieces to the sessions of the
addresses it touched and to no others. A session is emitted when the newest row is more than
the gap after its last one. Rows that are later than the table reaches back have their
address's sessions put together anew from all pieces, and a session that they change is
emitted again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sessions import combined_pieces, joined_pieces, merged_sessions, session_pieces, session_rows
from ..sinks.files import batch_folder, read_batches, write_batch
from ..sinks.keyed import read_keyed, write_keyed
from .runner import start


def start_sessions(clicks: DataFrame, output: str, checkpoint: str, gap_seconds: int = 1800, max_clicks: int = 10,
                   trigger: dict | None = None, reach_seconds: int = 3600,
                   on_live: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the live sessionizer over ``ip, ts, seq, url`` click rows.

    After each batch with rows, ``on_live`` gets the live sessions, those with a row at most the gap before
    the newest one, and the batch id. ``reach_seconds`` is how much longer closed sessions stay at hand.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(session_pieces(batch, "ip", "ts", "seq", "url", gap_seconds, max_clicks), f"{output}/pieces", batch_id)
        new = spark.read.parquet(batch_folder(f"{output}/pieces", batch_id)).drop("_bucket")
        newest = _newest(new)
        if newest is None:
            return
        known = read_keyed(spark, f"{output}/open", ["_key"], before=batch_id)
        then = _newest(known) if known is not None else None
        parts = new.withColumn("fresh", F.lit(True))
        since = newest if then is None else then  # what was live then may close only now
        if then is not None:
            newest = max(newest, then)
            late = new.where(F.unix_micros("first_t") < then - reach_seconds * 1_000_000).select("_key").distinct()
            touched = new.select("_key").distinct()
            if not late.isEmpty():
                pieces = read_batches(spark, f"{output}/pieces").where(F.col("batch_id") < batch_id)
                parts = parts.unionByName(_of_keys(pieces.select(*new.columns), late).withColumn("fresh", F.lit(False)))
                touched = touched.exceptAll(late)
            parts = parts.unionByName(_of_keys(known, touched).withColumn("fresh", F.lit(False)))

        def at_hand(sessions: DataFrame) -> DataFrame:
            return sessions.where(F.unix_micros("last_t") >= since - (gap_seconds + reach_seconds) * 1_000_000)

        joined = joined_pieces(parts, gap_seconds, max_clicks)
        write_keyed(joined.where("fresh").unionByName(at_hand(joined.where("not fresh"))), f"{output}/open", batch_id,
                    ["_key"], keep=at_hand)
        now = read_keyed(spark, f"{output}/open", ["_key"], before=batch_id + 1)
        closed = now.where(~_live(newest, gap_seconds))
        if then is not None:
            before = known.where(~_live(then, gap_seconds))
            closed = closed.join(before.select(F.col("_key").alias("_k"), "first_t", "last_t", "n"),
                                 [closed["_key"].eqNullSafe(F.col("_k")), *[closed[c] == before[c] for c in
                                                                           ("first_t", "last_t", "n")]], "left_anti")
        write_batch(session_rows(closed, "ip"), f"{output}/closed", batch_id)
        if on_live:
            on_live(session_rows(now.where(_live(newest, gap_seconds)), "ip"), batch_id)

    return start(clicks.writeStream.foreachBatch(emit), checkpoint, trigger)


def _newest(pieces: DataFrame) -> int | None:
    return pieces.agg(F.max(F.unix_micros("last_t"))).first()[0]


def _live(newest: int, gap_seconds: int):
    return F.unix_micros("last_t") >= newest - gap_seconds * 1_000_000


def _of_keys(pieces: DataFrame, keys: DataFrame) -> DataFrame:
    """The pieces of some keys; null is a key."""
    wanted = keys.select(F.col("_key").alias("_k"))
    return pieces.join(wanted, pieces["_key"].eqNullSafe(wanted["_k"]), "left_semi")


def read_sessions(spark: SparkSession, output: str, gap_seconds: int = 1800, max_clicks: int = 10) -> DataFrame:
    """Sessions of all clicks so far, open ones too; gap and number of clicks as the stream was started with."""
    return merged_sessions(combined_pieces(read_batches(spark, f"{output}/pieces"), max_clicks), "ip", gap_seconds,
                           max_clicks)


def read_closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Sessions as they were emitted, with the ``batch_id`` that closed them."""
    return read_batches(spark, f"{output}/closed")
