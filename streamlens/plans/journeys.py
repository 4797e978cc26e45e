"""Paths of visitors through their sessions: what they see next, and how far they get.

Sessions are those of ``plans.sessions``, without the shared keys of lines that have no address.
An address may send a large share of all lines, so no step orders its whole history: rows are
ordered within short stretches of time, and only a few values per stretch are put in order per address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.logline import SENTINEL
from ..operators.windows import epoch_bucket
from .sessions import session_clicks


def _visitor_clicks(lines: DataFrame, bucket_seconds: int, gap_seconds: int) -> DataFrame:
    if not 0 < bucket_seconds <= gap_seconds:
        raise ValueError("stretches must not be longer than the gap between sessions")
    clicks = session_clicks(lines).where(F.col("ip").isNotNull() & (F.col("ip") != SENTINEL))
    return clicks.withColumn("bucket", epoch_bucket(F.col("ts"), bucket_seconds))


def page_transitions(lines: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """How often each URL is followed by each other one in a session: ``url, next_url, moves, share``.

    The last row of a session moves to null, which means leaving. ``share`` is the part of all moves from
    ``url``. A stretch's rows are followed by each other; its last row is followed by the first of the
    address's next stretch, unless the gap lies between them.
    """
    ordered = Window.partitionBy("ip", "bucket").orderBy("ts", "seq")
    rows = _visitor_clicks(lines, bucket_seconds, gap_seconds).select(
        "ip", "bucket", "ts", "seq", "url", F.lead(F.struct("url")).over(ordered).alias("next"),
        F.lag(F.lit(True)).over(ordered).isNull().alias("first"))
    inner = rows.where("next is not null").groupBy("url", F.col("next.url").alias("next_url")).agg(
        F.count(F.lit(1)).alias("moves"))

    # At most two rows of each stretch.
    across = Window.partitionBy("ip").orderBy("ts", "seq")
    ends = rows.where("first or next is null").select(
        "url", "next", "ts", F.lead(F.struct("url", "ts")).over(across).alias("after"))
    goes_on = F.unix_micros("after.ts") - F.unix_micros("ts") <= gap_seconds * 1_000_000
    borders = ends.where("next is null").groupBy(
        "url", F.when(goes_on, F.col("after.url")).alias("next_url")).agg(F.count(F.lit(1)).alias("moves"))

    moves = inner.union(borders).groupBy("url", "next_url").agg(F.sum("moves").alias("moves"))
    total = moves.groupBy(F.col("url").alias("_url")).agg(F.sum("moves").alias("_total"))
    return moves.join(total, F.col("url").eqNullSafe(F.col("_url"))).select(
        "url", "next_url", "moves", (F.col("moves") / F.col("_total")).alias("share"))


def session_funnel(lines: DataFrame, steps: Sequence[str], gap_seconds: int = 1800, bucket_seconds: int = 60
                   ) -> DataFrame:
    """Sessions that reach each of the URL prefixes in turn: ``step, prefix, sessions``.

    Other rows may lie between the steps, and a row serves one step only. Each stretch of a session becomes
    a small table that says, for every number of steps taken before it, how many are taken after it.
    These tables, put together in order, give what the session reaches.
    """
    steps = list(steps)
    if not steps:
        raise ValueError("a funnel has one step at least")
    clicks = _visitor_clicks(lines, bucket_seconds, gap_seconds)
    fits = F.array(*[F.coalesce(F.col("url").startswith(p), F.lit(False)) for p in steps])
    hit = F.when(F.exists(fits, lambda x: x), F.struct("ts", "seq", fits.alias("fits")))
    unchanged = F.array(*[F.lit(k) for k in range(len(steps) + 1)])
    pieces = clicks.groupBy("ip", "bucket").agg(
        F.min("ts").alias("first_t"), F.max("ts").alias("last_t"), F.array_sort(F.collect_list(hit)).alias("hits")
    ).select("ip", "bucket", "first_t", "last_t", F.aggregate(
        "hits", unchanged,
        lambda taken, row: F.transform(taken, lambda k: k + F.coalesce(F.get(row["fits"], k), F.lit(False)).cast("int")),
    ).alias("taken"))

    ordered = Window.partitionBy("ip").orderBy("bucket")
    until = F.lag("last_t").over(ordered)
    new = until.isNull() | (F.unix_micros("first_t") - F.unix_micros(until) > gap_seconds * 1_000_000)
    reached = (
        pieces.withColumn("new", new.cast("int"))
        .withColumn("session", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ip", "session")
        .agg(F.array_sort(F.collect_list(F.when(F.col("taken") != unchanged, F.struct("bucket", "taken")))).alias("parts"))
        .select(F.aggregate("parts", F.lit(0), lambda k, part: F.get(part["taken"], k)).alias("reached"))
    )
    counts = reached.agg(*[F.count_if(F.col("reached") > k).alias(f"_{k}") for k in range(len(steps))])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k + 1).alias("step"), F.lit(p).alias("prefix"), F.col(f"_{k}").alias("sessions"))
        for k, p in enumerate(steps)])))
