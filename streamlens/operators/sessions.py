"""Gap-based sessions that stay parallel when one key holds a large share of the rows.

A session of a key is a maximal run of its rows, in ``(time, order)`` order,
where no step between neighbours is longer than the gap. The usual plan,
``lag`` over ``Window.partitionBy(key)``, sends all rows of a key to one task;
a crawler address, a retry storm from one gateway or the shared key of
unparseable lines would then run in a single task however many executors
there are.

Here each key's timeline is cut into buckets no longer than the gap. All rows
of a bucket lie closer together than the gap, so each (key, bucket) is one
piece of one session, and the first pass needs no ordering at all: bounds and
counts are partial aggregates, and the first ``max_clicks`` clicks come from a
``row_number`` limit that Spark applies inside each task before the shuffle.
Pieces are then merged in time order per key with the gap rule; a key has at
most one piece per bucket, so that pass is bounded by the time span, not by
the key's traffic. The result does not depend on the bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .windows import epoch_bucket, top_k_per_group

_MICROS = 1_000_000


def gap_sessions(
    df: DataFrame,
    key_col: str,
    time_col: str,
    order_col: str,
    click_col: str,
    gap_seconds: int = 1800,
    max_clicks: int = 10,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Sessions per key: ``key, session_start, last_seen, session_length, clickstream``.

    A new session starts at a key's first row and at any row more than
    ``gap_seconds`` after the previous one (a step of exactly the gap
    continues). ``session_length`` counts rows; ``clickstream`` holds
    ``click_col`` of the first ``max_clicks`` rows in order, repeats kept.
    A null key is one key. ``bucket_seconds`` (default: the gap) must not
    exceed the gap.
    """
    pieces = session_pieces(df, key_col, time_col, order_col, click_col, gap_seconds, max_clicks, bucket_seconds)
    return merged_sessions(pieces, key_col, gap_seconds, max_clicks)


def session_pieces(
    df: DataFrame,
    key_col: str,
    time_col: str,
    order_col: str,
    click_col: str,
    gap_seconds: int = 1800,
    max_clicks: int = 10,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """One piece of a session per key and bucket: ``_key, _bucket, first_t, last_t, n, clicks``."""
    bucket_seconds = bucket_seconds or gap_seconds
    if bucket_seconds > gap_seconds:
        raise ValueError("buckets must not be longer than the gap")
    rows = df.select(
        F.col(key_col).alias("_key"),
        F.col(time_col).alias("_t"),
        F.col(order_col).alias("_o"),
        F.col(click_col).alias("_click"),
        epoch_bucket(F.col(time_col), bucket_seconds).alias("_bucket"),
    )

    bounds = rows.groupBy("_key", "_bucket").agg(
        F.min("_t").alias("first_t"), F.max("_t").alias("last_t"), F.count(F.lit(1)).alias("n")
    )
    firsts = top_k_per_group(rows, ["_key", "_bucket"], [F.col("_t"), F.col("_o")], max_clicks, "_r")
    clicks = firsts.groupBy(F.col("_key").alias("_ck"), F.col("_bucket").alias("_cb")).agg(
        F.array_sort(F.collect_list(F.struct("_t", "_o", "_r", "_click"))).alias("clicks")
    )
    return bounds.join(
        clicks, F.col("_key").eqNullSafe(F.col("_ck")) & (F.col("_bucket") == F.col("_cb"))
    ).drop("_ck", "_cb")


def combined_pieces(pieces: DataFrame, max_clicks: int = 10) -> DataFrame:
    """Pieces of separate sets of rows as those of all the rows together."""
    return pieces.groupBy("_key", "_bucket").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("n").alias("n"),
        F.slice(F.array_sort(F.flatten(F.collect_list("clicks"))), 1, max_clicks).alias("clicks"),
    )


def merged_sessions(pieces: DataFrame, key_col: str, gap_seconds: int = 1800, max_clicks: int = 10) -> DataFrame:
    """Sessions from pieces: neighbouring ones of a key are merged with the gap rule."""
    gap = F.lit(gap_seconds * _MICROS)
    w2 = Window.partitionBy("_key").orderBy("first_t", "_bucket")
    prev_last = F.lag("last_t").over(w2)
    new = prev_last.isNull() | (F.unix_micros(F.col("first_t")) - F.unix_micros(prev_last) > gap)
    merged = pieces.withColumn("_gsid", F.sum(new.cast("int")).over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    w3 = Window.partitionBy("_key", "_gsid").orderBy("first_t").rowsBetween(Window.unboundedPreceding, -1)
    merged = merged.withColumn("_before", F.coalesce(F.sum("n").over(w3), F.lit(0)))
    sessions = merged.groupBy("_key", "_gsid").agg(
        F.min("first_t").alias("session_start"),
        F.max("last_t").alias("last_seen"),
        F.sum("n").alias("session_length"),
        F.array_sort(
            F.collect_list(F.when(F.col("_before") < max_clicks, F.struct(F.col("first_t"), F.col("clicks"))))
        ).alias("_parts"),
    )
    clickstream = F.slice(
        F.flatten(F.transform(F.col("_parts"), lambda part: F.transform(part["clicks"], lambda c: c["_click"]))),
        1,
        max_clicks,
    )
    return sessions.select(
        F.col("_key").alias(key_col),
        "session_start",
        "last_seen",
        F.col("session_length").cast("bigint").alias("session_length"),
        clickstream.alias("clickstream"),
    )


def joined_pieces(pieces: DataFrame, gap_seconds: int = 1800, max_clicks: int = 10) -> DataFrame:
    """Pieces of any length, also overlapping ones, joined with the gap rule into whole sessions.

    The result is made of pieces again (``_key, first_t, last_t, n, clicks, fresh``), so it can be
    stored and joined with later ones. ``fresh`` is true if any part was.
    """
    ordered = Window.partitionBy("_key").orderBy("first_t", "last_t")
    until = F.max("last_t").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    new = until.isNull() | (F.unix_micros("first_t") - F.unix_micros(until) > gap_seconds * _MICROS)
    return (
        pieces.withColumn("_new", new.cast("int"))
        .withColumn("_gsid", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_key", "_gsid").agg(
            F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("n").alias("n"),
            F.slice(F.array_sort(F.flatten(F.collect_list("clicks"))), 1, max_clicks).alias("clicks"),
            F.max("fresh").alias("fresh"))
        .drop("_gsid")
    )


def session_rows(joined: DataFrame, key_col: str) -> DataFrame:
    """Joined pieces in the columns of ``gap_sessions``."""
    return joined.select(F.col("_key").alias(key_col), F.col("first_t").alias("session_start"),
                         F.col("last_t").alias("last_seen"), F.col("n").cast("bigint").alias("session_length"),
                         F.col("clicks._click").alias("clickstream"))
