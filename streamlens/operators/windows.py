"""Time-window operators: epoch buckets, sliding-window sums, top-k per window, running totals.

Sliding windows
---------------
``F.window(ts, "300 seconds", "1 second")`` copies every row into 300 windows
before aggregating. ``sliding_window_sums`` instead:

1. counts rows (and sums measures) per key and slide-sized *pane* — a partial
   aggregate, so hot keys are combined map-side before any shuffle;
2. turns each pane into two change events per key: ``+n`` at the first window
   end that contains it and ``-n`` one window length later;
3. takes a running sum of the events per key, which is the window total at each
   change point, and the next change point with ``lead``;
4. expands each non-zero stretch into the window ends it covers.

Step 3 needs one ordered pass per key. To keep a single busy key (a crawler, a
hot tag) from pulling its whole history into one task, the timeline of window
ends is cut into chunks; panes that feed the first windows of a chunk are copied
into it, so each (key, chunk) is computed independently and holds at most
``chunk / slide`` window ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned ``seconds``-long bucket holding ``ts`` (exact integer floor)."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * _MICROS)
    return ((micros - F.pmod(micros, step)) / step).cast("bigint")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long bucket holding ``ts``."""
    return F.timestamp_seconds(epoch_bucket(ts, seconds) * F.lit(seconds))


def pane_counts(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    slide_seconds: int = 1,
) -> DataFrame:
    """Rows (and measure sums) per key and slide-sized pane: ``*keys, pane, rows, *measures``.

    ``pane`` is the epoch index of the slide-long interval holding the row. A
    partial aggregate, so busy keys are combined before the shuffle.
    """
    measures = dict(measures or {})
    return (
        df.select(*keys, epoch_bucket(F.col(time_col), slide_seconds).alias("pane"), *[
            c.cast("bigint").alias(n) for n, c in measures.items()
        ])
        .groupBy(*keys, "pane")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(n).alias(n) for n in measures])
    )


def pane_segments(
    panes: DataFrame,
    keys: Sequence[str] = (),
    measures: Sequence[str] = (),
    window_seconds: int = 300,
    slide_seconds: int = 1,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Stretches of constant window totals: ``*keys, e, next_e, rows, *measures`` with ``rows > 0``.

    Every window end index in ``[e, next_e)`` (index = end / slide) has the same
    totals. ``panes`` holds one row per (key, pane) as made by ``pane_counts``.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    keys = list(keys)
    span = window_seconds // slide_seconds
    chunk_seconds = chunk_seconds or max(3600, 4 * window_seconds)
    chunk = max(span, chunk_seconds // slide_seconds)
    values = ["rows", *measures]

    p = F.col("pane")
    first_end = p + 1
    last_end = p + span
    in_chunks = panes.withColumn(
        "chunk",
        F.explode(F.sequence(F.floor(first_end / chunk).cast("bigint"), F.floor(last_end / chunk).cast("bigint"))),
    )
    chunk_lo = F.col("chunk") * chunk
    chunk_hi = chunk_lo + chunk
    enter = F.struct(F.greatest(first_end, chunk_lo).alias("e"), F.lit(1).alias("sign"))
    leave = F.struct((last_end + 1).alias("e"), F.lit(-1).alias("sign"))
    events = in_chunks.select(
        *keys,
        "chunk",
        *values,
        F.explode(F.filter(F.array(enter, leave), lambda ev: ev["e"] < chunk_hi)).alias("ev"),
    ).select(
        *keys,
        "chunk",
        F.col("ev.e").alias("e"),
        *[(F.col(v) * F.col("ev.sign")).alias(v) for v in values],
    )

    changes = (
        events.repartition(*keys, "chunk")
        .groupBy(*keys, "chunk", "e")
        .agg(*[F.sum(v).alias(v) for v in values])
    )
    ordered = Window.partitionBy(*keys, "chunk").orderBy("e")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        *keys,
        "e",
        F.coalesce(F.lead("e").over(ordered), (F.col("chunk") + 1) * chunk).alias("next_e"),
        *[F.sum(v).over(running).alias(v) for v in values],
    ).where(F.col("rows") > 0)


def expand_segments(segments: DataFrame, keys: Sequence[str], values: Sequence[str], slide_seconds: int,
                    ends: tuple[int, int] | None = None) -> DataFrame:
    """One row per window end of each stretch: ``window_end, *keys, *values``."""
    lo, hi = F.col("e"), F.col("next_e") - 1
    if ends is not None:
        segments = segments.where((F.col("next_e") > ends[0]) & (F.col("e") <= ends[1]))
        lo, hi = F.greatest(lo, F.lit(ends[0])), F.least(hi, F.lit(ends[1]))
    expanded = segments.select(F.explode(F.sequence(lo, hi)).alias("_end"), *keys, *values)
    return expanded.select(
        F.timestamp_seconds(F.col("_end") * F.lit(slide_seconds)).alias("window_end"), *keys, *values
    )


def slide_panes(
    panes: DataFrame,
    keys: Sequence[str] = (),
    measures: Sequence[str] = (),
    window_seconds: int = 300,
    slide_seconds: int = 1,
    chunk_seconds: int | None = None,
    ends: tuple[int, int] | None = None,
) -> DataFrame:
    """Window totals from pane totals: ``window_end, *keys, rows, *measures`` where ``rows > 0``.

    With ``ends = (first, last)`` only window ends whose index (end / slide)
    lies in that closed range are produced.
    """
    segments = pane_segments(panes, keys, measures, window_seconds, slide_seconds, chunk_seconds)
    return expand_segments(segments, list(keys), ["rows", *measures], slide_seconds, ends)


def prune_below_top_k(segments: DataFrame, key_col: str, k: int, block: int) -> DataFrame:
    """Drop stretches that cannot reach the top ``k`` of any window end they cover. Exact.

    Window ends are grouped in blocks of ``block`` indexes. Within a block, a key
    present at every end with at least ``m`` hits guarantees ``m`` hits there;
    the ``k``-th largest such guarantee ``L`` is a lower bound on the ``k``-th
    largest count at every end of the block. A key whose count stays below
    ``L`` throughout its stretch in the block ranks below ``k`` keys at each of
    those ends, so the stretch is dropped before it is expanded. Stretches are
    cut at block borders (each is ``[lo, hi)`` after the cut).

    The bound table holds one row per block of window ends, so its size is set
    by the time span (a year of 2-minute blocks is about 260,000 rows), not by
    the data; it is broadcast.
    """
    blk = F.col("_blk")
    cut = segments.select(
        key_col, "e", "next_e", "rows",
        F.explode(F.sequence(F.floor(F.col("e") / block), F.floor((F.col("next_e") - 1) / block))).alias("_blk"),
    ).select(
        key_col, "rows", "_blk",
        F.greatest(F.col("e"), blk * block).alias("e"),
        F.least(F.col("next_e"), (blk + 1) * block).alias("next_e"),
    )
    per_key = cut.groupBy(key_col, "_blk").agg(
        F.min("rows").alias("_least"), F.sum(F.col("next_e") - F.col("e")).alias("_covered")
    ).where(F.col("_covered") == block)
    best = top_k_per_group(per_key, ["_blk"], [F.col("_least").desc()], k, "_r")
    bounds = best.groupBy("_blk").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("_least")).otherwise(F.lit(0)).alias("_bound")
    )
    return (
        cut.join(F.broadcast(bounds), "_blk", "left")
        .where(F.col("_bound").isNull() | (F.col("rows") >= F.col("_bound")))
        .drop("_blk", "_bound")
    )


def sliding_window_sums(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    window_seconds: int = 300,
    slide_seconds: int = 1,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Row counts (and measure sums) per key for every sliding window that holds a row.

    A window with end ``e`` (a multiple of ``slide_seconds``) holds the rows with
    ``e - window_seconds <= time < e``. Returns ``window_end, *keys, rows,
    *measures`` with one row per (window, key) whose ``rows`` is above zero.
    Measures are summed as BIGINT.
    """
    measures = dict(measures or {})
    panes = pane_counts(df, time_col, keys, measures, slide_seconds)
    return slide_panes(panes, keys, list(measures), window_seconds, slide_seconds, chunk_seconds)


def rank_windows(counts: DataFrame, key_col: str, k: int) -> DataFrame:
    """Top ``k`` keys per ``window_end`` of window counts (``rows``): ``window_end, key, hits, rank``."""
    ranked = top_k_per_group(
        counts.withColumnRenamed("rows", "hits"),
        ["window_end"],
        [F.col("hits").desc(), F.col(key_col).asc()],
        k,
    )
    return ranked.select("window_end", key_col, "hits", F.col("rank").cast("int").alias("rank"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group under a total order, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked_sliding_counts(
    df: DataFrame,
    time_col: str,
    key_col: str,
    window_seconds: int = 300,
    slide_seconds: int = 1,
    k: int = 10,
    prune_block_seconds: int | None = 120,
) -> DataFrame:
    """Top ``k`` keys per sliding window: ``window_end, key, hits, rank``.

    Ranked by hits descending, then key ascending (code-point order); keys with
    no hits in a window never appear. Stretches that cannot reach the top ``k``
    are pruned before expansion (``prune_below_top_k``); pass
    ``prune_block_seconds=None`` to expand everything.
    """
    panes = pane_counts(df, time_col, [key_col], None, slide_seconds)
    segments = pane_segments(panes, [key_col], (), window_seconds, slide_seconds)
    if prune_block_seconds:
        segments = prune_below_top_k(segments, key_col, k, max(1, prune_block_seconds // slide_seconds))
    counts = expand_segments(segments, [key_col], ["rows"], slide_seconds)
    return rank_windows(counts, key_col, k)


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str], block_seconds: int = 86400) -> DataFrame:
    """Cumulative sums of ``value_cols`` in ``order_col`` (a timestamp) order, one input row per time.

    A two-level prefix sum: totals per block (a day by default) are prefix-summed
    on their own, which is a small single-partition pass, and each block's
    running sums are computed in parallel and offset by the blocks before it.
    Output columns are named ``total_<value>``.
    """
    # A non-nullable block index: the join below then infers no null filter on one
    # side only, so both branches keep one plan and share its shuffle.
    blocked = df.withColumn("_block", F.coalesce(epoch_bucket(F.col(order_col), block_seconds), F.lit(0).cast("bigint")))
    per_block = blocked.groupBy("_block").agg(*[F.sum(v).alias(v) for v in value_cols])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "_block", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        blocked.join(offsets, "_block")
        .select(
            *df.columns,
            *[(F.sum(v).over(inside) + F.col(f"_off_{v}")).alias(f"total_{v}") for v in value_cols],
        )
    )


def consecutive_runs(df: DataFrame, index_col: str, value_col: str, block: int = 3600) -> DataFrame:
    """Maximal runs of rows whose integer indexes follow each other by exactly one.

    Returns ``first, last, n, peak`` per run (``peak`` = largest ``value_col``).
    Runs are found per block of ``block`` indexes in parallel (gaps and
    islands: ``index - row_number`` is constant inside a run); only runs that
    touch a block border (at most two per block) are merged in a second,
    small pass, so no step ever sees more than a block or the border runs.
    """
    i = F.col(index_col)
    w = Window.partitionBy("_b").orderBy(index_col)
    local = (
        df.withColumn("_b", F.floor(i / block))
        .withColumn("_isl", i - F.row_number().over(w))
        .groupBy("_b", "_isl")
        .agg(F.min(index_col).alias("first"), F.max(index_col).alias("last"),
             F.count(F.lit(1)).alias("n"), F.max(value_col).alias("peak"))
    )
    touches = (F.pmod(F.col("first"), F.lit(block)) == 0) | (F.pmod(F.col("last"), F.lit(block)) == block - 1)
    inner = local.where(~touches).select("first", "last", "n", "peak")
    border = local.where(touches)
    ordered = Window.orderBy("first")
    prev_last = F.lag("last").over(ordered)
    merged = (
        border.withColumn("_new", (prev_last.isNull() | (F.col("first") - prev_last != 1)).cast("int"))
        .withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
             F.max("peak").alias("peak"))
        .drop("_run")
    )
    return inner.unionByName(merged)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest in ``order`` (a partial aggregate)."""
    latest = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
