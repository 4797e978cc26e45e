"""Frequent items with a bounded count error, in one pass and bounded memory.

Each task folds its rows, one Arrow batch at a time, into a Misra-Gries summary
of at most ``capacity`` counters: add the batch's exact counts, and when more
than ``capacity`` items are held, subtract the ``capacity + 1``-th largest count
from every counter and drop those that reach zero. Every estimate is then an
undercount by at most ``rows / (capacity + 1)`` of the task's rows. Summaries
are mergeable (Agarwal et al., "Mergeable Summaries", PODS 2012): adding the
per-task summaries with an ordinary Spark aggregation keeps the error at most
``N / (capacity + 1)`` for the whole input of ``N`` rows.

Memory per task is bounded by ``capacity`` plus one Arrow batch, whatever the
number of distinct items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, weight bigint, is_total boolean"


def _summarise(capacity: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            held = held.add(items.value_counts(dropna=True), fill_value=0).astype("int64")
            if len(held) > capacity:
                cut = held.nlargest(capacity + 1).iloc[-1]
                held = held[held > cut] - cut
        out = pd.DataFrame({"item": held.index.astype(object), "weight": held.values.astype("int64"),
                            "is_total": False})
        tail = pd.DataFrame({"item": [None], "weight": [total], "is_total": [True]})
        yield pd.concat([out, tail], ignore_index=True)

    return fold


def frequent_items(df: DataFrame, item_col: str, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Misra-Gries estimates for ``item_col``.

    Returns ``(estimates, total)``: ``estimates`` has ``item, estimate`` where
    ``true - N / (capacity + 1) <= estimate <= true``; ``total`` is one row with
    ``n``, the number of non-null items ``N``. Null items are not counted.
    """
    summaries = df.select(F.col(item_col).cast("string").alias("item")).where(F.col("item").isNotNull()).mapInPandas(
        _summarise(capacity), _SUMMARY_SCHEMA
    )
    estimates = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("weight").alias("estimate"))
    total = summaries.where(F.col("is_total")).agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("n"))
    return estimates, total


def heavy_hitters(df: DataFrame, item_col: str, support: float, error: float) -> DataFrame:
    """Items whose share of rows may reach ``support``, with counts off by at most ``error * N``.

    Every item with ``true >= support * N`` is reported; no item with
    ``true < (support - error) * N`` is; each reported count is within
    ``error * N`` of the truth. Returns ``item, hits``.
    """
    if not 0 < error <= support:
        raise ValueError("need 0 < error <= support")
    capacity = int(2.0 / error)
    delta = 1.0 / (capacity + 1)
    estimates, total = frequent_items(df, item_col, capacity)
    threshold = F.col("n") * F.lit(support - delta)
    return (
        estimates.crossJoin(F.broadcast(total))
        .where((F.col("estimate") >= threshold) & (F.col("estimate") > 0))
        .select(F.col("item").alias(item_col), F.col("estimate").cast("bigint").alias("hits"))
    )
