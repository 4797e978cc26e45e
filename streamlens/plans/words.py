"""Word counts over prose lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from ..operators.sketches import frequent_items


def line_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per lower-cased space-separated word of each line."""
    return lines.select(F.explode(words(F.col(value_col))).alias("word"))


def word_count(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with exact counts; ties by word in code-point order."""
    counts = line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
    return counts.orderBy(F.col("hits").desc(), F.col("word").asc()).limit(k)


def approx_word_count(lines: DataFrame, k: int = 20, error: float = 0.0005) -> DataFrame:
    """The ``k`` most frequent words from a bounded-memory summary; counts off by at most ``error * N``.

    Any word whose true count beats the exact ``k``-th word by more than
    ``2 * error * N`` is guaranteed to be listed.
    """
    estimates, _ = frequent_items(line_words(lines), "word", int(2.0 / error))
    return (
        estimates.orderBy(F.col("estimate").desc(), F.col("item").asc())
        .limit(k)
        .select(F.col("item").alias("word"), F.col("estimate").cast("bigint").alias("hits"))
    )
