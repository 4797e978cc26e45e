"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(text, label, turn)`` of at most ``limit`` labelled documents, picked by a hash of their id.

    ``labels`` is ``(doc_id, label)``; null labels and ids are left out, and of repeated ids the
    largest label holds. ``turn`` is a random-looking number that depends on the id alone.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null").groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("turn", F.xxhash64("doc_id", F.lit(7))).orderBy("turn", "doc_id").limit(limit)
    )
    # At most `limit` short rows, so they may go to every worker instead of moving the texts.
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label", "turn")
