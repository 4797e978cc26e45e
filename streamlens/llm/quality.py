"""Text quality classifier: logistic regression on hashed word n-grams, fitted by follow-the-regularised-leader.

Words keep their case, and punctuation counts as words of its own, because shouting
and separators tell good text from bad. A text's features are the counts of its words
and word pairs, scaled to length one, so its score is a sparse dot product with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .labelled import labelled_sample
from .words import hash_words, ngrams, small_batches

#: Weights, and labelled texts used at most.
SLOTS, SAMPLE = 1 << 20, 12_000
#: Models fitted side by side on shares of the sample and then averaged, and passes over a share.
MODELS, PASSES = 6, 4
#: Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 30.0, 1.0, 0.001, 0.0
#: Value of the constant feature.
CONSTANT = 0.1


def features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of each text's words and word pairs, with the constant feature last."""
    words, bounds, _ = hash_words(column, fold_case=False, split_marks=True)
    single, pairs = ngrams(words, 1) % np.uint64(SLOTS), ngrams(words, 2) % np.uint64(SLOTS)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        slots, counts = np.unique(np.concatenate((single[a:b], pairs[a : max(a, b - 1)])), return_counts=True)
        found.append((np.append(slots.astype(np.int64), SLOTS),
                      np.append(counts / max(1.0, np.sqrt(counts @ counts)), CONSTANT)))
    return found


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from ``labels(doc_id, label)``, at most ``SAMPLE`` of them; the last weight is the constant."""
    sample = labelled_sample(docs, labels, SAMPLE).withColumn("model", F.pmod("turn", F.lit(MODELS)))
    found = sample.groupBy("model").applyInArrow(_fit_share, "rows long, weights binary").toArrow().to_pylist()
    if not found:
        return np.zeros(SLOTS + 1, np.float32)
    return np.average([np.frombuffer(x["weights"], np.float32) for x in found], axis=0,
                      weights=[x["rows"] for x in found]).astype(np.float32)


def _fit_share(table: pa.Table) -> pa.Table:
    table = table.sort_by("turn")
    texts, labels = [], table["label"].to_numpy()
    for batch in small_batches(table.to_batches()):
        texts += features(batch["text"])
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    for _ in range(PASSES):
        for (at, x), label in zip(texts, labels, strict=True):
            w = _weights(z[at], n[at])
            g = (_logistic(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return pa.table({"rows": [len(table)], "weights": [_weights(z, n).astype(np.float32).tobytes()]})


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The regularised leader: zero wherever the summed gradient stays below the first penalty."""
    return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scored(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1. A null or empty text gets that of a text without words."""
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            w = held.value
            scores = [_logistic(w[at] @ x) for at, x in features(batch[text_col])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
