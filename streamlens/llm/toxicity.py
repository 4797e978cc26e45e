"""Toxicity classifier: two Kneser-Ney bigram models, one of toxic and one of ordinary texts.

A text is judged by its log-likelihoods under the two, per word. Each model mixes how
many different words a word follows with what followed the word before, and both back
off to counts that the classes share, so a rare expression counts for little. Chance
differences of ordinary words would drown the few abusive ones in a long text; so a
word counts by how far the toxic model's preference for it exceeds ``MARGIN``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .labelled import labelled_sample
from .words import MARK, as_long, hash_words, mix, small_batches, sorted_lookup

_U = np.uint64

#: Labelled texts used at most. A quarter of them only sets the scale of the scores.
SAMPLE = 12_000
#: Bytes of text judged together; bounds a task's memory.
JUDGED_BYTES = 1 << 20
DISCOUNT = 1.5
#: Preference, as a log-likelihood ratio, that a word may have by chance.
MARGIN = 1.0
#: Constant and slopes without labelled texts of both classes to set them: every text is then probably ordinary.
NO_SCALE = np.array([-2.0, 0.0, 0.0])
START = _U(0x5D1C0E8B7A3F9264)


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words without ASCII punctuation, the word before each, and where texts start."""
    words, bounds, kinds = hash_words(column, split_marks=True)
    plain = kinds != MARK
    bounds = np.concatenate(([0], np.cumsum(plain)))[bounds]
    words = words[plain]
    before = np.roll(words, 1)
    starts = bounds[:-1]
    before[starts[starts < len(words)]] = START
    return words, before, bounds


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _U(0x9E3779B97F4A7C15) + words)


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Both models and the scale of their scores, from ``labels(doc_id, label)`` with label 1 for toxic."""
    sample = labelled_sample(docs, labels, SAMPLE)
    pairs = (
        sample.where("turn % 4 <> 0").select("text", "label")
        .mapInArrow(_count_pairs, "before long, word long, label int, n long")
        .groupBy("before", "word").agg(*[
            F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)])
    )
    seen = [(F.col(f"n{c}") > 0).cast("long") for c in (0, 1)]
    none = F.lit(0).cast("long")
    words = (
        pairs.select(F.col("before").alias("word"), "n0", "n1", seen[0].alias("next0"), seen[1].alias("next1"),
                     none.alias("prev0"), none.alias("prev1"))
        .union(pairs.select("word", none, none, none, none, *seen))
        .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "next0", "next1", "prev0", "prev1")])
    )
    sums = [F.sum("prev0"), F.sum("prev1"), *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))) for c in ("prev0", "prev1")]]
    sums = words.agg(*[F.coalesce(x, F.lit(0)).cast("double") for x in sums], F.count("*")).first()
    model = {"totals": np.array(sums[:2]), "spared": np.array(sums[2:4]), "words": float(sums[4] + 1)}
    kept = words.toArrow()  # as many as the sample's texts have, whatever the size of the corpus
    order = np.argsort(kept["word"].to_numpy().view(_U))
    model["word"] = kept["word"].to_numpy().view(_U)[order]
    model |= {c: kept[c].to_numpy()[order].astype(np.int32) for c in kept.column_names if c != "word"}
    model["next"] = model["next0"] + model["next1"]
    kept = pairs.where("n0 + n1 > 1").toArrow()
    keys = _pair(*(kept[c].to_numpy().view(_U) for c in ("before", "word")))
    order = np.argsort(keys)
    model |= {"pair": keys[order], "pair_n": np.stack([kept[c].to_numpy()[order].astype(np.int32) for c in ("n0", "n1")])}
    model["scale"] = NO_SCALE
    model["scale"] = _fit_scale(sample.where("turn % 4 = 0").select("text", "label"), model)
    return model


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, before, bounds = text_words(batch["text"])
        label = np.repeat(batch["label"].to_numpy(), np.diff(bounds))
        for c in (0, 1):
            mine = label == c
            _, first, n = np.unique(_pair(before[mine], words[mine]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [as_long(before[mine][first]), as_long(words[mine][first]), pa.array(np.full(len(n), c, np.int32)),
                 pa.array(n, pa.int64())], ["before", "word", "label", "n"])


def evidence(column: pa.Array, model: dict) -> np.ndarray:
    """For each text, what its words say for the toxic model: the mean, and the sum over the root of their number."""
    words, before, bounds = text_words(column)
    sizes = np.diff(bounds)
    if not len(words) or not len(model["word"]):
        return np.zeros((len(sizes), 2))
    at, known = sorted_lookup(model["word"], words)
    came, came_known = sorted_lookup(model["word"], before)
    pair_at, pair_known = sorted_lookup(model["pair"], _pair(before, words))
    prev = np.stack([np.where(known, model[f"prev{c}"][at], 0) for c in (0, 1)])
    n = np.stack([np.where(came_known, model[f"n{c}"][came], 0) for c in (0, 1)])
    pair = np.where(pair_known, model["pair_n"][:, pair_at], 0) if len(model["pair"]) else np.zeros(n.shape)

    shared = (prev.sum(axis=0) + 1) / (model["totals"].sum() + model["words"])
    shared_pair = _back_off(pair.sum(axis=0), n.sum(axis=0), shared, np.where(came_known, model["next"][came], 0))
    logs = []
    for c in (0, 1):
        most = max(model["totals"][c], 1.0)
        word = np.maximum(prev[c] - DISCOUNT, 0) / most + model["spared"][c] / most * shared
        logs.append(np.log(0.5 * word + 0.5 * _back_off(pair[c], n[c], shared_pair, model[f"next{c}"][came])))
    total = np.concatenate(([0.0], np.cumsum(np.maximum(logs[1] - logs[0] - MARGIN, 0))))
    sums = total[bounds[1:]] - total[bounds[:-1]]
    return np.stack([sums / np.maximum(sizes, 1), sums / np.sqrt(np.maximum(sizes, 1))], axis=1)


def _back_off(pair: np.ndarray, n: np.ndarray, lower: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Discounted share of a pair among ``n``; what the discounts spare goes to the lower-order estimate."""
    spared = np.minimum(DISCOUNT * follows, n)
    return np.where(n > 0, (np.maximum(pair - DISCOUNT, 0) + spared * lower) / np.maximum(n, 1), lower)


def _fit_scale(sample: DataFrame, model: dict) -> np.ndarray:
    """Constant and slopes that turn the evidence into a probability, from texts the models have not seen."""
    held = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=JUDGED_BYTES):
            found = evidence(batch["text"], held.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1]), batch["label"]], ["mean", "root", "label"])

    rows = sample.mapInArrow(run, "mean double, root double, label int").toArrow()
    if len(rows["label"].unique()) < 2:
        return NO_SCALE
    x = np.stack([np.ones(len(rows)), rows["mean"].to_numpy(), rows["root"].to_numpy()], axis=1)
    y, w = rows["label"].to_numpy(), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 1e-2 * w)
    return w


def scored(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic. Texts without words get the probability at no evidence.

    A column ``score`` that is there already is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, JUDGED_BYTES):
            found = evidence(batch[text_col], held.value)
            w = held.value["scale"]
            p = 1 / (1 + np.exp(-np.clip(w[0] + found @ w[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
