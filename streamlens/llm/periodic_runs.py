"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a period, at least twice as long as the period, that its
neighbouring words would break. Its words and the same words one period later are a
maximal pair: two equal stretches with different words before them and after them. So the
maximal pairs that are at most their own length apart are the runs, and none needs to be
extended.

Pairs are found in the tree of common beginnings: the places of a text in the order of what
follows them are joined from the longest common beginnings down, each set of places listed by
position together with the word before each place. Only places are kept that share their next
words with another place behind a different word; in most texts there are none.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hash_words, mix, ngrams, small_batches

_U = np.uint64


def periodic_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each text.

    ``runs`` holds ``(start, length, period)`` in words, by start and then period, for every stretch of at
    least ``min_words`` words and two periods that no neighbouring word extends. ``collapsed`` is the text
    with one space between words and without the words that repeat a run's first period. Words are runs
    without ASCII white space, compared as written. Null and empty texts have no runs and collapse to an
    empty text. Repeated rows are each kept; other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("a run has two words at least")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds, _ = hash_words(batch["text"], fold_case=False)
            found = runs_of(words, bounds, min_words)
            texts = [b" ".join(_without_repeats((text or "").encode().split(), runs)).decode()
                     for text, runs in zip(batch["text"].to_pylist(), found, strict=True)]
            flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
            ends = np.cumsum([0, *map(len, found)])
            runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(texts)],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept).tolist()]


def runs_of(words: np.ndarray, bounds: np.ndarray, min_words: int) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs in each text, from the hashes of all words and where texts start."""
    least = (min_words + 1) // 2  # words that the two halves of a pair share at least
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    if len(words) < least:
        return found
    words = mix(words + text.astype(_U) * _U(0x9E3779B97F4A7C15))  # so that texts share no words
    before = np.roll(words, 1)
    before[bounds[:-1][sizes > 0]] = 0

    # Only texts in which the same words follow different ones can have a run.
    grams = ngrams(words, least)
    order = np.argsort(grams)
    for group in _differing(order, grams[order[1:]] == grams[order[:-1]], before):
        found[text[order[group.start]]] = None
    chosen = np.array([f is None for f in found])
    if not chosen.any():
        return found
    held = np.flatnonzero(chosen[text])
    words, before, text = words[held], before[held], text[held]
    starts = np.concatenate(([0], np.cumsum(sizes * chosen)))
    order, common = _suffix_order(words, starts[text + 1])

    best: dict[tuple[int, int], int] = {}
    for group in _differing(order, common >= least, before):
        inner = slice(group.start, group.stop - 1)
        for start, length, period in _pairs(order[group].tolist(), before[order[group]].tolist(), common[inner]):
            if length >= min_words:
                best[start, length] = min(period, best.get((start, length), period))
    found = [f or [] for f in found]
    for (start, length), period in sorted(best.items(), key=lambda run: (run[0][0], run[1])):
        found[text[start]].append((start - int(starts[text[start]]), length, period))
    return found


def _differing(order: np.ndarray, same: np.ndarray, before: np.ndarray) -> list[slice]:
    """Stretches of ``order`` whose neighbours are the ``same`` and that come behind at least two different words."""
    first = np.flatnonzero(np.concatenate(([True], ~same)))
    behind = before[order]
    differ = np.minimum.reduceat(behind, first) != np.maximum.reduceat(behind, first)
    ends = np.append(first[1:], len(order))
    return [slice(a, b) for a, b in zip(first[differ].tolist(), ends[differ].tolist(), strict=True)]


def _suffix_order(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the order of what follows them in their text, and how many words neighbours share.

    Ranks by the first 1, 2, 4, ... words, until all differ. A text's end comes after all words.
    """
    size = len(words)
    here = np.arange(size)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    step = 1
    while ranks[-1].max() < size - 1:
        ahead = np.where(here + step < ends, ranks[-1][np.minimum(here + step, size - 1)], size)
        keys = ranks[-1].astype(np.int64) << 32 | ahead
        ranks.append(np.unique(keys, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        x, y = a + common, b + common
        inside = (x < ends[a]) & (y < ends[b])
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        common += (inside & (ranks[k][x] == ranks[k][y])) * (1 << k)
    return order, common


def _pairs(places: list[int], before: list[int], common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs at most their own length apart, as runs; some are given with a multiple of their period too.

    ``common[k]`` is what places k and k + 1 share. Joining goes from the largest down, so all
    places of two sets share just as much across as the two that join them. The second half of a
    run is the next place after the first that begins alike, so nearest places suffice.
    """
    word = dict(zip(places, before, strict=True))
    sets = [[p] for p in places]
    low, high = list(range(len(places))), list(range(len(places)))
    for k in np.argsort(-common, kind="stable").tolist():
        shared = int(common[k])
        first, last = low[k], high[k + 1]
        into, new = sets[first], sets[k + 1]
        if len(into) < len(new):
            into, new = new, into
        for place in new:
            at = bisect_left(into, place)
            for a, b in ((into[at - 1] if at else None, place), (place, into[at] if at < len(into) else None)):
                if a is not None and b is not None and b - a <= shared and word[a] != word[b]:
                    yield a, b - a + shared, b - a
        for place in new:
            insort(into, place)
        sets[first], sets[k + 1] = into, []
        low[last], high[first] = first, last
