"""Benchmark passages in training texts, found by greedy string tiling.

A text and a benchmark item that share a run of words are laid against each other.
The longest common run not yet covered becomes a tile, then the next longest, until
none of ``seed`` words is left. An item counts as leaked if tiles cover enough of it,
in whatever order they stand in the text.

Runs are compared by rolling (Karp-Rabin) hashes, for one length at a time, so that memory
grows with the text and the item and not with the number of places where they agree. Words are
lower-cased (A-Z) and stripped of ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import MARK, hash_words, ngrams, run_hashes, run_sums, small_batches, sorted_lookup

#: Bytes of benchmark text that are sent to the workers at a time; more items take more passes. A word takes
#: 32 bytes of the index and two bytes of text or more, so the index stays below 16 times this.
SLICE_BYTES = 16 << 20


def plain_words(column: pa.Array) -> list[np.ndarray]:
    """Each text's words as hashes, without punctuation."""
    words, bounds, kinds = hash_words(column, split_marks=True)
    kept = np.concatenate(([0], np.cumsum(kinds != MARK)))[bounds]
    return np.split(words[kinds != MARK], kept[1:-1]) if len(column) else []


def leaks(docs: DataFrame, items: DataFrame, seed: int = 5, coverage: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, coverage, tiles, longest)`` for each text and the benchmark items it holds.

    ``items`` is ``(item_id, text)``. ``coverage`` is the covered share of the item's words, ``tiles`` the
    number of runs and ``longest`` the words in the longest. Items shorter than ``seed`` words cannot be told
    from chance and match nothing; so do null and empty texts. Rows that repeat are reported each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = 1 + size // SLICE_BYTES
    found = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).toArrow()
        held = docs.sparkSession.sparkContext.broadcast(_index(rows, seed))
        found.append(texts.mapInArrow(_match(held, seed, coverage), "doc_id long, item_id long, coverage double, "
                                      "tiles int, longest int"))
    return reduce(DataFrame.union, found)


def _index(rows: pa.Table, seed: int) -> dict:
    """The items' words and, sorted by hash, where each run of ``seed`` words stands."""
    words = plain_words(rows["text"])
    grams = [ngrams(w, seed) for w in words]
    every = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    item = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])[order]
    place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, int)]).astype(np.int32)[order]
    keys, first = np.unique(every[order], return_index=True)
    return {"ids": rows["item_id"].to_pylist(), "words": words, "keys": keys,
            "bounds": np.append(first, len(every)), "item": item, "place": place}


def _match(held, seed: int, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in small_batches(batches):
            rows = []
            for doc_id, words in zip(batch["doc_id"].to_pylist(), plain_words(batch["text"]), strict=True):
                for item, spots in _candidates(ngrams(words, seed), index, seed, coverage):
                    whole = index["words"][item]
                    tiles = tile(whole, *_near(words, spots, seed), seed)
                    covered = sum(tiles) / len(whole)
                    if covered >= coverage:
                        rows.append((doc_id, index["ids"][item], covered, len(tiles), max(tiles)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "item_id", "coverage", "tiles", "longest"])

    types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
    return run


def _candidates(grams: np.ndarray, index: dict, seed: int, coverage: float) -> Iterator[tuple[int, np.ndarray]]:
    """The items that a text may cover well enough, with the places in the text of the runs that they share.

    An item's words outside all shared runs cannot be covered, which rules most items out.
    """
    at, known = sorted_lookup(index["keys"], grams)
    spots = np.flatnonzero(known)
    if not len(spots):
        return
    at = at[spots]
    keys = np.unique(at)
    low, many = index["bounds"][keys], index["bounds"][keys + 1] - index["bounds"][keys]
    entry = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
    item, place, key = index["item"][entry], index["place"][entry], np.repeat(keys, many)
    order = np.lexsort((place, item))
    item, place, key = item[order], place[order], key[order]
    ends = np.flatnonzero(np.diff(item)) + 1
    for a, b in zip([0, *ends], [*ends, len(item)], strict=True):
        within = np.minimum(np.diff(place[a:b]), seed).sum() + seed
        if within / len(index["words"][item[a]]) >= coverage:
            yield int(item[a]), spots[np.isin(at, key[a:b])]


def _near(words: np.ndarray, spots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's words in the runs at ``spots`` and the one after each stretch, and which of them are such ends."""
    inside = np.zeros(len(words) + 1, bool)
    for k in range(seed):
        inside[spots + k] = True
    kept = np.flatnonzero(inside[:-1] | np.concatenate(([False], inside[:-2])))
    return words[kept], ~inside[kept]


def tile(item: np.ndarray, text: np.ndarray, blocked: np.ndarray, least: int) -> list[int]:
    """Lengths of the tiles: always the longest common run of free words, until none of ``least`` words is left.

    Among runs of one length the first in the item is taken, then the first in the text. ``blocked`` words of the
    text are not free.
    """
    sums, taken = (run_sums(item), run_sums(text)), (np.zeros(len(item), bool), blocked.copy())
    tiles, size = [], min(len(item), len(text))
    while size >= least:
        size = _longest(sums, taken, least, size)
        if size < least:
            break
        (places, wanted), (spots, found) = (_free_runs(s, t, size) for s, t in zip(sums, taken, strict=True))
        order = np.argsort(found, kind="stable")
        spots, found = spots[order], found[order]
        first, after = (np.searchsorted(found, wanted, side).tolist() for side in ("left", "right"))
        untried = {}
        for i, a, b in zip(places.tolist(), first, after, strict=True):
            if a == b or taken[0][i : i + size].any():
                continue
            k = untried.get(a, a)
            while k < b and taken[1][spots[k] : spots[k] + size].any():
                k += 1
            untried[a] = k
            if k < b:
                taken[0][i : i + size] = taken[1][spots[k] : spots[k] + size] = True
                tiles.append(size)
        size -= 1
    return tiles


def _free_runs(sums: np.ndarray, taken: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` free words start, and their hashes."""
    before = np.concatenate(([0], np.cumsum(taken)))
    starts = np.flatnonzero(before[size:] == before[:-size])
    return starts, run_hashes(sums, size)[starts]


def _longest(sums, taken, least: int, most: int) -> int:
    """Length of the longest common free run up to ``most``; below ``least`` if there is none."""
    low = least - 1
    while low < most:
        size = (low + most + 1) // 2
        wanted, found = (_free_runs(s, t, size)[1] for s, t in zip(sums, taken, strict=True))
        if len(wanted) and len(found) and np.isin(wanted, found).any():
            low = size
        else:
            most = size - 1
    return low
