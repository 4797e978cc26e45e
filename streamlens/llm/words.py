"""Words of Arrow text columns as 64-bit hashes, computed over whole byte buffers with numpy.

A word's hash is a polynomial of its bytes modulo 2**64, so all words of a batch
come from a few array operations, and A-Z is lower-cased by the byte table
instead of by a pass over the text. Equal words have equal hashes in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes hashed at a time; bounds the working memory whatever the batch or document size.
WINDOW = 1 << 20

SPACE, WORD, MARK = 0, 1, 2

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_classes(split_marks: bool) -> np.ndarray:
    """Class of each byte: space (0x20, 0x09-0x0D), word, and with ``split_marks`` ASCII punctuation apart."""
    classes = np.full(256, WORD, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = SPACE
    if split_marks:
        classes[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = MARK
    return classes


def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; 0 for spaces, and the same for A-Z as for a-z if folded."""
    values = mix(np.arange(1, 257, dtype=_U) * _U(0xD1342543DE82EF95))
    values[[0x20, *range(0x09, 0x0E)]] = 0
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, _U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


@lru_cache(maxsize=8)
def _tables(fold_case: bool, split_marks: bool) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(fold_case), byte_classes(split_marks)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and where each text starts (one more entry than texts). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(
    column: pa.Array, fold_case: bool = True, split_marks: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, where each text's words start (one more entry than texts), and classes.

    Words are runs of bytes other than 0x20 and 0x09-0x0D. With ``split_marks`` runs of
    ASCII punctuation are words of their own, of class ``MARK``.
    """
    data, bounds = text_bytes(column)
    hashes, starts, kinds = located_words(data, bounds, *_tables(fold_case, split_marks))
    return hashes, np.searchsorted(starts, bounds), kinds


def located_words(data: np.ndarray, bounds: np.ndarray, values: np.ndarray, classes: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and class of each run of bytes of one class other than ``SPACE``; runs end with their text.

    ``values`` and ``classes`` hold a number to hash and a class for each byte; spaces have value 0.
    """
    hashes, starts, kinds = [], [], []
    at = 0
    while at < len(data):
        end = _cut(data, classes, at, min(at + WINDOW, len(data)))
        part = data[at:end]
        kind = classes[part]
        before = np.empty_like(kind)
        before[0] = SPACE
        before[1:] = kind[:-1]
        lo, hi = np.searchsorted(bounds, [at, end])
        before[bounds[lo:hi] - at] = SPACE
        first = np.flatnonzero((kind != SPACE) & (kind != before))
        if len(first):
            size = max(WINDOW, len(part))
            terms = values[part] * _powers(_BASE, size)[: len(part)]
            sums = np.add.reduceat(terms, first)
            hashes.append(mix(sums * _powers(_INVERSE, size)[first]))
            starts.append(first + at)
            kinds.append(kind[first])
        at = end
    if not hashes:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.uint8)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(kinds)


def word_ends(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the words that begin at ``starts`` end: at the next space, or with their text."""
    spaces = np.append(np.flatnonzero(classes[data] == SPACE), len(data))
    return np.minimum(spaces[np.searchsorted(spaces, starts)], bounds[np.searchsorted(bounds, starts, side="right")])


def _cut(data: np.ndarray, classes: np.ndarray, at: int, end: int) -> int:
    """The end of a window, moved to just after a space so that no word is cut; a longer word extends it."""
    if end == len(data):
        return end
    back = max(at, end - 4096)
    spaces = np.flatnonzero(classes[data[back:end]] == SPACE)
    if len(spaces):
        return back + int(spaces[-1]) + 1
    while end < len(data):
        ahead = np.flatnonzero(classes[data[end : end + WINDOW]] == SPACE)
        if len(ahead):
            return end + int(ahead[0]) + 1
        end = min(end + WINDOW, len(data))
    return end


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; order matters, and runs of different widths differ."""
    if len(words) < width:
        return np.zeros(0, _U)
    total = np.full(len(words) - width + 1, width, _U)
    for k in range(width):
        total = total * _U(_BASE) + words[k : len(words) - width + 1 + k]
    return mix(total)


def run_sums(words: np.ndarray) -> np.ndarray:
    """Running sums from which ``run_hashes`` takes the hashes of runs of any width."""
    powers = _powers(_BASE, max(WINDOW, len(words)))[: len(words)]
    return np.concatenate((np.zeros(1, _U), np.cumsum(words * powers, dtype=_U)))


def run_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, at the same cost for any width; compare runs of one width only."""
    count = len(sums) - width
    return (sums[width:] - sums[:count]) * _powers(_INVERSE, max(WINDOW, count))[:count]


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``width``-word shingles; a shorter text is one shingle, one without words none."""
    words, bounds, _ = hash_words(column)
    grams = ngrams(words, width)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(grams[a : b - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(ngrams(words[a:b], b - a) if b > a else words[:0])
    return sets


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark longs with the same bits."""
    return pa.array(x.view(np.int64))


def sorted_lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 * WINDOW
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
