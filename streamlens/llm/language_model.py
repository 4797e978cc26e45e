"""Bigram language model in a log-frequency Bloom filter.

Word counts are exact. Counts of word pairs are quantised to powers of two and kept
in a filter: a pair is entered once for each level up to the logarithm of its count,
and the count is read back, as the mean of its level, by probing for level after level
until one is missing. A pair that was never seen passes for one seen once in about one of
2**FIRST_HASHES cases; the shares of all words after another one allow for those that do,
so that they add up to about 1.

The filter is built in parts by hash of the pair, each sized by what it holds. Texts are
dealt into groups. Each group sends its distinct words and pairs to the parts that hold them,
with how often it learns from them, and gets back their counts. So no task holds more than
its parts or its group, and the texts are read three times however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialise
from .words import SPACE, byte_classes, hash_words, mix, small_batches, text_bytes

_U = np.uint64

#: Probes for a pair itself and for each higher level of its count, and bits of filter per probe; about half of
#: the bits are then set.
FIRST_HASHES, HASHES, BITS = 14, 6, 1.443
#: Bits of a pair's hash that are kept below its part number.
PAIR_BITS = 40
#: Pairs in a part of the filter, on average, and the logarithm of how many parts one task group builds.
PART_PAIRS, BUNDLE_BITS = 100_000, 3
#: Learnt tokens whose words are counted in one group, on average.
TABLE_WORDS = 1 << 21
#: Bytes of text in a group, on average.
SEGMENT_BYTES = 4 << 20
#: Weight of what followed the previous word, against the word's own frequency.
PAIR_WEIGHT = 0.1

END, START = _U(0x1D8AF066D4A1C2B7), _U(0x73C50E5F1E9B8A46)

#: Added to the numbers of word tables, so that they differ from those of filter parts.
_WORDS = -(1 << 24)


def score_texts(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under the model learnt from the rows where ``learn_col`` is true.

    Tokens are the words (runs without ASCII white space, A-Z lower-cased) and one end
    per text. With ``c`` a word's count, ``N`` all tokens and ``V`` distinct ones learnt::

        base  = (c + 1) / (N + V + 1)
        score = (1 - PAIR_WEIGHT) * base + PAIR_WEIGHT * count(previous, word) / (count(previous) + chance)

    with ``chance`` the number of words that pass for followers of the previous one without having followed it.

    Returns ``doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score`` for every row. A null
    text is an empty one. Without anything to learn from, each token has probability 1.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(learn_col), F.lit(False)).alias("learnt"))
    size, total = texts.select("text", "learnt").mapInArrow(_sizes, "size long, learnt long").agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("learnt"), F.lit(0))).first()
    grouped = texts.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SEGMENT_BYTES + 1)))

    part_bits = _part_bits(total, PART_PAIRS)
    asked = grouped.select("group", "text", "learnt").groupBy("group").applyInArrow(
        _ask(part_bits, _part_bits(total, TABLE_WORDS)), "part int, group long, keys binary, counts binary")
    answers = materialise(asked.groupBy("part").applyInArrow(
        _answer, "part int, group long, counts binary, distinct array<long>, learnt array<long>"), "counts")
    distinct = answers.where("part < 0").agg(F.coalesce(F.sum(F.col("distinct")[0]), F.lit(0))).first()[0]
    return grouped.groupBy("group").cogroup(
        answers.where("group is not null").select("part", "group", "counts").groupBy("group")
    ).applyInArrow(
        _score(total, distinct, _level_means(answers), part_bits),
        "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all texts, the token before each, and where texts start."""
    words, bounds, _ = hash_words(column)
    every = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.roll(every, 1)
    before[bounds[:-1]] = START
    return every, before, bounds


def pair_hashes(before: np.ndarray, every: np.ndarray) -> np.ndarray:
    return mix(before * _U(0x9E3779B97F4A7C15) + every)


def _tally(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    x = np.sort(x)
    first = np.flatnonzero(np.concatenate(([True], x[1:] != x[:-1]))) if len(x) else np.zeros(0, np.int64)
    return x[first], np.diff(np.append(first, len(x)))


def _part_bits(total: int, size: int) -> int:
    """Bits that number parts of about ``size`` tokens each."""
    return min(64 - PAIR_BITS, (total // size).bit_length())


def _pairs(before: np.ndarray, every: np.ndarray, part_bits: int) -> np.ndarray:
    """Pairs as numbers that begin with the part of the filter that holds them."""
    return pair_hashes(before, every) >> _U(64 - PAIR_BITS - part_bits)


def _planes(x: np.ndarray) -> bytes:
    """Numbers by planes of bytes: in ascending order the upper planes compress well."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8")[:, 0]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of text, and tokens to learn from."""
    for batch in small_batches(batches):
        data, bounds = text_bytes(batch["text"])
        inside = np.append(byte_classes(False)[data] != SPACE, False)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[bounds] = inside[bounds]
        words = np.diff(np.append(0, np.cumsum(starts))[bounds])
        yield pa.RecordBatch.from_pydict(
            {"size": [len(data) + len(words)], "learnt": [int((words + 1)[batch["learnt"].to_numpy(False)].sum())]})


def _ask(part_bits: int, word_bits: int):
    """A group's distinct words and pairs in ascending order, each part's together, and how often they are learnt."""
    def run(texts: pa.Table) -> pa.Table:
        every, before, bounds = tokens(texts["text"])
        learnt = np.repeat(texts["learnt"].to_numpy(), np.diff(bounds))
        rows = []
        for found, shift, first in (
                (every, 64 - word_bits, _WORDS),
                (_pairs(before, every, part_bits), PAIR_BITS + min(part_bits, BUNDLE_BITS), 0)):
            keys, _ = _tally(found)
            seen, n = _tally(found[learnt])
            counts = np.zeros(len(keys), np.int64)
            counts[np.searchsorted(keys, seen)] = n
            part = (keys >> _U(shift)).astype(np.int64) if shift < 64 else np.zeros(len(keys), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
            rows += [(int(part[a]) + first, _planes(keys[a:b]), _planes(counts[a:b]))
                     for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        part, keys, counts = zip(*rows, strict=True)
        return pa.table({"part": pa.array(part, pa.int32()), "group": [texts["group"][0].as_py()] * len(part),
                         "keys": keys, "counts": counts})

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all groups of the words of one table, or levels of the pairs in some parts of the filter.

    A last row, of no group, says how many different ones were learnt and how often, by level.
    """
    keys = [_from_planes(x).view(_U) for x in asked["keys"].to_pylist()]
    found, back = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(back, np.concatenate([_from_planes(x) for x in asked["counts"].to_pylist()])).astype(np.int64)
    part = asked["part"][0].as_py()
    if part < 0:
        counts, distinct, learnt = n, [np.count_nonzero(n)], [n.sum()]
    else:
        level = np.log2(n[n > 0]).astype(np.int64)
        distinct, learnt = np.bincount(level), np.bincount(level, n[n > 0]).astype(np.int64)
        number = found >> _U(PAIR_BITS)
        cuts = np.flatnonzero(np.diff(number)) + 1
        counts = np.concatenate([_levels(*x) for x in zip(np.split(found, cuts), np.split(n, cuts), strict=True)])
    ends = np.cumsum([len(k) for k in keys])
    replies = [_planes(x) if part < 0 else x.tobytes() for x in np.split(counts[back], ends[:-1])]
    none = [None] * len(keys)
    return pa.table({
        "part": pa.array([part] * (len(keys) + 1), pa.int32()), "group": [*asked["group"].to_pylist(), None],
        "counts": pa.array([*replies, None], pa.binary()),
        "distinct": pa.array([*none, distinct], pa.list_(pa.int64())),
        "learnt": pa.array([*none, learnt], pa.list_(pa.int64()))})


def _levels(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Levels, from 1, that one part of the filter gives for pairs; 0 for those that are not in it.

    The part is made of the pairs that were learnt, with ``n`` above 0.
    """
    found = pairs[n > 0]
    levels = np.zeros(len(pairs), np.uint8)
    if not len(found):
        return levels
    level = np.log2(n[n > 0]).astype(np.int64)
    size = int(BITS * (FIRST_HASHES + HASHES * level).sum()) + 8 & ~7
    bits = np.zeros(size, bool)
    for k in range(int(level.max()) + 1):
        for probe in _probes(found[level >= k], k, _U(size)):
            bits[probe] = True
    left, k = np.arange(len(pairs)), 0
    while len(left):
        there = np.ones(len(left), bool)
        for probe in _probes(pairs[left], k, _U(size)):
            there &= bits[probe]
        left, k = left[there], k + 1
        levels[left] = k
    return levels


def _level_means(answers: DataFrame) -> np.ndarray:
    """Mean count of the pairs of each level, from 1; 0 for level 0."""
    levels = answers.where("part >= 0").select(
        F.posexplode(F.arrays_zip("distinct", "learnt")).alias("level", "x")).groupBy("level").agg(
        (F.sum("x.learnt") / F.greatest(F.sum("x.distinct"), F.lit(1))).alias("mean")).orderBy("level").toArrow()
    return np.concatenate([[0.0], levels["mean"].to_numpy(), 2.0 ** np.arange(len(levels), 64)])


def _probes(pairs: np.ndarray, level: int, size) -> Iterator[np.ndarray]:
    """Positions to set or test for pairs at a level of their counts."""
    at = mix(pairs + _U((level + 1) * 0xA24BAED4963EE407 & (1 << 64) - 1))
    step = mix(at) | _U(1)
    for _ in range(HASHES if level else FIRST_HASHES):
        yield at % size
        at = at + step


def _score(total: int, distinct: int, means: np.ndarray, part_bits: int):
    size, chance, own_weight = total + distinct + 1, distinct * 0.5**FIRST_HASHES, 1 - PAIR_WEIGHT if total else 1.0

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        every, before, bounds = tokens(texts["text"])
        answers = answers.sort_by("part")
        words = np.count_nonzero(answers["part"].to_numpy() < 0)
        counts = answers["counts"].to_pylist()
        own = np.concatenate([_from_planes(x) for x in counts[:words]])[np.unique(every, return_inverse=True)[1]]
        levels = np.frombuffer(b"".join(counts[words:]), np.uint8)
        count = means[levels[np.unique(_pairs(before, every, part_bits), return_inverse=True)[1]]]
        ahead = np.roll(own, 1)  # before a text's first word stands an end: there are as many starts as ends
        follows = np.where(ahead > 0, np.minimum(count / (np.maximum(ahead, 1) + chance), 1.0), 0.0)
        share = (own + 1) / size

        def sums(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, bounds[:-1])

        return pa.table({
            "doc_id": texts["doc_id"], "learnt": texts["learnt"], "n_tokens": np.diff(bounds),
            "n_known": sums((own > 0).astype(np.int64)), "train_tokens": np.full(len(texts), total),
            "base_score": sums(np.log10(share)),
            "score": sums(np.log10(own_weight * share + PAIR_WEIGHT * follows))})

    return run
