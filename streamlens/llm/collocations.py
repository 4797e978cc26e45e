"""Phrases whose words belong together, mined set by set from occurrence relations.

The relation of length k holds the places at which frequent phrases of k words stand, sorted
by piece of text and place. Neighbouring places of it are joined into phrases of k + 1 words,
these are counted in groups, and only occurrences of frequent groups make up the next
relation: a phrase cannot be frequent unless its parts are. The texts themselves are the
first relation; the others are written to shared storage.

Most phrases are rare, so they are sorted out before the count: 32 bits of each occurrence go to
the part of the hashes that it belongs to, which sorts them and finds those that come often enough.

A relation is stored as rows of word hashes in text order, with 0 where a frequent phrase
ends that the next place does not carry on, so the join is one of neighbours in a row. The
groups that stay are known to every task by a bit map of fixed size. A group that passes by
chance costs work, not a wrong result, as the phrases that pass are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialise
from .words import (SPACE, WORD, as_long, byte_values, located_words, mix, ngrams, small_batches, text_bytes, word_ends)

_U = np.uint64

#: Phrases counted together before the counts are handed on, bytes of text or of a relation read together, and
#: words in a stored row; all bound a task's memory.
COUNT_WINDOW, READ_BYTES, ROW_WORDS = 1 << 19, 1 << 20, 1 << 8
#: Occurrences that are sorted together to find the frequent ones, about, and those whose phrases are counted together.
PART_PHRASES, PART_COUNTS = 1 << 22, 1 << 20
#: Bits of the map of frequent groups that every task gets: 16 MB.
MAP_BITS = 1 << 27
_MAP_PART = 8 * 4096  # bits in each part that Spark makes of a bit map

PIECE_ENDS = b".,;:!?\n\v\f\r"


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000,
                 text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The phrases of each language whose parts most often stand together.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs; A-Z count as
    a-z. Everything is counted per ``group_col``, null being ``und``. Phrases of 2 to ``longest`` words with
    ``min_count`` occurrences or more (``a``, overlapping ones included) are scored by where they fall apart most
    easily: the least ``floor(2000000 * a / (l + r))`` over all cuts into a first part with ``l`` and a rest
    with ``r`` occurrences, the earliest of equal ones. A phrase is left out if a longer one that holds it
    has ``covered_percent`` of its occurrences or more.

    Returns each language's first ``top`` by score, count and then phrase: ``lang, rank, phrase, a, l, r, n,
    score``, with ``n`` the number of all its words. Null and empty texts have no words; repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word long, spelled string, n long").groupBy(
        "lang", "word", "spelled").agg(F.sum("n").alias("n"))
    frequent = F.col("n") >= min_count
    words = materialise(  # rare words together, as one row without a word
        counted.groupBy("lang", F.when(frequent, F.col("word")).alias("word"),
                        F.when(frequent, F.col("spelled")).alias("spelled")).agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where("word is not null")

    groups = [words.select(F.array("word").alias("words"), "n")]
    relation, read, passing = texts, _text_words, _bit_map(words.select(F.col("word").alias("key")))
    for size in range(2, longest + 1):
        relation = materialise(relation.mapInArrow(_extended(read, size - 1, passing), "words binary"), "occurrences")
        read, passing = _stored_words, _bit_map(_often(relation, size, min_count))
        groups.append(materialise(_counted(relation, size, passing, min_count), "phrases"))
    phrases = reduce(DataFrame.union, groups)
    return _ranked(_uncovered(phrases, covered_percent), phrases, words, totals, top)


# ---- occurrence relations ---------------------------------------------------------------------------------------

_CLASSES = np.full(256, WORD, np.uint8)
_CLASSES[[0x20, 0x09, *PIECE_ENDS]] = SPACE
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_VALUES = byte_values(True)
_VALUES[list(PIECE_ENDS)] = 0


def _words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, each language's its own; their first bytes; the texts' bytes and where texts start."""
    data, bounds = text_bytes(batch["text"])
    words, starts, _ = located_words(data, bounds, _VALUES, _CLASSES)
    langs = batch["lang"].to_pylist()
    salt = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    text = np.searchsorted(bounds, starts, side="right") - 1
    return mix(words + np.array([salt[lang] for lang in langs], _U)[text]), starts, text, data, bounds


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of texts, and for each the number of its piece."""
    for batch in small_batches(batches, size=READ_BYTES):
        words, starts, text, data, _ = _words_of(batch)
        yield words, np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts] + text if len(words) else text


def _stored_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same from a stored relation, whose stretches end with 0."""
    for batch in small_batches(batches, "words", READ_BYTES):
        words = np.frombuffer(b"".join(batch["words"].to_pylist()), _U)
        inside = words != 0
        yield words[inside], np.cumsum(~inside, dtype=np.int32)[inside]


def _keys(words: np.ndarray, size: int) -> np.ndarray:
    return words if size == 1 else ngrams(words, size)


def _extended(read, size: int, frequent: Broadcast):
    """Where two frequent phrases of ``size`` words begin at neighbouring places of one piece, as a relation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, piece in read(batches):
            kept = _passes(frequent, _keys(words, size))
            pairs = np.flatnonzero(kept[:-1] & kept[1:] & (piece[: max(0, len(piece) - size)] == piece[size:]))
            if not len(pairs):
                continue
            # Each pair gives its first word, and the last of a stretch also the others and a 0.
            width = np.where(np.append(pairs[1:], -1) != pairs + 1, size + 2, 1)
            ends = np.cumsum(width)
            taken = np.arange(ends[-1]) + np.repeat(pairs - ends + width, width)
            out = words[np.minimum(taken, len(words) - 1)]
            out[ends[width > 1] - 1] = 0
            stops = ends[width > 1]
            stops = stops[np.append(np.diff(stops // ROW_WORDS) > 0, True)]
            offsets = np.append(0, 8 * stops).astype(np.int32)
            rows = pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays([rows], ["words"])

    return run


def _passes(frequent: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Whether the keys' bits are set."""
    slot = keys & _U(MAP_BITS - 1)
    return (frequent.value[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8) & 1).astype(bool)


def _bit_map(groups: DataFrame) -> Broadcast:
    """A broadcast map with the bits of the groups' keys set; of the same size however many they are."""
    slot = F.pmod("key", F.lit(MAP_BITS))
    parts = groups.groupBy(F.floor(slot / _MAP_PART).alias("part")).agg(
        F.bitmap_construct_agg(F.pmod(slot, F.lit(_MAP_PART))).alias("bits")).toArrow()
    bits = np.zeros((MAP_BITS // _MAP_PART, _MAP_PART // 8), np.uint8)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[part] = np.frombuffer(found, np.uint8)
    return groups.sparkSession.sparkContext.broadcast(bits.ravel())


# ---- counts -----------------------------------------------------------------------------------------------------

def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, size=2 * READ_BYTES):
        words, starts, text, data, bounds = _words_of(batch)
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        lower = _LOWER[data].tobytes()
        ends = word_ends(data, bounds, starts[first], _CLASSES).tolist() if len(first) else []
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(text[first])), as_long(found),
             pa.array([lower[a:b].decode() for a, b in zip(starts[first].tolist(), ends, strict=True)], pa.string()),
             pa.array(n, pa.int64())], ["lang", "word", "spelled", "n"])


def _phrase_keys(words: np.ndarray, piece: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at which a phrase lies within one piece, and the phrases' keys."""
    at = np.flatnonzero(piece[: max(0, len(piece) - size + 1)] == piece[size - 1 :])
    return at, ngrams(words, size)[at]


def _edges(relation: DataFrame, size: int) -> np.ndarray:
    """Where to cut the range of keys, so that a part has about ``size`` occurrences at most."""
    parts = 1 + relation.count() * ROW_WORDS // size
    return np.arange(1, parts, dtype=_U) * _U(((1 << 64) - 1) // parts)


def _dealt(keys: np.ndarray, edges: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part that sorted keys fall into, with the part's values of each column as bytes."""
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    part = np.flatnonzero(np.diff(cuts))
    spans = list(zip(cuts[part].tolist(), cuts[part + 1].tolist(), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), *(pa.array([c[a:b].tobytes() for a, b in spans], pa.binary())
                                       for c in columns.values())], ["part", *columns])


def _often(relation: DataFrame, size: int, min_count: int) -> DataFrame:
    """The low 32 bits (``key``) of all phrases with ``min_count`` occurrences or more, and of few others."""
    edges, min_count = _edges(relation, PART_PHRASES), max(1, min_count)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = [], 0
        for words, piece in _stored_words(batches):
            held.append(_phrase_keys(words, piece, size)[1])
            many += len(held[-1])
            if many >= 2 * COUNT_WINDOW:
                yield dealt(np.concatenate(held))
                held, many = [], 0
        if many:
            yield dealt(np.concatenate(held))

    def dealt(keys: np.ndarray) -> pa.RecordBatch:
        keys.sort()
        # More than min_count of one phrase tell no more.
        keys = keys[np.append(np.ones(min(min_count, len(keys)), bool), keys[min_count:] != keys[:-min_count])]
        return _dealt(keys, edges, low=keys.astype("<u4"))

    def find(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["low"].to_pylist()), "<u4").copy()
        keys.sort()
        found = np.unique(keys[min_count - 1 :][keys[min_count - 1 :] == keys[: max(0, len(keys) - min_count + 1)]])
        return pa.table({"key": pa.array(found, pa.int64())})

    return relation.mapInArrow(deal, "part int, low binary").groupBy("part").applyInArrow(find, "key long")


def _counted(relation: DataFrame, size: int, passing: Broadcast, min_count: int) -> DataFrame:
    """Phrases (``words``) with ``min_count`` occurrences or more, of those that pass, and their number ``n``."""
    edges = _edges(relation, PART_COUNTS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = [], 0
        for words, piece in _stored_words(batches):
            at, keys = _phrase_keys(words, piece, size)
            kept = _passes(passing, keys)
            at = at[kept]
            held.append((keys[kept], np.stack([words[at + k] for k in range(size)], axis=1)))
            many += len(at)
            if many >= COUNT_WINDOW:
                yield tally(held)
                held, many = [], 0
        if many:
            yield tally(held)

    def tally(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, first, n = np.unique(np.concatenate([k for k, _ in held]), return_index=True, return_counts=True)
        return _dealt(keys, edges, words=np.concatenate([p for _, p in held])[first], n=n.astype(np.int64))

    def add_up(table: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(table["words"].to_pylist()), _U).reshape(-1, size)
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.int64)
        order = np.lexsort(words.T)
        words, n = words[order], n[order]
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
        n = np.add.reduceat(n, first)
        words, n = words[first[n >= min_count]], n[n >= min_count]
        ends = pa.array(np.arange(0, words.size + 1, size), pa.int32())
        return pa.table({"words": pa.ListArray.from_arrays(ends, as_long(words.ravel())), "n": pa.array(n)})

    return relation.mapInArrow(deal, "part int, words binary, n binary").groupBy("part").applyInArrow(
        add_up, "words array<long>, n long")


# ---- ranking ----------------------------------------------------------------------------------------------------

def _exact(column: str) -> Column:
    """Wide enough for products of counts."""
    return F.col(column).cast("decimal(20,0)")


def _uncovered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more without those that a longer one mostly accounts for."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> "
                   "transform(sequence(1, size(words) - k + 1), at -> slice(words, at, k))))")
    longer = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "n").groupBy("words").agg(
        F.max("n").alias("longer"))
    return phrases.where(F.size("words") > 1).join(longer, "words", "left").where(
        F.col("longer").isNull() | (100 * _exact("longer") < percent * _exact("n"))).select("words", "n")


def _ranked(candidates: DataFrame, phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    cuts = candidates.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, cut)"),
                             "rest": F.expr("slice(words, cut + 1, size(words))")})
    parted = (
        cuts.join(phrases.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
        .join(phrases.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
        .groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    spelled = (
        parted.select("words", F.posexplode("words").alias("at", "word"))
        .join(words.select("word", "lang", "spelled"), "word")
        .groupBy("words").agg(F.min("lang").alias("lang"),
                              F.array_sort(F.collect_list(F.struct("at", "spelled"))).alias("parts"))
        .select("words", "lang", F.array_join("parts.spelled", " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        parted.join(spelled, "words").select("lang", "phrase", "a", "best.l", "best.r", "best.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"),
                "score")
    )
