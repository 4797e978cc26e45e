"""Packing of tokenised texts into fixed windows with little padding, by best-fit decreasing.

A text is cut into full windows, which stand alone, and one rest. Rests are packed
in groups of bounded size, longest first, each into the open window with the least
room that still holds it. A segment tree over remaining room finds that window.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..storage import materialise
from .words import SPACE, WINDOW, WORD, byte_classes, byte_values, located_words, small_batches, text_bytes, word_ends

#: Rests that one task packs, on average; more would hardly save padding.
RESTS_PER_GROUP = 50_000
#: Places for words in a worker's table, and ids that it keeps before it starts afresh.
KEPT_WORDS, KEPT_IDS = 1 << 20, 1 << 22

_CLASSES = byte_classes(False)
_IS_SPACE = _CLASSES == SPACE
_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Punctuation that may be cut off from the word before it, by bytes that do not occur in UTF-8 and stand in for it.
_STAND_IN = np.zeros(256, np.uint8)
_STAND_IN[list(b".,;:!?)\"")] = range(0xF8, 0x100)
#: Words of letters of which a tokenizer's normal form changes the case alone, and how it writes their bytes.
_LATIN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch
_BYTE_SIGNS = {b: b + 162 for b in range(0x80, 0xA1)} | {0xAD: 323}
_CUT_CLASSES = _CLASSES.copy()
_CUT_CLASSES[0xF8:] = WORD + 1


class WordIds:
    """Token ids of texts, for lower-casing tokenizers that split at white space and punctuation.

    The tokenizer sees a word when it is new, not at each of its occurrences. The ids of known words are
    found by the word's hash in a table of fixed size, where a later word may take an earlier one's place.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merges = tokenizer, tokenizer.model
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.as_written, self.folded = byte_values(False), byte_values(True)
        self.reset()

    def reset(self) -> None:
        """Forget all words."""
        self.words = np.zeros(KEPT_WORDS, np.uint64)
        self.first, self.count = np.zeros((2, KEPT_WORDS), np.int32)
        self.ids, self.used = np.zeros(KEPT_IDS // 4, "<u4"), 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (one more entry than texts)."""
        if self.used > KEPT_IDS:
            self.reset()
        data, bounds = text_bytes(column)
        raw = data.tobytes()
        if any(s in raw for s in self.special):  # these count as written, and may hold punctuation
            words, starts, _ = located_words(data, bounds, self.as_written, _CLASSES)
        else:
            words, starts, _ = located_words(_cut_marks(data), bounds, self.folded, _CUT_CLASSES)
        if not len(words):
            return self.ids[:0], np.zeros(len(bounds), np.int64)

        slot = (words & np.uint64(KEPT_WORDS - 1)).astype(np.int64)
        first, count = self.first[slot], self.count[slot]
        missing = np.flatnonzero(self.words[slot] != words)
        if len(missing):
            new, at, which = np.unique(words[missing], return_index=True, return_inverse=True)
            at = missing[at]
            ends = np.minimum(word_ends(data, bounds, starts[at], _CLASSES), np.append(starts[1:], len(data))[at])
            found = self._tokenise([raw[a:b] for a, b in zip(starts[at].tolist(), ends.tolist(), strict=True)])
            counts = np.array([len(ids) for ids in found], np.int32)
            firsts = (self._keep(found) + np.cumsum(counts) - counts).astype(np.int32)
            first[missing], count[missing] = firsts[which], counts[which]
            # Of new words with the same place, one is kept.
            slot, kept = np.unique(slot[at], return_index=True)
            self.words[slot], self.first[slot], self.count[slot] = new[kept], firsts[kept], counts[kept]
        ends = np.cumsum(count, dtype=np.int64)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + count, count)]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]

    def _tokenise(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word. One of Latin letters is a single part for the tokenizer, which only merges it."""
        merged, found, others = self.merges.tokenize, [], []
        for k, word in enumerate(words):
            if word.isalpha():
                found.append([t.id for t in merged(word.lower().decode())])
            elif _LATIN(word):
                signs = word.decode().lower().encode().decode("latin-1").translate(_BYTE_SIGNS)
                found.append([t.id for t in merged(signs)])
            else:
                found.append([])
                others.append(k)
        for k, encoded in zip(others, self.tokenizer.encode_batch_fast(
                [words[k].decode() for k in others], add_special_tokens=False), strict=True):
            found[k] = encoded.ids
        return found

    def _keep(self, found: list[list[int]]) -> int:
        """Add ids to those kept; where they begin."""
        new, start = np.fromiter(chain.from_iterable(found), "<u4"), self.used
        self.used += len(new)
        if self.used > len(self.ids):
            self.ids = np.concatenate((self.ids[:start], np.zeros(2 * self.used - start, "<u4")))
        self.ids[start : self.used] = new
        return start


def _cut_marks(data: np.ndarray) -> np.ndarray:
    """The bytes with stand-ins for single punctuation marks between an ASCII letter and a space."""
    at = np.flatnonzero(_IS_SPACE[data[2:]] & _IS_LETTER[data[:-2]] & (_STAND_IN[data[1:-1]] > 0)) + 1
    out = data.copy()
    out[at] = _STAND_IN[data[at]]
    return out


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """One memory of words for all tasks that a worker process runs."""
    return WordIds(Tokenizer.from_str(spec))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each text's tokens and ``end_id``, cut after every ``window`` tokens.

    ``(doc_id, start, length, ids_crc32, doc_tokens)`` and with ``with_ids`` the ids themselves
    (``ids``, little-endian 32-bit). A null or empty text is its end token alone. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_ids(spec.value)
        for batch in small_batches(batches, size=WINDOW):
            ids, bounds = words.encode(batch["text"])
            rows = []
            bounds = bounds.tolist()
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                found = ids[a:b].tobytes() + end
                for start in range(0, len(found), 4 * window):
                    piece = found[start : start + 4 * window]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(found) // 4,
                                 *([piece] if with_ids else [])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.binary()] * with_ids
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, schema)


def pack(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, the position of their first token in that sequence.

    ``length`` is from 1 to ``window``. Offsets leave no gaps; sequence ids are unique but
    not consecutive. Equal pieces are interchangeable. A lost task packs its group the same way again.
    """
    groups = max(1, pieces.where(F.col("length") < window).count() // RESTS_PER_GROUP)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    full = dealt.where(F.col("length") >= window)
    rests = dealt.where(F.col("length") < window)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = rests.groupBy("group").applyInArrow(
        lambda table: _pack_group(table, window), f"{fields}, sequence_id long, offset long")
    alone = full.select(*pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))
    return packed.union(alone)


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096,
                     with_ids: bool = False) -> DataFrame:
    """Texts tokenised and packed: see ``token_pieces`` and ``pack``."""
    return pack(materialise(token_pieces(docs, tokenizer_path, end_id, window, with_ids=with_ids), "pieces"), window)


def _pack_group(table: pa.Table, window: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"),
                           ("ids_crc32", "ascending")])
    sequence, offset = best_fit(table["length"].to_pylist(), window)
    base = table["group"][0].as_py() << 32
    return table.drop_columns("group").append_column("sequence_id", pa.array(sequence + base)).append_column(
        "offset", pa.array(offset))


def best_fit(lengths: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset for each length, taken in the given order; each goes where the least room is left over."""
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)  # open windows by remaining room, counted upwards
    open_at: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            tree[node] += change
            node >>= 1

    for i, length in enumerate(lengths):
        node = leaves + length  # the first leaf from here on that has an open window
        while node > 1 and not tree[node]:
            while node & 1 and node > 1:
                node >>= 1
            node = node + 1 if node > 1 else 1
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            chosen = open_at[room].pop()
            count(room, -1)
        else:
            room, chosen, made = window, made, made + 1
        sequence[i], offset[i] = chosen, window - room
        if room > length:
            open_at[room - length].append(chosen)
            count(room - length, 1)
    return sequence, offset
