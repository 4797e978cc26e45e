"""Token counts of whole texts by a finite-state transducer compiled from a tokenizer's merges.

Merging symbols pair by pair needs the whole word at hand. The transducer reads a word
once, symbol by symbol, and each transition says by how many tokens the count changes. A
state is what later symbols can still depend on: the places within reach at which a longer
token may have begun, with the token that ends there and the tokens counted since. A token
may follow another if merging the two side by side leaves them as they are, and just one
token ends at each place so that this holds all along the word.

States and transitions are made when a text first needs them and kept by the worker, for all
words of a batch at once. A very long word is cut into chunks. Each chunk maps the state it
is entered in to the one it is left in and to a number of tokens. All maps are taken side by
side from an assumed state, and only chunks that turn out to be entered in another one are
taken again; running sums of the chunks' numbers then give the words' counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import byte_classes, byte_values, located_words, mix, small_batches, sorted_lookup, text_bytes, word_ends

#: Symbols of a word that are read in one go; longer words are read in chunks side by side.
CHUNK = 256
#: States, and words with their counts, that a worker keeps before it starts afresh.
KEPT_STATES, KEPT_WORDS = 300_000, 2_000_000

_LAST = 256  # added to a symbol that ends its word
_NEVER = 1 << 30


class CountingTransducer:
    """Counts of tokens in words, for byte-pair merges of 256 symbols with a word-end mark."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or model.get("dropout"):
            raise ValueError("counts need a tokenizer with byte-pair merges and a word-end mark")
        ids = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        single = [t for t in ids if len(t.removesuffix(suffix)) == 1]
        symbols = sorted((t for t in single if not t.endswith(suffix)), key=ord)
        number = {t: k for k, t in enumerate(symbols)} | {t + suffix: k + _LAST for k, t in enumerate(symbols)}
        self.symbol_of = np.zeros(ord(symbols[-1]) + 1, np.int64)
        self.symbol_of[[ord(t) for t in symbols]] = range(len(symbols))

        # Tokens are numbered by their place in the merges, after the single symbols.
        number |= {a + b: k for k, (a, b) in enumerate(pairs, 2 * _LAST)}
        self.halves = np.full((2 * _LAST + len(pairs), 2), -1)
        self.halves[2 * _LAST :] = [(number[a], number[b]) for a, b in pairs]
        keys = self.halves[2 * _LAST :, 0] << 32 | self.halves[2 * _LAST :, 1]
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[order], order + 2 * _LAST

        # The tokens as paths of a tree, whose edges are numbered by node and symbol.
        edges: dict[int, int] = {}
        token_at = [-1]
        spelled = {k: (k,) for k in range(2 * _LAST)}
        for k in range(len(self.halves)):
            if k >= 2 * _LAST:
                spelled[k] = spelled[self.halves[k, 0]] + spelled[self.halves[k, 1]]
            node = 0
            for symbol in spelled[k]:
                edge = node << 10 | symbol
                node = edges.get(edge, -1)
                if node < 0:
                    node = edges[edge] = len(token_at)
                    token_at.append(-1)
            token_at[node] = k
        self.reach = max(map(len, spelled.values()))
        self.edge_keys = np.array(sorted(edges))
        self.edge_nodes = np.array([edges[e] for e in self.edge_keys.tolist()])
        self.token_at = np.array(token_at)
        self.goes_on = np.zeros(len(token_at), bool)
        self.goes_on[self.edge_keys >> 10] = True
        self.reset()

    def reset(self) -> None:
        """Forget all states but that before a word."""
        # By distance back from the current place: tree node (-1: no token reaches from there), token, tokens since.
        self.nodes = np.full((1, self.reach), -1, np.int32)
        self.tokens = np.full((1, self.reach), -1, np.int32)
        self.since = np.zeros((1, self.reach), np.int16)
        self.nodes[0, 0] = 0
        self.state_keys, self.state_ids = _row_keys(self.nodes, self.tokens, self.since), np.zeros(1, np.int64)
        self.moves, self.targets, self.changes = (np.zeros(0, np.int64) for _ in range(3))

    def count(self, pieces: list[str]) -> np.ndarray:
        """Tokens in each word, given in the tokenizer's own alphabet for bytes."""
        if len(self.nodes) > KEPT_STATES:
            self.reset()
        lengths = np.array([len(p) for p in pieces], np.int64)
        symbols = self.symbol_of[np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum(lengths)
        symbols[ends - 1] += _LAST
        chunks = -(-lengths // CHUNK)
        last = np.cumsum(chunks)
        place = np.arange(last[-1]) - np.repeat(last - chunks, chunks)
        starts = np.repeat(ends - lengths, chunks) + place * CHUNK
        sizes = np.minimum(np.repeat(ends, chunks) - starts, CHUNK)

        entered = np.zeros(len(starts), np.int64)
        left, found = self._run(entered, symbols, starts, sizes)
        while True:
            truly = np.where(place == 0, 0, np.roll(left, 1))
            again = np.flatnonzero(truly != entered)
            if not len(again):
                break
            entered[again] = truly[again]
            left[again], found[again] = self._run(entered[again], symbols, starts[again], sizes[again])
        return np.diff(np.cumsum(found)[last - 1], prepend=0)

    def _run(self, states: np.ndarray, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
        """State in which each chunk is left, and its tokens, from the state in which it is entered."""
        order = np.argsort(-sizes, kind="stable")
        states, starts, found = states[order], starts[order], np.zeros(len(order), np.int64)
        going = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        for step, n in enumerate(going.tolist()):
            moves = states[:n] << 10 | symbols[starts[:n] + step]
            at, known = sorted_lookup(self.moves, moves)
            if not known.all():
                self._compile(np.unique(moves[~known]))
                at, _ = sorted_lookup(self.moves, moves)
            states[:n] = self.targets[at]
            found[:n] += self.changes[at]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return states[back], found[back]

    def _compile(self, moves: np.ndarray) -> None:
        """Add transitions, numbered by state and symbol, and the states that they lead to."""
        state, symbol = moves >> 10, moves & 1023
        row, back = np.nonzero(self.nodes[state] >= 0)
        at, there = sorted_lookup(self.edge_keys, self.nodes[state[row], back].astype(np.int64) << 10 | symbol[row])
        row, back, node = row[there], back[there], self.edge_nodes[at[there]]
        before, since = self.tokens[state[row], back], self.since[state[row], back]

        # The one token that ends here: the others would have merged with what is before them.
        ends = np.flatnonzero(self.token_at[node] >= 0)
        ends = ends[self._stay_apart(before[ends], self.token_at[node[ends]])]
        token, change = np.zeros(len(moves), np.int32), np.zeros(len(moves), np.int16)
        token[row[ends]] = self.token_at[node[ends]]
        change[row[ends]] = 1 - since[ends]

        # Where longer tokens may have begun, one symbol further back than before, and the new place itself.
        on = np.flatnonzero(self.goes_on[node])
        to = row[on], back[on] + 1
        nodes = np.full((len(moves), self.reach), -1, np.int32)
        tokens, counts = nodes.copy(), np.zeros(nodes.shape, np.int16)
        nodes[to], tokens[to], counts[to] = node[on], before[on], since[on] + change[row[on]]
        nodes[:, 0], tokens[:, 0] = 0, token
        inside = symbol < _LAST
        target = np.zeros(len(moves), np.int64)
        target[inside] = self._states(nodes[inside], tokens[inside], counts[inside])

        at = np.searchsorted(self.moves, moves)
        self.moves, self.targets, self.changes = (
            np.insert(old, at, new) for old, new in
            ((self.moves, moves), (self.targets, target), (self.changes, change)))

    def _states(self, nodes: np.ndarray, tokens: np.ndarray, since: np.ndarray) -> np.ndarray:
        """Numbers of states; new ones are kept."""
        keys, first, which = np.unique(_row_keys(nodes, tokens, since), return_index=True, return_inverse=True)
        at, known = sorted_lookup(self.state_keys, keys)
        new = first[~known]
        ids = self.state_ids[at]
        ids[~known] = np.arange(len(new)) + len(self.nodes)
        self.nodes, self.tokens, self.since = (
            np.concatenate([old, rows[new]]) for old, rows in
            ((self.nodes, nodes), (self.tokens, tokens), (self.since, since)))
        at = np.searchsorted(self.state_keys, keys[~known])
        self.state_keys = np.insert(self.state_keys, at, keys[~known])
        self.state_ids = np.insert(self.state_ids, at, ids[~known])
        return ids[which]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves two tokens as they are; -1 at the left is the start of the word.

        The merges within both tokens are undone from the last one back. At each stage their
        touching parts must not have a merge of their own that comes before the next one within.
        """
        apart = np.ones(len(left), bool)
        rows = np.flatnonzero(left >= 0)
        x, y = left[rows].astype(np.int64), right[rows].astype(np.int64)
        x_until, y_until = np.full((2, len(rows)), _NEVER)
        while len(rows):
            at, there = sorted_lookup(self.merge_keys, x << 32 | y)
            rank = np.where(there, self.merge_ranks[at], _NEVER)
            joined = (rank < x_until) & (rank <= y_until) & there
            apart[rows[joined]] = False
            on = ~joined & (np.maximum(x, y) >= 2 * _LAST)
            rows, x, y, x_until, y_until = (a[on] for a in (rows, x, y, x_until, y_until))
            undo = x > y  # of equal merges the left one comes first
            x_until, y_until = np.where(undo, x, x_until), np.where(undo, y_until, y)
            x, y = np.where(undo, self.halves[x, 1], x), np.where(undo, y, self.halves[y, 0])
        return apart


def _row_keys(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row over all parts."""
    total = np.zeros(len(parts[0]), np.uint64)
    for k, part in enumerate(parts):
        weights = mix(np.arange(1, part.shape[1] + 1, dtype=np.uint64) + np.uint64(1000 * k))
        total += mix(part.astype(np.uint64) + weights).sum(axis=1, dtype=np.uint64)
    return total


class WordCounts:
    """Counts of tokens in words between white space, remembered by their hashes."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        found = json.loads(spec)
        self.transducer = CountingTransducer(found["model"])
        self.special = [t["content"] for t in found["added_tokens"]]
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \t\n\r\v\f")
               for t in found["added_tokens"]):
            raise ValueError("counts need special tokens that are taken as written and hold no white space")
        self.split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.values, self.classes = byte_values(False), byte_classes(False)
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def texts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        data, bounds = text_bytes(column)
        words, starts, _ = located_words(data, bounds, self.values, self.classes)
        at, known = sorted_lookup(self.keys, words)
        if not known.all():
            missing = np.flatnonzero(~known)
            new, first = np.unique(words[missing], return_index=True)
            first = starts[missing[first]]
            ends = word_ends(data, bounds, first, self.classes)
            raw = data.tobytes()
            counts = self._count([raw[a:b].decode() for a, b in zip(first.tolist(), ends.tolist(), strict=True)])
            if len(self.keys) + len(new) > KEPT_WORDS:
                old = np.unique(at[known])  # those that this batch needs
                self.keys, self.counts = self.keys[old], self.counts[old]
            at = np.searchsorted(self.keys, new)
            self.keys, self.counts = np.insert(self.keys, at, new), np.insert(self.counts, at, counts)
            at, _ = sorted_lookup(self.keys, words)
        total = np.concatenate(([0], np.cumsum(self.counts[at]))) if len(words) else np.zeros(1, np.int64)
        return np.diff(total[np.searchsorted(starts, bounds)])

    def _count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word: it is split as the tokenizer does, and the parts are read by the transducer."""
        counts = np.zeros(len(words), np.int64)
        parts, owners = [], []
        for k, word in enumerate(words):
            split = self.split.split(word) if "<" in word or not self.special else [word]
            counts[k] = len(split) - 1
            parts += split
            owners += [k] * len(split)
        plain = [p.lower() if p.isascii() else self.tokenizer.normalizer.normalize_str(p) for p in parts]
        ends = np.cumsum([len(p) + 1 for p in plain])
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(plain))
        if pieces:
            distinct = {p: None for p, _ in pieces}
            found = dict(zip(distinct, self.transducer.count(list(distinct)).tolist(), strict=True))
            part = np.searchsorted(ends, [a for _, (a, _) in pieces], side="right")
            np.add.at(counts, np.array(owners)[part], [found[p] for p, _ in pieces])
        return counts


@lru_cache(maxsize=1)
def word_counts(spec: str) -> WordCounts:
    """One transducer and memory of words for all tasks that a worker process runs."""
    return WordCounts(spec)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of each whole text: UTF-8 bytes, and tokens without begin, end or padding.

    Special strings in a text count as the tokenizer's single tokens for them. A null or empty text
    has 0 of both. Repeated rows are counted each; other columns are ignored. The tokenizer must split at
    white space, as those with word-end marks do.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_counts(spec.value)
        for batch in small_batches(batches):
            _, bounds = text_bytes(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(words.texts(batch["text"]))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
