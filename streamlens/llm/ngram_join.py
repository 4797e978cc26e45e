"""Jaccard similarity join of texts on their word shingles, by vertical partitioning.

All shingles stand in one global order, common ones last. Two sets that are
similar enough must share a shingle in the first part of both (the prefix), so
only texts that meet there become candidate pairs. The order is cut into
fragments; each pair's overlap is counted fragment by fragment, as separate
rows, and summed per pair. No task ever holds a whole long set against another.

Texts with equal sets are one node throughout. Every node carries a bit map of its
set, and the bits in which two maps differ are a lower bound of the shingles in which
the sets do, so most pairs fall without a look at the sets. Groups of near copies are
first joined through a few centres. After that only nodes in different components are
compared: each with its nearest one, and then all that are still apart. The components
are the same as with all pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialise
from .components import connected_components, extended_components
from .words import as_long, mix, shingle_sets, small_batches, sorted_lookup

#: Shingles looked at together when searching for common ones; bounds a task's memory.
SAMPLE_WINDOW = 1 << 22
#: Most shingles that count as common. Only their place in the order depends on it, never a result.
MAX_COMMON = 1 << 20
#: Pieces a group of nodes around a common shingle is dealt into.
SALTS = 16
#: Nodes around one shingle that a task compares with as many others.
BLOCK = 4096
#: Pairs that a task gathers before it hands them on.
PAIRS_HELD = 1 << 20
#: Fragments of the global order.
FRAGMENTS = 8


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    distinct ``width``-word shingles (words are runs without ASCII white space, A-Z
    lower-cased; a shorter text is one shingle as a whole). ``component_id`` is the
    smallest id reachable over links, the row's own included. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows may repeat ids or have
    none; each row gets its result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("source_key", F.coalesce("doc_id", F.xxhash64("text")))
    seen = materialise(texts.mapInArrow(
        _summaries(width), "doc_id long, source_key long, digest long, n long, bits binary, common long, copies long"),
        "sets")
    sets = seen.where("common is null").drop("common", "copies")
    common = _common_shingles(seen)

    held = docs.sparkSession.sparkContext.broadcast(common)
    meetings = _meetings(texts.select("text").mapInArrow(
        _prefixes(width, percent, held), "shingle long, salt int, digest long, n long, rarity int"))
    nodes = materialise(sets.where("n > 0").groupBy("digest").agg(
        F.min("source_key").alias("source_key"), F.max("n").alias("n"), F.max("bits").alias("bits")), "nodes")
    links = _links(_centre_pairs(meetings, nodes, percent), texts, nodes, width, percent)
    groups = materialise(connected_components(links), "groups")
    for nearest in (True, False):
        pairs = _pairs_between(meetings, nodes, groups, percent, nearest)
        if pairs.isEmpty():
            break
        links = _links(pairs, texts, nodes, width, percent)
        groups = materialise(extended_components(groups, links), "groups")

    marked = sets.drop("bits").join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "digest")))
    smallest = marked.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return marked.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def _digest(found: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(found).sum(dtype=np.uint64))


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([_digest(s) for s in sets], np.uint64)


def _bit_map(found: np.ndarray) -> bytes:
    """Two to four bits for each shingle, at least 64: whether an odd number of shingles falls on each."""
    size = max(64, 2 << int(len(found)).bit_length())
    return np.packbits(np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size).astype(np.uint8) & 1,
                       bitorder="little").tobytes()


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and rows for shingles that several texts close together share."""
        held, size = [], 0
        for batch in small_batches(batches):
            sets = shingle_sets(batch["text"], width)
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source_key"], as_long(_digests(sets)),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_bit_map, sets), pa.binary()), none, none],
                ["doc_id", "source_key", "digest", "n", "bits", "common", "copies"])
            held += sets
            size += sum(map(len, sets))
            if size >= SAMPLE_WINDOW:
                yield _repeated(held)
                held, size = [], 0
        if size:
            yield _repeated(held)

    return run


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    every = np.sort(np.concatenate(sets))
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    copies = np.diff(np.append(first, len(every)))
    kept = copies > 2
    none = pa.nulls(int(kept.sum()), pa.int64())
    return pa.RecordBatch.from_arrays(
        [none, none, none, none, pa.nulls(len(none), pa.binary()), as_long(every[first][kept]), pa.array(copies[kept], pa.int64())],
        ["doc_id", "source_key", "digest", "n", "bits", "common", "copies"])


def _common_shingles(seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles in ascending order and the binary logarithm of their counts; at most ``MAX_COMMON``."""
    table = (
        seen.where("common is not null").groupBy("common").agg(F.sum("copies").alias("copies"))
        .where("copies >= 8").orderBy(F.desc("copies"), "common").limit(MAX_COMMON).toArrow()
    )
    keys = table["common"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.log2(table["copies"].to_numpy()[order]).astype(np.uint64)


def _prefixes(width: int, percent: int, held):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct set's first shingles in the global order: rarer ones first, then by hash."""
        keys, levels = held.value
        for batch in small_batches(batches):
            sets = [s for s in shingle_sets(batch["text"], width) if len(s)]
            if not sets:
                continue
            digests, chosen = np.unique(_digests(sets), return_index=True)
            sizes = np.array([len(sets[i]) for i in chosen])
            lengths = sizes - (sizes * percent + 99) // 100 + 1
            every = np.concatenate([sets[i] for i in chosen])
            at, known = sorted_lookup(keys, every)
            level = np.zeros(len(every), np.uint64)
            level[known] = levels[at[known]] if len(keys) else 0
            known = np.concatenate(([0], np.cumsum(level > 0)))
            starts = np.concatenate(([0], np.cumsum(sizes)))
            rarity = 1000 - 1000 * (known[starts[1:]] - known[starts[:-1]]) // sizes
            parts, salted, start = [], [], 0
            for size, length in zip(sizes.tolist(), lengths.tolist(), strict=True):
                s, v = every[start : start + size], level[start : start + size]
                if v.any():
                    order = np.argsort((v << np.uint64(58)) | (s >> np.uint64(6)), kind="stable")[:length]
                    s, v = s[order], v[order]
                parts.append(s[:length])
                salted.append(v[:length] > 0)
                start += size
            owner = np.repeat(digests, lengths)
            salt = np.where(np.concatenate(salted), 1 + (owner % np.uint64(SALTS)).astype(np.int32), 0)
            yield pa.RecordBatch.from_arrays(
                [as_long(np.concatenate(parts)), pa.array(salt.astype(np.int32)), as_long(owner),
                 pa.array(np.repeat(sizes, lengths)), pa.array(np.repeat(rarity, lengths).astype(np.int32))],
                ["shingle", "salt", "digest", "n", "rarity"])

    return run


def _meetings(prefixes: DataFrame) -> DataFrame:
    """Nodes that share a shingle of their prefixes, with the number of nodes around it and two centres.

    One centre is the node with the fewest rare shingles, as the original has among its edited
    copies; the other is a random one that differs between shingles. Common shingles are
    dealt out by salt until it is clear which rows stay. Of shingles that the same nodes
    share, as those of one passage, the first stands for all.
    """
    group = Window.partitionBy("shingle", "salt")
    kept = materialise(
        prefixes.withColumn("several", F.min("digest").over(group) < F.max("digest").over(group))
        .where("several or salt > 0").select("shingle", "digest", "n", "rarity").distinct(), "shared")
    turn = F.xxhash64("digest", F.col("shingle") % 4)
    shared = kept.groupBy("shingle").agg(
        F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("digest")).alias("members"),
        F.min(F.struct("rarity", "digest", "n")).alias("first"),
        F.min(F.struct(turn.alias("turn"), "digest", "n")).alias("second")).where("nodes > 1")
    chosen = shared.groupBy("nodes", "members").agg(F.min(F.struct("shingle", "first", "second")).alias("one")).select(
        "nodes", "one.*")
    return materialise(kept.join(chosen, "shingle").select(
        "shingle", "digest", "n", "nodes", *[F.struct(f"{c}.digest", f"{c}.n").alias(c) for c in ("first", "second")]
    ), "meetings")


def _near_sizes(x, y, percent: int):
    """Whether two sets of these sizes can be similar enough at all."""
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def _centre_pairs(meetings: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each node with the nearest of the centres that it meets."""
    met = meetings.select("digest", "n", F.explode(F.array("first", "second")).alias("centre")).where(
        (F.col("digest") != F.col("centre.digest")) & _near_sizes("n", "centre.n", percent)
    ).select("digest", F.col("centre.digest").alias("other")).distinct()
    for end in ("digest", "other"):
        met = met.join(nodes.select(F.col("digest").alias(end), F.col("n").alias(f"{end}_n"),
                                    F.col("bits").alias(f"{end}_bits")), end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [_differing(x, y) for x, y in zip(
                batch["digest_bits"].to_pylist(), batch["other_bits"].to_pylist(), strict=True)]
            total = batch["digest_n"].to_numpy() + batch["other_n"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], batch["other"], pa.array(total), pa.array(apart, pa.int64())],
                ["digest", "other", "total", "apart"]).filter(pa.array(_possible(total, np.array(apart), percent)))

    return _nearest(met.mapInArrow(run, "digest long, other long, total long, apart long"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each ``digest`` the pair with the fewest differing bits, as ``(a, b, total)``."""
    best = pairs.groupBy("digest").agg(F.min(F.struct("apart", "other", "total")).alias("best"))
    return _as_pairs(best.select("digest", "best.other", "best.total"))


def _as_pairs(pairs: DataFrame) -> DataFrame:
    return materialise(pairs.select(
        F.least("digest", "other").alias("a"), F.greatest("digest", "other").alias("b"), "total").distinct(), "pairs")


def _differing(x: bytes, y: bytes) -> int:
    """Bits in which two maps differ, the longer one folded to the length of the shorter."""
    x, y = _folded([x, y], min(len(x), len(y)))
    return int(np.bitwise_count(x ^ y).sum())


def _possible(total, apart, percent: int):
    """Whether sets of ``total`` shingles together can be similar enough when at least ``apart`` are in one only."""
    return (total - apart) * 100 >= (total + apart) * percent


def _pairs_between(meetings: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs that meet, may be similar enough, and are in different components so far.

    With ``nearest`` only the nearest such node for each one. Nodes around a very common
    shingle are dealt into blocks, and each two blocks are compared in a task of their own.
    """
    placed = (
        meetings.select("shingle", "digest", "nodes")
        .join(groups.withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("component", F.coalesce("component", "digest"))
    )
    split = placed.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    blocks = F.ceil(F.col("nodes") / BLOCK)
    own = F.pmod(F.xxhash64("digest"), blocks)
    facing = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(
        F.least(k, own).alias("low"), F.greatest(k, own).alias("high")))
    dealt = (
        placed.join(split.where("x < y").select("shingle"), "shingle")
        .withColumn("own", own).withColumn("facing", facing)
        .join(nodes.select("digest", "n", "bits"), "digest")
    )
    dealt = dealt.where(F.col("nodes") <= BLOCK).withColumn("block", F.col("facing")[0]).union(
        dealt.where(F.col("nodes") > BLOCK).withColumn("block", F.explode("facing")))
    found = (
        dealt.select("shingle", "block.low", "block.high", "own", "digest", "component", "n", "bits")
        .repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
        .mapInArrow(_compared(percent, nearest), "digest long, other long, total long, apart long")
    )
    return _nearest(found) if nearest else _as_pairs(found)


def _compared(percent: int, nearest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the nodes of each run of equal ``(shingle, low, high)``."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            keys = np.stack([held[c].to_numpy() for c in ("shingle", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield from _pairs_of(held.slice(0, cuts[-1]), cuts, percent, nearest)
                held = held.slice(cuts[-1])
        if held:
            yield from _pairs_of(held, np.array([len(held)]), percent, nearest)

    return run


def _pairs_of(table: pa.Table, ends: np.ndarray, percent: int, nearest: bool) -> Iterator[pa.RecordBatch]:
    columns = {c: table[c].to_numpy() for c in ("digest", "component", "n", "own", "low", "high")}
    maps = table["bits"].to_pylist()
    found, size, start = [], 0, 0
    for end in ends.tolist():
        order = start + np.argsort(columns["n"][start:end], kind="stable")
        names, homes, sizes, sides = (columns[c][order] for c in ("digest", "component", "n", "own"))
        across = columns["low"][start] != columns["high"][start]
        reach = np.searchsorted(sizes * percent, sizes * 100, side="right")  # sets beyond are too large
        lengths = np.array([len(maps[k]) for k in order.tolist()])
        first = -1
        for i in range(end - start - 1):
            other = homes[i + 1 : reach[i]] != homes[i]
            if across:
                other &= sides[i + 1 : reach[i]] != sides[i]
            rivals = i + 1 + np.flatnonzero(other)
            if not len(rivals):
                continue
            if first < 0 or lengths[i] != lengths[first]:
                first = i
                last = reach[np.searchsorted(lengths, lengths[i], side="right") - 1]
                folded = _folded([maps[k] for k in order[first:last].tolist()], int(lengths[i]))
            apart = np.bitwise_count(folded[rivals - first] ^ folded[i - first]).sum(axis=1, dtype=np.int64)
            total = sizes[rivals] + sizes[i]
            kept = _possible(total, apart, percent)
            if kept.any():
                rivals = names[rivals[kept]]
                found.append(np.stack([np.full(len(rivals), names[i]), rivals, total[kept], apart[kept]]))
                size += len(rivals)
            if size >= PAIRS_HELD:
                yield _pair_batch(found, nearest)
                found, size = [], 0
        start = end
    if found:
        yield _pair_batch(found, nearest)


def _folded(maps: list[bytes], length: int) -> np.ndarray:
    """Bit maps brought to ``length`` bytes, a row each."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, length // 8), axis=0) for m in maps])


def _pair_batch(found: list[np.ndarray], nearest: bool) -> pa.RecordBatch:
    pairs = np.concatenate(found, axis=1)
    if nearest:
        pairs = np.concatenate([pairs, pairs[[1, 0, 2, 3]]], axis=1)
        pairs = pairs[:, np.lexsort((pairs[1], pairs[3], pairs[0]))]
        pairs = pairs[:, np.concatenate(([True], pairs[0, 1:] != pairs[0, :-1]))]
    return pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], ["digest", "other", "total", "apart"])


def _links(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar enough: overlaps counted per fragment and summed per pair."""
    ends = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    wanted = materialise(nodes.join(ends, "digest").select("source_key").distinct(), "wanted")  # its size is known now
    pieces = materialise(
        texts.join(wanted, "source_key", "left_semi").select("text")
        .mapInArrow(_fragments(width), "digest long, fragment int, shingles array<long>"), "fragments")
    overlaps = (
        pairs.join(pieces.select(F.col("digest").alias("a"), "fragment", F.col("shingles").alias("left")), "a")
        .join(pieces.select(F.col("digest").alias("b"), "fragment", F.col("shingles").alias("right")),
              ["b", "fragment"])
        .select("a", "b", "total", "fragment", F.size(F.array_intersect("left", "right")).alias("shared"))
        .groupBy("a", "b", "total", "fragment").agg(F.max("shared").alias("shared"))  # rows of one id may repeat
    )
    return materialise(
        overlaps.groupBy("a", "b", "total").agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b"), "links")


def _fragments(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set cut at fixed places of the order of hashes."""
        cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS))
        for batch in small_batches(batches):
            sets = [s for s in shingle_sets(batch["text"], width) if len(s)]
            if not sets:
                continue
            ends = np.concatenate([np.append(np.searchsorted(s, cuts), len(s)) for s in sets])
            starts = np.roll(ends, 1)
            starts[::FRAGMENTS] = 0
            base = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            bounds = np.append((starts + np.repeat(base[:-1], FRAGMENTS)), base[-1]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), as_long(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays(
                [as_long(np.repeat(_digests(sets), FRAGMENTS)),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets))), lists],
                ["digest", "fragment", "shingles"])

    return run
