"""Text operators on small made-up rows, against brute force or exact round trips."""

import collections
import itertools
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm import decontamination, language_model, ngram_join, packing, quality, sharding, toxicity
from streamlens.llm.components import connected_components, extended_components
from streamlens.llm.words import WINDOW, hash_words

SCHEMA = "doc_id long, text string, source string, digest string, shard int, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with near copies, repeats, blanks, odd white space and one very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(60)]
    edited = []
    for _ in range(60):
        copy = rng.choice(base[:6]).split(" ")
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        edited.append(" ".join(copy))
    odd = [None, "", " \t\n", "one", "Two  words", "two words", "a\x0bb\x0cc", "x " * 5000, " ".join(words * 50)]
    return base + edited + odd + base[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", "d", 9, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "two words", "s1", "d", 9, "x")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().lower().split()


def test_words_have_equal_hashes_only_if_equal(texts):
    hashes, bounds, _ = hash_words(pa.array([*texts, "y" * (WINDOW + 7) + " end"]))
    found = collections.defaultdict(set)
    for k, text in enumerate([*texts, "y" * (WINDOW + 7) + " end"]):
        words = split(text)
        assert bounds[k + 1] - bounds[k] == len(words)
        for word, value in zip(words, hashes[bounds[k] : bounds[k + 1]], strict=True):
            found[word].add(int(value))
    assert all(len(v) == 1 for v in found.values())
    assert len(set().union(*found.values())) == len(found)


def test_components_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(7, 7), (100, 99), (100, 101), (55, 55)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99, 101: 99, 55: 55}


def test_components_extended_by_more_edges(spark):
    def found(edges):
        return spark.createDataFrame(edges, "a long, b long")

    first, more = [(1, 2), (2, 3), (10, 11), (20, 21), (30, 31)], [(3, 10), (11, 40), (41, 42), (20, 21), (43, 43), (5, 20)]
    groups = extended_components(connected_components(found(first)), found(more))
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, connected_components(found(first + more)).collect()))


def groups_by_brute_force(texts):
    """Size of each text's shingle set, and the smallest text linked with it."""
    sets = []
    for text in texts:
        w = split(text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    least = list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(least, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while least != before:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_near_copies_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got.pop(None) == (1, texts.index("Two  words"))
    assert got == groups_by_brute_force(texts)


@pytest.mark.parametrize("block", [4096, 20])
def test_copies_around_the_least_similarity(spark, monkeypatch, block):
    """Copies with so many edits that some pairs are linked and some are not, by chance."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "PAIRS_HELD", block)
    rng = random.Random(5)
    original = [f"w{rng.randrange(500)}" for _ in range(150)]
    copies = []
    for k in range(120):
        words = original[: rng.randrange(115, 151)]
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        copies.append(" ".join(words))
    wanted = groups_by_brute_force(copies)
    assert 2 < len({component for _, component in wanted.values()}) < 100
    rows = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted


def test_near_copies_of_nothing(nothing):
    assert ngram_join.similar_groups(nothing).count() == 0


@pytest.mark.parametrize("segment", [128 << 20, 200])
def test_language_model_counts_are_exact(docs, texts, monkeypatch, segment):
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(language_model, "TABLE_WORDS", 50)
    monkeypatch.setattr(language_model, "PART_PAIRS", 5000)
    docs = docs.where("doc_id is not null").withColumn("learn", F.col("doc_id") % 3 != 0)
    counts = collections.Counter()
    for k, text in enumerate(texts):
        if k % 3:
            counts.update([*split(text), None])
    size = sum(counts.values()) + len(counts) + 1
    rows = language_model.score_texts(docs, "learn").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [*split(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in words))
        assert r.score <= 0
    learnt = [r for r in rows if r.learnt]
    assert sum(r.score for r in learnt) > sum(r.base_score for r in learnt)


def test_language_model_scores_do_not_depend_on_the_words_held(docs, monkeypatch):
    docs = docs.where("doc_id is not null").withColumn("learn", F.col("doc_id") % 3 != 0)
    found = []
    for held in (1 << 21, 50, 1):
        monkeypatch.setattr(language_model, "TABLE_WORDS", held)
        found.append({r.doc_id: r.score for r in language_model.score_texts(docs, "learn").collect()})
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def test_language_model_takes_as_many_steps_for_a_large_filter(docs, monkeypatch):
    docs = docs.where("doc_id is not null").withColumn("learn", F.col("doc_id") % 3 != 0)
    monkeypatch.setattr(language_model, "PART_PAIRS", 500)
    steps, found, write = [], [], language_model.materialise
    monkeypatch.setattr(language_model, "materialise", lambda df, name: steps.append(name) or write(df, name))
    for size in (128 << 20, 200):
        monkeypatch.setattr(language_model, "SEGMENT_BYTES", size)
        found.append({r.doc_id: r.score for r in language_model.score_texts(docs, "learn").collect()})
    assert steps[: len(steps) // 2] == steps[len(steps) // 2 :]
    assert found[1] == pytest.approx(found[0])


def test_language_model_without_anything_to_learn(docs, nothing):
    rows = language_model.score_texts(docs.withColumn("learn", F.lit(False)), "learn").collect()
    assert rows and all(r.score == r.base_score == 0 for r in rows)
    assert language_model.score_texts(nothing.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_shards_share_the_mixture(docs, nothing, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 20)
    rows = sharding.interleaved_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = collections.Counter((r.source, r.shard) for r in rows)
    for source in {r.source for r in rows}:
        held = [mixture[source, shard] for shard in range(4)]
        assert max(held) - min(held) <= 2
    assert sharding.interleaved_shards(nothing, 4).count() == 0


def test_packed_tokens_come_back(docs, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed_sequences(docs, path, 2, window=128, with_ids=True).collect()
    tokenizer, got, sequences = Tokenizer.from_file(path), collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        got[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(got[k][s] for s in sorted(got[k])) == np.array(ids, "<u4").tobytes()
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert packing.packed_sequences(nothing, path, 2).count() == 0


def test_token_ids_do_not_depend_on_the_words_kept(monkeypatch):
    """Made-up texts with more words than a small table holds, in all sorts of letters, marks and spaces."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(packing, "KEPT_WORDS", 8)
    monkeypatch.setattr(packing, "KEPT_IDS", 64)
    rng = random.Random(5)
    signs = ["The", "a", "É", "ß", "İ", "'s", "'", ".", ",", "!", ")", " ", "\n", "\t", "\x0b", "\u0301", "漢", "7"]
    words = packing.WordIds(tokenizer)
    for special in ([], ["<|endoftext|>", "<|ENDOFTEXT|>"]):
        for _ in range(20):
            texts = ["".join(rng.choices(signs + special, k=rng.randrange(12))) for _ in range(50)] + [None]
            ids, bounds = words.encode(pa.array(texts, pa.string()))
            for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
                assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
            assert len(words.words) == 8


def test_best_fit_chooses_the_least_room():
    sequence, offset = packing.best_fit([9, 7, 3, 1, 10], 10)
    assert sequence.tolist() == [0, 1, 1, 0, 2] and offset.tolist() == [0, 0, 7, 9, 0]


def test_leaks_are_found_in_any_order(spark):
    item = [f"w{k}" for k in range(40)]
    clean = [f"v{k}" for k in range(300)]
    texts = {1: clean + item + clean, 2: item[20:] + clean + item[:20], 3: clean + item[:10], 4: clean,
             5: [w.upper() + "," for w in item]}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()] + [(6, None), (7, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "w1 w2"), (3, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in decontamination.leaks(docs, items).collect()}
    assert got == {(1, 1): (1.0, 1), (2, 1): (1.0, 2), (5, 1): (1.0, 1)}
    assert decontamination.leaks(docs, items.limit(0)).count() == 0


def plain_tiles(item, text, least):
    """Lengths of the tiles, from the longest common run of unmarked words found anew each time."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (least - 1, 0, 0)
        for i, j in itertools.product(range(len(item)), range(len(text))):
            n = 0
            while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                n += 1
            best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        item[i : i + n] = text[j : j + n] = [None] * n
        tiles.append(n)


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_leaks_equal_plain_tiling(spark, letters):
    rng = random.Random(letters)
    words = [f"w{k}" for k in range(letters)]
    items = [rng.choices(words, k=rng.randint(1, 25)) for _ in range(12)]
    texts = [rng.choices([*words, "other"], k=rng.randint(0, 60)) for _ in range(25)]
    texts += [[*items[k][5:], "other", *items[k][:5]] for k in range(12)]
    tables = [spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(some)], f"{name} long, text string")
              for some, name in ((texts, "doc_id"), (items, "item_id"))]
    want = {}
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        tiles = plain_tiles(item, text, 3)
        if sum(tiles) / len(item) >= 0.6:
            want[d, i] = (sum(tiles) / len(item), len(tiles), max(tiles))
    rows = decontamination.leaks(*tables, seed=3, coverage=0.6).collect()
    assert {(r.doc_id, r.item_id): (r.coverage, r.tiles, r.longest) for r in rows} == want and len(rows) == len(want)


def test_leaks_in_a_text_of_one_word_a_million_times(spark):
    texts = [(1, "again " * 1_000_000), (1, "again " * 1_000_000), (2, "again and again")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, "again " * 400)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaks(docs, items).collect()] == [(1, 7, 1.0, 1, 400)] * 2
    assert decontamination.leaks(docs.limit(0), items).count() == 0


@pytest.mark.parametrize(("classifier", "label"), [(quality, 0), (toxicity, 1)])
def test_classifiers_learn_marks_of_a_class(spark, classifier, label):
    """Made-up texts: those of one class hold a few words or marks that the others lack."""
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeio" for c in "lmnr"]
    rows = []
    for k in range(1200):
        marked = k % 4 == 0
        text = rng.choices(words, k=60)
        if marked:
            text[::8] = ["zzz !!"] * len(text[::8])
        rows.append((k, " ".join(text), label if marked else 1 - label))
    data = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = classifier.fit(data, data.where("doc_id % 3 > 0").select("doc_id", "label"))
    odd = spark.createDataFrame([(-1, None, 5), (-2, "", 5), (-3, "!!", 5)], data.schema)
    got = {r.doc_id: r.score for r in classifier.scored(data.union(odd), model).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 1203
    held = [(got[k] >= 0.5) == (y == 1) for k, _, y in rows if k % 3 == 0]
    assert sum(held) / len(held) > 0.95
    empty = classifier.fit(data, data.select("doc_id", "label").limit(0))
    assert classifier.scored(data, empty).count() == 1200


@pytest.mark.parametrize("labels", [[], [(k, 1) for k in range(40)], [(10**6, 1), (10**6 + 1, 0)]])
def test_texts_stay_without_labels_of_both_classes(spark, labels):
    """No labels, labels of one class, and labels of other texts: nothing tells a toxic text."""
    docs = spark.createDataFrame([(k, f"some plain words {k}") for k in range(80)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    assert toxicity.scored(docs, model).where("score < 0.3").count() == 80
