"""Phrases, periodic runs and token counts on small made-up texts, against brute force."""

import collections
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from streamlens.llm.collocations import collocations
from streamlens.llm.periodic_runs import periodic_runs
from streamlens.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, lang string, words string, n string, key string"


def table(spark, rows):
    """Rows of id, text and language, with extra columns that bear the operators' own names."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ---- token counts -----------------------------------------------------------------------------------------------

ODD_TEXTS = [
    None, "", " \t\n", "don't I'll 're 'rx ''s we've'd", "GEÇTİ. ΣΑΣ é ́x İ", "x y　z\x1cq",
    "a<|endoftext|>b <|ENDOFTEXT|> <|endoftext|><|startoftext|>", "日本語" * 400, "a" * 1000 + "!" * 700, "ab" * 3000,
    "12ab34 ½ \U0001d7d9 😀😀", "internationalizations" * 40, "word " * 20000]


def test_token_counts_are_the_tokenizers(spark, tokenizer):
    rng = random.Random(1)
    parts = ["a", "b", "aa", "th", "e", "in", "g", "s", "'", " ", "ing", "é", "日", "\n", "The", "7", "--"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(500)]
    library = Tokenizer.from_file(tokenizer)
    want = {(k, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for k, t in enumerate(texts)}
    docs = table(spark, [(k, t, "en") for k, t in enumerate(texts)])
    assert set(map(tuple, token_counts(docs, tokenizer).collect())) == want


def test_every_token_counts_as_the_tokenizer_splits_it(tokenizer):
    from streamlens.llm.token_counts import WordCounts

    import pyarrow as pa

    with open(tokenizer, encoding="utf-8") as file:
        counts = WordCounts(file.read())
    library = Tokenizer.from_file(tokenizer)
    texts = [t.replace("</w>", " ") for t in library.get_vocab()]
    texts += [a.strip() + b for a, b in zip(texts, reversed(texts), strict=True)][::7]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.texts(pa.array(texts)).tolist() == want


def test_token_counts_keep_repeated_rows_and_take_no_rows(spark, tokenizer):
    twice = table(spark, [(None, "one two", None), (1, "one two", "en"), (1, "one two", "en")])
    assert [tuple(r) for r in token_counts(twice, tokenizer).orderBy("doc_id").collect()] == [
        (None, 7, 2), (1, 7, 2), (1, 7, 2)]
    assert token_counts(table(spark, []), tokenizer).count() == 0


# ---- periodic runs ----------------------------------------------------------------------------------------------

def runs_by_trying(words, least):
    """Every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_periodic_runs_are_all_found(spark, least):
    rng = random.Random(least)
    texts = [None, "", " \n", "x " * 3000, "one", "Two two " * 6, "a\x0bb\x0ca b " * 9]
    for _ in range(300):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 40))
        texts.append(" ".join(words + words[: rng.randint(1, 40)] * rng.randint(0, 4) + words[:3]))
    docs = table(spark, [(k, t, "en") for k, t in enumerate(texts)] + [(None, texts[7], None), (7, texts[7], "en")])
    rows = periodic_runs(docs, least).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = (texts[7 if row.doc_id is None else row.doc_id] or "").encode().split()
        runs = runs_by_trying(words, least)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert row.collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


def test_periodic_runs_of_no_texts(spark):
    assert periodic_runs(table(spark, [])).count() == 0


# ---- collocations -----------------------------------------------------------------------------------------------

def phrases_by_counting(rows, least, longest, percent, top):
    counts, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    covered = {(lang, *words[i : i + k]) for (lang, *words), n in frequent.items() for k in range(2, len(words))
               for i in range(len(words) - k + 1) if 100 * n >= percent * counts[lang, *words[i : i + k]]}
    ranked = collections.defaultdict(list)
    for (lang, *words), n in frequent.items():
        if (lang, *words) not in covered:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda c: 2_000_000 * n // sum(c))
            score = 2_000_000 * n // (left + right)
            ranked[lang].append((-score, -n, " ".join(words).encode(), left, right))
    return {(lang, k, phrase.decode(), -n, left, right, total[lang], -score) for lang, found in ranked.items()
            for k, (score, n, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize(("least", "longest", "top"), [(2, 4, 2000), (5, 4, 7), (3, 2, 50)])
def test_collocations_are_those_of_plain_counting(spark, least, longest, top):
    rng = random.Random(least)
    words = ["a", "b", "New", "new", "york", "city", "é", "it's", " x", "of", "the"]
    gaps = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r\n", "?!"]
    rows = [(rng.choice(["en", "de", None, "und", "é"]),
             "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("de", "x " * 3000), ("en", "of the new york city " * 20)] + rows[:3]
    docs = table(spark, [(k, text, lang) for k, (lang, text) in enumerate(rows)])
    found = set(map(tuple, collocations(docs, least, longest, top=top).collect()))
    assert found == phrases_by_counting(rows, least, longest, 80, top)


def test_phrases_are_counted_alike_in_any_number_of_parts(spark, monkeypatch):
    from streamlens.llm import collocations

    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghij", k=40)) for _ in range(60)]
    docs = table(spark, [(k, t, "en") for k, t in enumerate(texts)]).repartition(3)
    found = []
    for size in (1 << 20, 100):
        monkeypatch.setattr(collocations, "PART_PHRASES", size)
        monkeypatch.setattr(collocations, "PART_COUNTS", size)
        found.append([tuple(r) for r in collocations.collocations(docs, min_count=5).orderBy("rank").collect()])
    assert found[0] and found[0] == found[1]


def test_collocations_of_no_texts(spark):
    assert collocations(table(spark, [])).count() == 0
    assert collocations(table(spark, [(1, "too few words", "en")])).count() == 0


# ---- language model, packing and the pipeline -------------------------------------------------------------------

def test_language_model_shares_add_up_to_one(spark):
    """The score of each word of the vocabulary after a rare, a middling and a common one."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    weights = [1 / (k + 1) for k in range(3000)]
    texts = [" ".join(rng.choices(words, weights, k=200)) for _ in range(300)]
    counts = collections.Counter(w for t in texts for w in t.split())
    by_count = sorted(counts, key=counts.get)
    chosen = [by_count[0], by_count[len(by_count) // 2], by_count[-1]]
    asked = [f"{before} {word}" for before in chosen for word in counts]
    rows = [(k, t, k < len(texts)) for k, t in enumerate(texts + asked + chosen)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    from streamlens.llm.language_model import score_texts

    # A text is its words and an end: "a b" less "a" is not b alone, so ends after b are taken off by their own score.
    score = {r.doc_id: r.score for r in score_texts(docs, "learn").collect()}
    ends = {w: score_of_end(counts, texts, w) for w in counts}
    total = sum(counts.values()) + len(texts)
    first = len(texts)
    for before in chosen:
        alone = score[len(rows) - len(chosen) + chosen.index(before)] - ends[before]
        shares = [10 ** (score[first + k] - alone - ends[w]) for k, w in enumerate(counts)]
        first += len(counts)
        end = 10 ** ends[before]
        assert 0.9 < sum(shares) + end < 1.1, (before, counts[before], total)


def score_of_end(counts, texts, word):
    """Log10 share of a text's end after a word, from plain counts."""
    import math

    size = sum(counts.values()) + len(texts) + len(counts) + 2
    followed = sum(t.split()[-1] == word for t in texts)
    return math.log10(0.9 * (len(texts) + 1) / size + 0.1 * followed / (counts[word] + (len(counts) + 1) / 2**14))


def test_packed_ids_of_words_that_end_in_composed_letters(spark, tokenizer):
    import struct

    from streamlens.llm.packing import packed_sequences

    texts = ["GEÇTİ. x", "İ! İİ, ok", "אבאַ. שׁ?", "é. É! é; ñ's", "plain. Words!? it's"]
    library = Tokenizer.from_file(tokenizer)
    docs = table(spark, [(k, t, "en") for k, t in enumerate(texts)])
    for row in packed_sequences(docs, tokenizer, 2, with_ids=True).collect():
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)


def test_canonical_urls_keep_the_slashes_of_queries(spark):
    from pyspark.sql import functions as F

    from streamlens.llm.revisits import canonical_url

    urls = ["http://a.com/go?to=/", "http://a.com/go?to=", "http://a.com/go/?to=", "https://www.A.com/go/", "a.com/go",
            "a.com/", "a.com/?x"]
    found = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()]
    assert found == ["a.com/go?to=/", "a.com/go?to=", "a.com/go?to=", "a.com/go", "a.com/go", "a.com", "a.com?x"]
