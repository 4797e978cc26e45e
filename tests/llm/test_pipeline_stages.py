"""Stages of the document pipeline on made-up rows with missing and repeated ids."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "the quick surveyor counted seven copper kettles beside an old canal before the morning rain came down"


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_one_of_each_keeps_different_texts_under_one_id(spark, folder):
    one, two = " ".join(f"a{k}" for k in range(50)), " ".join(f"b{k}" for k in range(50))
    rows = [(7, one), (7, two), (7, two), (3, one + " end"), (None, "alone here"), (None, two), (None, None), (9, "")]
    kept = corpus_pipeline.one_of_each(spark, docs(spark, rows), folder).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(7, two), (3, one + " end"), (0, "alone here"), (0, ""), (9, "")])


def test_unleaked_drops_the_leaking_text_alone(spark, folder):
    clean = "nothing of the benchmark is in this text of a dozen ordinary words"
    rows = [(7, clean), (7, f"see: {PASSAGE} indeed"), (None, PASSAGE), (None, clean), (8, None)]
    kept = corpus_pipeline.unleaked(spark, docs(spark, rows), folder).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(7, clean), (0, clean), (8, "")])
