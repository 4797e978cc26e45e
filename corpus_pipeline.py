"""From raw documents to packed training sequences, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import decontamination, ngram_join, packing, quality, toxicity
from streamlens.llm.queries import read, tokenizer_file
from streamlens.storage import materialise

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are more likely bad text than good."""
    return _accepted(quality, docs, read(spark, sf_dir, "labels"), "quality", F.col("score") >= 0.5)


def civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are probably toxic."""
    return _accepted(toxicity, docs, read(spark, sf_dir, "labels"), "toxic", F.col("score") < 0.3)


def _accepted(classifier, docs: DataFrame, labels: DataFrame, label: str, accepted) -> DataFrame:
    docs = docs.select(*COLUMNS)
    model = classifier.fit(docs, labels.select("doc_id", F.col(label).alias("label")))
    return classifier.scored(docs, model).where(accepted).select(*COLUMNS)


def _keyed(docs: DataFrame) -> DataFrame:
    """With a key for each distinct pair of id and text, as ids may be missing or stand for several texts."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Repeated rows count as copies."""
    keyed = _keyed(docs).dropDuplicates(["row_key"])
    groups = ngram_join.similar_groups(keyed, id_col="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(
        F.min(first).alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select(*COLUMNS)


def unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold half of a benchmark item or more."""
    keyed = _keyed(docs)
    found = decontamination.leaks(keyed, read(spark, sf_dir, "benchmark"), id_col="row_key").select(
        F.col("doc_id").alias("row_key"))
    return keyed.join(materialise(found, "leaks"), "row_key", "left_anti").select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 4096, with the token ids."""
    return packing.packed_sequences(docs, tokenizer_file(), end_id=2, with_ids=True)


STAGES = [
    ("quality", good_text),
    ("toxicity", civil_text),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", unleaked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
