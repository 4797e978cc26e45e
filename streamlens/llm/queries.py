"""The subpackage's operators applied to whole tables, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (collocations, decontamination, language_model, ngram_join, packing, quality, sharding, token_counts,
               toxicity, url_templates, vector_search)

#: Site lists: the longest entry that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards that all hold the sources in the same proportions."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every twentieth vector."""
    vectors = vector_search.quantised(read(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
    return vector_search.top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of near copies."""
    return ngram_join.similar_groups(read(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read(spark, data_dir, "documents").withColumn("learn", fold("doc_id", 7) != 2)
    return language_model.score_texts(docs.select("doc_id", "text", "learn"), "learn").select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it they hold."""
    return decontamination.leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in token sequences of 4096."""
    return packing.packed_sequences(read(spark, data_dir, "documents"), tokenizer_file(), end_id=2)


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; labels of one fold in four are not learnt from."""
    return _judged(spark, data_dir, toxicity, "toxic", fold("doc_id", 4) == 2, 0.3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text; labels of one fold in three are not learnt from."""
    return _judged(spark, data_dir, quality, "quality", fold("doc_id", 3) == 1, 0.5)


def _judged(spark: SparkSession, data_dir: str, classifier, label: str, held_out: Column, least: float) -> DataFrame:
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    return classifier.scored(docs, classifier.fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by the site lists or by what they say of similar paths."""
    return url_templates.judged_urls(read(spark, data_dir, "pages"), URL_RULES)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words most often stand together."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than a context of 2048 tokens."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), tokenizer_file()).withColumn(
        "over_limit", F.col("n_tokens") > 2048)
