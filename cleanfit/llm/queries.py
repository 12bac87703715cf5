"""Jobs over the text tables: each reads its tables from `data_dir/<name>.parquet`,
applies one operator to all rows and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfit.llm import bpe, decontaminate, filter_audit, language, licences, ngram_join, quality, scoring, topk


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, exact or with replaced words."""
    return decontaminate.find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. Documents in one of four parts by key hash
    are held out: they are predicted but not learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by 4-word shingles at 85 % similarity."""
    return ngram_join.ngram_components(read_table(spark, data_dir, "documents"), width=4, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word counts and by the language model.
    Documents in one of seven parts by key hash are held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = scoring.score_documents(read_table(spark, data_dir, "documents"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents, with the licence that each names."""
    docs = read_table(spark, data_dir, "documents")
    return licences.find_notices(docs, licences.train(docs))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes, language by language, in every order."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality. Documents in one of three parts
    by key hash are held out: they are scored but not learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
