"""Queries that run the corpus operators on the full tables of a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from strandwatch.llm.compression_bands import (
    METRIC_TYPES,
    fit_bands,
    with_compression_metrics,
)
from strandwatch.llm.embedding_dedup import find_near_duplicate_vectors
from strandwatch.llm.line_dedup import remove_similar_lines
from strandwatch.llm.main_text import extract_main_text, learn_token_weights
from strandwatch.llm.near_dedup import MinHashScheme, find_near_duplicate_groups
from strandwatch.llm.packing import pack_documents, build_piece_manifest
from strandwatch.llm.quality_classifier import fit_quality_model, score_quality
from strandwatch.llm.source_mixing import (
    Mix,
    assign_cyclic_weights,
    mix_sources,
    count_sampled_words,
)
from strandwatch.llm.tables import read_corpus_table
from strandwatch.operators.scaling import repartition_if_needed

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_SCORE_THRESHOLD = 0.7


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def build_training_mix(documents: DataFrame) -> Mix:
    """Sample 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        share=1.5,
        max_epochs=2,
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios, and whether they are typical of prose in this corpus."""
    documents = _read_documents(spark, data_dir)
    return with_compression_metrics(documents, fit_bands(documents)).select(
        "doc_id", *METRIC_TYPES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return count_sampled_words(build_training_mix(_read_documents(spark, data_dir)))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashScheme(threshold=0.85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in packed sequences of at most 1,024 tokens."""
    return build_piece_manifest(pack_documents(_read_documents(spark, data_dir)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def attention_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the labels of the 25% holdout set."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(
        documents,
        labels.filter(~held_out).select("doc_id", col("quality").alias("label")),
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        size("attention").alias("n_passages"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights learned from pages with article markup."""
    pages = repartition_if_needed(read_corpus_table(spark, data_dir, "pages"))
    extracted = extract_main_text(pages, learn_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
