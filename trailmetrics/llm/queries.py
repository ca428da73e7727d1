"""Jobs of this package over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm import (
    bpe, document_fingerprints, html_text, language_id, language_model, near_duplicates, personal_data, quality_rules, repeated_passages,
    repeated_word_sequences, source_mixing, token_alignment,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _held_out(parts: int) -> Column:
    """One of ``parts`` documents, by a checksum of the id, is held out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    return quality_rules.quality_report(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of every document."""
    return source_mixing.mix_report(_documents(spark, tables_dir))


def near_duplicates_by_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, tables_dir), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.encode_documents(_documents(spark, tables_dir), digests=True)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal_data.personal_data_report(_documents(spark, tables_dir))


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return document_fingerprints.fingerprint_report(_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    predicted = language_id.identify_languages(_documents(spark, tables_dir), ~_held_out(4))
    return predicted.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat anywhere."""
    cut = repeated_passages.remove_repeats(_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model of six sevenths of them."""
    return language_model.score_texts(_documents(spark, tables_dir), _held_out(7))


def without_repeated_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without sequences of 35 words that repeat anywhere."""
    cut = repeated_word_sequences.remove_repeated_sequences(_documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of tokens of two vocabularies in every document, and how common their pairs of ids are."""
    return token_alignment.alignment_report(_documents(spark, tables_dir))
