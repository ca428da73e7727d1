"""Prepare a training corpus: filter, deduplicate, redact, mix and tokenise documents.

Every stage takes (spark, docs, tables_dir) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.llm import bpe, near_duplicates, personal_data, quality_rules, source_mixing
from trailmetrics.llm.storage import write_and_read


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % alike)."""
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by the name of their kind."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the digest of the text that they decode to."""
    return bpe.encode_documents(docs, decoded=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("token ids", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
