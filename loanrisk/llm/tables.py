"""Helpers for a corpus stored as a directory of Parquet tables.

The tables are ``documents (doc_id, text, source)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url)`` and ``embeddings (vec_id, embedding)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm.corpus import DOC_ID, TEXT
from loanrisk.llm.decontamination import ITEM_ID
from loanrisk.llm.toxicity import (
    CATEGORY_SEED_WORDS,
    TOXIC,
    ToxicityChain,
    fit_toxicity_chain,
    sample_labelled_docs,
    derive_category_labels,
)
from loanrisk.sources.tables import read_table


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, table, columns).select(*columns)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", DOC_ID, TEXT)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "benchmark", ITEM_ID, TEXT)


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train a classifier chain on the labelled documents: abuse categories, then overall toxicity."""
    labels = read_columns(spark, data_dir, "labels", DOC_ID, TOXIC)
    sample = sample_labelled_docs(read_texts(spark, data_dir), labels)
    return fit_toxicity_chain(
        sample, derive_category_labels(sample, sample), [*CATEGORY_SEED_WORDS, TOXIC]
    )
