"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input columns, regardless of their names or null values.

Every stage processes long texts without truncation and treats null text as empty. Empty texts pass
through and are packed as a single EOS token. Among duplicates, the smallest id is kept. The first
stage evaluates each row independently; the others drop null ids and deduplicate by id. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.corpus import TEXT, temp_column_name
from loanrisk.llm.decontamination import drop_contaminated
from loanrisk.llm.near_duplicates import drop_near_duplicates
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.repeated_passages import drop_repeated_passages
from loanrisk.llm.tables import read_benchmark, train_toxicity_chain
from loanrisk.llm.tokens import Vocabulary
from loanrisk.llm.toxicity import drop_toxic
from loanrisk.sources.tables import read_table
from loanrisk.sources.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_chain(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Texts with no words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage and update ``n_chars`` for changed rows.

    Documents that become empty are dropped. Those that were already null or empty are kept.
    """
    if "n_chars" not in docs.columns:
        return drop_repeated_passages(docs)
    old_length_col = temp_column_name()
    length = F.length(TEXT).cast(docs.schema["n_chars"].dataType)
    deduped_df = drop_repeated_passages(docs.withColumn(old_length_col, length))
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).drop(old_length_col)


def reject_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token chunks into sequences, treating null text as empty."""
    return pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", reject_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    df = read_table(spark, sf_dir, "documents", ("doc_id", TEXT))
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
