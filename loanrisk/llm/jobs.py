"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.corpus import DOC_ID, TEXT
from loanrisk.llm.decontamination import flag_contaminated
from loanrisk.llm.kd_search import VEC_ID, quantize_embeddings, top_k_inner_products
from loanrisk.llm.near_duplicates import group_near_duplicates
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.quality import fit_quality_model, score_quality
from loanrisk.llm.repeated_passages import remove_repeated_passages
from loanrisk.llm.sharding import assign_shards
from loanrisk.llm.tables import (
    read_benchmark,
    read_columns,
    read_texts,
    train_toxicity_chain,
)
from loanrisk.llm.token_files import read_token_files, write_token_files
from loanrisk.llm.tokens import Vocabulary
from loanrisk.llm.toxicity import CATEGORY_SEED_WORDS, TOXIC, score_toxicity
from loanrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    URL,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from loanrisk.sources.workspace import resolve_output_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Minimum score to classify a document as high quality. Set low to favor keeping documents.
QUALITY_CUTOFF = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th vector id."""
    vectors = quantize_embeddings(
        read_columns(spark, data_dir, "embeddings", VEC_ID, "embedding")
    )
    return top_k_inner_products(vectors.filter(F.col(VEC_ID) % 50 == 0), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matched benchmark passages with offsets."""
    flagged = flag_contaminated(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged.select(DOC_ID, "contaminated", "matches")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall score and per-category scores."""
    scored = score_toxicity(
        read_texts(spark, data_dir), train_toxicity_chain(spark, data_dir)
    )
    category_cols = (
        F.col("category_scores")[name].alias(f"{name}_score")
        for name in CATEGORY_SEED_WORDS
    )
    return scored.select(DOC_ID, TOXIC, "toxicity", *category_cols)


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and source mix.

    ``size`` is the text's byte length plus one separator. ``law`` is the balancing criterion.
    ``grown_shard`` is always null because adding a shard would shift every shard boundary.
    """
    docs = read_columns(spark, data_dir, "documents", DOC_ID, TEXT, "source")
    text_bytes = F.coalesce(F.col(TEXT), F.lit("")).cast("binary")
    return assign_shards(docs, shards=8).select(
        DOC_ID,
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed matrices of token ids, then read the files back."""
    output = resolve_output_folder(spark, output)
    write_token_files(read_texts(spark, data_dir), Vocabulary.load(), output)
    return read_token_files(spark, output)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return group_near_duplicates(read_texts(spark, data_dir), shingle_words=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 20% of the documents held out, then score every document."""
    is_held_out = F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % 5 == 0
    docs = read_texts(spark, data_dir)
    labels = read_columns(spark, data_dir, "labels", DOC_ID, "quality")
    model = fit_quality_model(
        docs.filter(~is_held_out), labels.filter(~is_held_out).filter("quality = 1")
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        DOC_ID, is_held_out.alias("held_out"), "score", predicted
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appeared in the same document or an earlier one."""
    return remove_repeated_passages(read_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on rule-labeled URLs."""
    pages = read_columns(spark, data_dir, "pages", "page_id", URL)
    classified = classify_urls(
        pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    packed = pack_documents(read_texts(spark, data_dir), Vocabulary.load())
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        DOC_ID, "piece", "start", "length", checksum, "sequence_id", "offset"
    )
