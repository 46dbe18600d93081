"""Shared helpers for corpus operators: document ids, sampling and joining results to documents."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.draws import random_long
from loanrisk.sources.workspace import materialize

DOC_ID = "doc_id"
TEXT = "text"

# Broadcast results of up to this many narrow rows to avoid shuffling the document text.
BROADCAST_ROWS = 1_000_000
# Batch size for text sent to Python workers, just below a size at which Arrow's buffers double.
BATCH_BYTES = 4_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DOCS_PER_FILE = 250_000


def deduplicate_by_id(df: DataFrame, key: str = DOC_ID) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row whose JSON representation sorts first.

    Only the ids are shuffled unless duplicates exist.
    """
    df = df.filter(F.isnotnull(key))
    if df.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").isEmpty():
        return df
    keyed_df = df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def sanitized_text() -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(TEXT), F.lit(""))).alias(TEXT)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python, unless a limit is already configured.

    Default batches hold up to 10,000 texts, each copied several times in off-heap memory, which
    cannot spill. The setting is not restored because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the id and sanitized text, and limit the Arrow batch size for Python workers."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.select(F.col(DOC_ID).cast("long").alias(DOC_ID), sanitized_text())


def join_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document results on ``doc_id``, replacing existing columns with the same names."""
    return docs.drop(*(name for name in results_df.columns if name != DOC_ID)).join(
        results_df, DOC_ID, how
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    field_cols = {name: F.col(temp_col)[name] for name in fields}
    return df.withColumn(temp_col, struct).withColumns(field_cols).drop(temp_col)


def broadcast_if_small(
    df: DataFrame, purpose: str, weight: Column | None = None
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within ``BROADCAST_ROWS``.

    ``weight`` sets how much each row counts towards the threshold, such as the length of an array.
    """
    df = materialize(df, purpose)
    total = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def split_join_candidates(
    docs: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for the materialized results.

    Only possible matches need a join. A single-hash Bloom filter on the ids, capped at broadcast
    size, separates them without a shuffle. As it fills up, more false positives enter the join.
    """
    num_words = max(min(results_df.count(), BROADCAST_ROWS), 1)
    bit_index = F.pmod(F.xxhash64(F.col(DOC_ID).cast("long")), F.lit(64 * num_words))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset))
    bitmap_df = F.broadcast(
        results_df.groupBy(word_index.alias(index_col)).agg(bitmask.alias(bits_col))
    )
    is_set = (word_index == F.col(index_col)) & (F.bit_get(bits_col, bit_offset) == 1)
    return docs.join(bitmap_df, is_set, "left_semi"), docs.join(
        bitmap_df, is_set, "left_anti"
    )


def estimate_file_count(docs: DataFrame) -> int:
    """Estimate the file count for an intermediate table with a few narrow rows per document."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(docs.count() / _DOCS_PER_FILE), parallelism)


def compact_partitions(df: DataFrame, num_files: int) -> DataFrame:
    """Hash-partition a narrow DataFrame by its first column to avoid writing many small files."""
    return df.repartitionById(
        num_files, F.pmod(F.hash(df.columns[0]), F.lit(num_files))
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, seed: int, purpose: str
) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest seeded key hash, independent of partitioning."""
    key_hash = random_long(seed, purpose, key)
    # Pre-filter with a margin of ten standard deviations so that few extra rows are sorted.
    fraction = (max_rows + 10 * math.sqrt(max_rows) + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash < int((2 * fraction - 1) * 2**63))
    return df.orderBy(key_hash, *df.columns).limit(max_rows)
