"""Deduplication by key.

Rows are reduced map-side before the shuffle, so a hot key costs no more than any other. Null keys
are treated as a single key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.schema import ROW_ORD


def keep_first(df: DataFrame, key: str, order_by: Column | str = ROW_ORD) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Assumes it has no nulls or ties."""
    columns = df.columns
    first_values = (
        F.min_by(name, order_by).alias(name) for name in columns if name != key
    )
    return df.groupBy(key).agg(*first_values).select(*columns)


def keep_last(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. ``order_by`` may be a struct."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), order_by).alias("last"))
        .select("last.*")
    )


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by a non-null ``key``, assuming that rows with the same key are identical.

    On a stream, Spark would shuffle every duplicate to the task that holds its key. Each Arrow
    batch is therefore deduplicated first, which reduces bursts of duplicates before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    prefiltered = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return prefiltered.dropDuplicates([key])
