"""Cheap single-pass profiling of a delivery using fixed-size sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.functions.numbers import total
from loanrisk.schema import DEPOSITS, EXPORTS, NUMERIC_FEATURES, PAYMENTS, RELATIONS

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error of about 0.01%.
_QUANTILE_SKETCH_SIZE = 10_000
# A theta sketch with 2**14 entries estimates distinct counts with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
# Keys with at least 1% of rows must be reported and those below 0.5% must not; use the midpoint.
_HOT_KEY_MIN_FRACTION = 0.0075
# A top-k sketch of this size has a count error under 0.05% of rows and misses only keys under 0.1%.
_TRACKED_KEYS, _REPORTED_KEYS = 8_192, 1_000

_TASKS_PER_MERGE = 512


def _group_adjacent_partitions(rows: DataFrame) -> GroupedData:
    """Group adjacent partitions for a two-level merge, so no single task merges every sketch."""
    partition_group = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    return rows.withColumn("tasks", partition_group).groupBy("tasks")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each numeric feature, to show how outliers affect its range."""
    sketches_df = _group_adjacent_partitions(
        build_wide_rows(LoanBook.from_tables(spark, data_dir))
    ).agg(
        *(
            F.kll_sketch_agg_double(c, _QUANTILE_SKETCH_SIZE).alias(c)
            for c in NUMERIC_FEATURES
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    ranks = F.lit([percentile / 100 for percentile in PERCENTILES])
    quantile_pairs = F.arrays_zip(
        F.lit(list(PERCENTILES)).alias("percentile"), "quantile_value"
    )
    return (
        sketches_df.unpivot("tasks", None, "feature", "sketch")
        .groupBy("feature")
        .agg(
            F.kll_sketch_get_quantile_double(merged_sketch, ranks).alias(
                "quantile_value"
            )
        )
        .select("feature", F.inline(quantile_pairs))
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null key and approximate distinct key counts for each export, before linking."""
    book = LoanBook.from_tables(spark, data_dir)
    count_dfs = (
        _estimate_key_counts(book[e], e.name, key) for e in EXPORTS for key in e.keys
    )
    return reduce(DataFrame.unionByName, count_dfs)


def _estimate_key_counts(rows: DataFrame, source: str, key: str) -> DataFrame:
    sketches_df = _group_adjacent_partitions(rows.select(key)).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(key)).alias("null_keys"),
        F.theta_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    return sketches_df.agg(
        F.lit(source).alias("source"),
        F.lit(key).alias("key_column"),
        total("row_count").alias("row_count"),
        total("null_keys").alias("null_keys"),
        F.theta_sketch_estimate(merged_sketch).alias("distinct_keys"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account and person keys that make up about 1% or more of an export's rows."""
    exports = (RELATIONS, DEPOSITS, PAYMENTS)
    book = LoanBook.from_tables(spark, data_dir, exports)
    top_key_dfs = (
        _estimate_frequent_keys(book[e], e.name, key) for e in exports for key in e.keys
    )
    total_count = F.sum("row_count").over(Window.partitionBy("source", "key_column"))
    return (
        reduce(DataFrame.unionByName, top_key_dfs)
        .withColumn("all_rows", total_count)
        .select("source", "key_column", "all_rows", F.inline("top"))
        .groupBy("source", "key_column", F.col("item").alias("key_value"), "all_rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= _HOT_KEY_MIN_FRACTION * F.col("all_rows"))
        .drop("all_rows")
    )


def _estimate_frequent_keys(rows: DataFrame, source: str, key: str) -> DataFrame:
    return _group_adjacent_partitions(rows.select(key).dropna()).agg(
        F.lit(source).alias("source"),
        F.lit(key).alias("key_column"),
        F.count("*").alias("row_count"),
        F.expr(f"approx_top_k({key}, {_REPORTED_KEYS}, {_TRACKED_KEYS})").alias("top"),
    )
