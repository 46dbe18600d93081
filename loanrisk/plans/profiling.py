"""Profiling reports on model inputs: ranges, levels, classes, moments, missing values and fan-out.

Reports on the wide rows are computed from per-loan summaries, without building the wide table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.book.summaries import (
    ROW_COUNT_COLUMNS,
    delinquency_counts,
    summarize_loans,
    compute_wide_moments,
)
from loanrisk.functions.numbers import flag, total
from loanrisk.functions.reshape import explode_records, unpivot_structs
from loanrisk.operators.features import MAX_LEVELS
from loanrisk.operators.moments import with_stddev
from loanrisk.operators.splitting import allocate_train_counts
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORICAL_FEATURES,
    DELAY,
    DEPOSITS,
    JOINED_EXPORTS,
    LABEL,
    PAYMENTS,
    PERSON_KEY,
    RELATIONS,
    DELINQUENCY_THRESHOLD,
    TEST_FRACTION,
    WIDE_VALUE_COLUMNS,
    ExportSpec,
)
from loanrisk.sources.workspace import materialize


def linked_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric column ranges and null counts over linked rows, before joins or imputation."""
    exports = (ACCOUNTS, DEPOSITS, PAYMENTS)
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS, *exports))
    return reduce(
        DataFrame.unionByName,
        (_compute_column_ranges(book, export) for export in exports),
    )


def _compute_column_ranges(book: LoanBook, export: ExportSpec) -> DataFrame:
    """Compute column statistics, pre-aggregating by key before joining the link to avoid skew."""
    stats_by_key = (
        book[export]
        .groupBy(export.key)
        .agg(*(_aggregate_column_stats(c).alias(c) for c in export.numbers))
    )
    linked_stats = stats_by_key.join(book.link, export.key, "left_semi")
    overall_stats = linked_stats.agg(
        *(_merge_column_stats(c).alias(c) for c in export.numbers)
    )
    return unpivot_structs(overall_stats, export.numbers, "column_name")


def _aggregate_column_stats(column: str) -> Column:
    return F.struct(
        F.count(column).alias("present_rows"),
        F.count_if(F.isnull(column)).alias("missing_rows"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def _merge_column_stats(stats_column: str) -> Column:
    merge_fns = {
        "present_rows": total,
        "missing_rows": total,
        "min_value": F.min,
        "max_value": F.max,
    }
    return F.struct(
        *(
            merge(f"{stats_column}.{field}").alias(field)
            for field, merge in merge_fns.items()
        )
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels of gender and marital status with their indicator column names.

    Exceeding the encoder's level limit raises an error before any task has to rank all levels.
    """
    segments = summarize_loans(
        LoanBook.from_tables(spark, data_dir), by=CATEGORICAL_FEATURES
    )
    levels = (
        segments.unpivot(
            "wide_rows", list(CATEGORICAL_FEATURES), "column_name", "level"
        )
        .groupBy("column_name", "level")
        .agg(F.sum("wide_rows").alias("wide_rows"))
    )
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    levels = levels.withColumn("rank", rank).filter(F.col("rank") <= MAX_LEVELS + 1)
    cardinality_error = F.raise_error(f"more than {MAX_LEVELS:,} levels in a category")
    level_no = F.when(F.col("rank") <= MAX_LEVELS, F.col("rank") - 1).otherwise(
        cardinality_error
    )
    indicator_name = F.when(
        F.col("level_no") > 0, F.concat_ws("_", "column_name", "level")
    )
    return levels.withColumn("level_no", level_no).select(
        "column_name",
        "level",
        "level_no",
        "wide_rows",
        indicator_name.alias("indicator_name"),
    )


def class_counts(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Count wide rows per class and how many the stratified split assigns to train and test."""
    loans = summarize_loans(LoanBook.from_tables(spark, data_dir), by=[LABEL])
    counts_by_class = loans.groupBy(LABEL).agg(F.sum("wide_rows").alias("wide_rows"))
    classes_df = materialize(counts_by_class, "classes")
    class_sizes = dict(classes_df.collect())
    train_counts = allocate_train_counts(class_sizes, test_share)
    train_rows = (
        F.when(F.col(LABEL) == 1, train_counts.get(1))
        .otherwise(train_counts.get(0))
        .cast("long")
    )
    return classes_df.withColumns(
        {
            "class_share": F.try_divide("wide_rows", F.lit(sum(class_sizes.values()))),
            "train_rows": train_rows,
            "test_rows": F.col("wide_rows") - train_rows,
        }
    )


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean, population standard deviation and scaling divisor."""
    moments = with_stddev(compute_wide_moments(LoanBook.from_tables(spark, data_dir)))
    return moments.withColumnRenamed("row_count", "wide_rows").select(
        "feature", "wide_rows", "mean_value", "std_value", "divisor"
    )


def feature_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's moments per class to show which ones separate the classes."""
    moments = with_stddev(
        compute_wide_moments(LoanBook.from_tables(spark, data_dir), by=[LABEL])
    )
    return moments.withColumnRenamed("row_count", "wide_rows").select(
        "feature",
        LABEL,
        "wide_rows",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
    )


def fanout_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide rows per loan to size the join and identify skewed keys."""
    loans = summarize_loans(LoanBook.from_tables(spark, data_dir))
    columns = (ACCOUNT_KEY, PERSON_KEY, *ROW_COUNT_COLUMNS.values(), "wide_rows")
    loans = materialize(loans.select(*columns), "loans")
    total_rows = loans.agg(F.sum("wide_rows")).scalar()
    return loans.withColumn("wide_share", F.col("wide_rows") / total_rows)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed values per wide-table column by cause: unmatched join or missing source value."""
    loans = summarize_loans(
        LoanBook.from_tables(spark, data_dir), columns=WIDE_VALUE_COLUMNS
    )
    sum_exprs, records = {"all_rows": "wide_rows"}, []
    for export in JOINED_EXPORTS:
        row_count_column = ROW_COUNT_COLUMNS[export]
        matched_rows = F.col(export.name)
        sum_exprs[export.name] = f"if({row_count_column} > 0, wide_rows, 0)"
        for name in export.values:
            sum_exprs[name] = f"{name} * (wide_rows div nullif({row_count_column}, 0))"
            records.append(
                {
                    "column_name": name,
                    "unmatched_rows": F.col("all_rows") - matched_rows,
                    "missing_rows": matched_rows - F.col(name),
                    "present_rows": F.col(name),
                }
            )
    totals = loans.agg(
        *(total(F.expr(expr)).alias(name) for name, expr in sum_exprs.items())
    )
    return totals.select(explode_records(records))


def delinquency_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severe delinquency rates by gender and marital status, per wide row and per loan.

    The two rates differ because join fan-out gives more weight to loans with many rows.
    """
    return delinquency_counts(
        LoanBook.from_tables(spark, data_dir), by=CATEGORICAL_FEATURES
    ).select(
        *CATEGORICAL_FEATURES,
        "wide_rows",
        "positive_rows",
        (F.col("positive_rows") / F.col("wide_rows")).alias("row_rate"),
        "account_count",
        "positive_accounts",
        (F.col("positive_accounts") / F.col("account_count")).alias("account_rate"),
    )


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the rescaled-delay label against a 180-day threshold on the raw delay."""
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS, ACCOUNTS)).prepared()
    return (
        book.linked(ACCOUNTS, "left_semi")
        .groupBy(
            delinquency_label(scaled_delay(book.delay_range)).alias(LABEL),
            flag(F.col(DELAY) > DELINQUENCY_THRESHOLD).alias("over_180_days"),
        )
        .agg(
            F.count("*").alias("account_rows"),
            F.count_if(F.isnull(DELAY)).alias("missing_delays"),
            F.min(DELAY).alias("min_days"),
            F.max(DELAY).alias("max_days"),
        )
    )
