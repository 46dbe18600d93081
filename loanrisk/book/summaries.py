"""Statistics over the wide rows, computed without building the wide table.

A loan's wide rows are the Cartesian product of its rows in four tables. Their count is the product
of four row counts, and the rows of each table are repeated equally often. It is therefore enough to
pre-aggregate each table by key and join the aggregates one to one. A loan with millions of payments
reduces to a single row, which eliminates join skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.functions.numbers import total
from loanrisk.operators.features import Featurizer, OneHotEncoder, Scaler
from loanrisk.operators.moments import (
    unpivot_moments,
    constant_moments,
    moments_agg,
    empty_moments,
    pool_moments,
)
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORICAL_FEATURES,
    CATEGORY_DEFAULTS,
    DEPOSITS,
    JOINED_EXPORTS,
    LABEL,
    NUMERIC_FEATURES,
    PAYMENTS,
    PERSONS,
)
from loanrisk.session import in_parallel

# Name of the per-loan row count column for each export.
ROW_COUNT_COLUMNS = {
    ACCOUNTS: "account_rows",
    PAYMENTS: "payment_rows",
    DEPOSITS: "deposit_rows",
    PERSONS: "person_rows",
}


def summarize_loans(
    book: LoanBook,
    by: Sequence[str] = (),
    columns: Sequence[str] = (),
    agg_func: Callable[[str], Column] = F.count,
) -> DataFrame:
    """Return one row per linked loan with its per-export row counts and ``wide_rows`` count.

    ``by`` may include the label and categorical columns, giving one row per loan and group.
    Each of ``columns`` is aggregated with ``agg_func(column)`` over the loan's rows in that
    column's table, or is null if the loan has no rows there.
    """
    tables = {export: book[export] for export in JOINED_EXPORTS}
    defaults = {name: value for name, value in CATEGORY_DEFAULTS.items() if name in by}
    if defaults:
        tables[PERSONS] = tables[PERSONS].fillna(defaults)
    if LABEL in by:
        label = delinquency_label(scaled_delay(book.delay_range))
        tables[ACCOUNTS] = tables[ACCOUNTS].withColumn(LABEL, label)

    loans_df = book.link
    for export in (PERSONS, DEPOSITS, ACCOUNTS, PAYMENTS):
        df = tables[export]
        summary_df = df.groupBy(
            export.key, *(name for name in by if name in df.columns)
        ).agg(
            F.count("*").alias(ROW_COUNT_COLUMNS[export]),
            *(agg_func(name).alias(name) for name in export.values if name in columns),
        )
        loans_df = loans_df.join(
            summary_df, export.key, "inner" if export == ACCOUNTS else "left"
        )

    wide_row_count = reduce(
        mul,
        (F.greatest(count_col, F.lit(1)) for count_col in ROW_COUNT_COLUMNS.values()),
    )
    filled_df = loans_df.fillna(
        {**dict.fromkeys(ROW_COUNT_COLUMNS.values(), 0), **defaults}
    )
    return filled_df.withColumn("wide_rows", wide_row_count)


def delinquency_counts(book: LoanBook, by: Sequence[str] = ()) -> DataFrame:
    """Count total and delinquent wide rows and loans, optionally grouped ``by`` categories."""
    loans_df = (
        summarize_loans(book, by=[LABEL, *by])
        .groupBy(ACCOUNT_KEY, *by)
        .agg(
            F.sum("wide_rows").alias("all_rows"),
            F.sum(F.col("wide_rows") * F.col(LABEL)).alias("positives"),
        )
    )
    return loans_df.groupBy(*by).agg(
        total("all_rows").alias("wide_rows"),
        total("positives").alias("positive_rows"),
        F.count("*").alias("account_count"),
        F.count_if(F.col("positives") > 0).alias("positive_accounts"),
    )


def compute_wide_moments(book: LoanBook, by: Sequence[str] = ()) -> DataFrame:
    """Compute the moments of each numeric feature over the wide rows, imputing nulls as zero."""
    loans_df = summarize_loans(
        book,
        by,
        NUMERIC_FEATURES,
        lambda name: moments_agg(F.coalesce(name, F.lit(0.0))),
    )
    zero_moments = constant_moments(0.0)
    filled_df = loans_df.select(
        *by,
        F.col("wide_rows").alias("row_count"),
        *(F.coalesce(name, zero_moments).alias(name) for name in NUMERIC_FEATURES),
    )
    partials_df = unpivot_moments(filled_df, NUMERIC_FEATURES, by)
    if not by:
        partials_df = partials_df.unionByName(
            empty_moments(book.spark, NUMERIC_FEATURES)
        )
    return pool_moments(partials_df, by)


def fit_wide_featurizer(book: LoanBook) -> Featurizer:
    """Fit the one-hot encoder and scaler on all wide rows."""
    segments_df = summarize_loans(book, by=CATEGORICAL_FEATURES)
    moments_df = compute_wide_moments(book)
    encoder, scaler = in_parallel(
        book.spark,
        lambda: OneHotEncoder.fit(segments_df, CATEGORICAL_FEATURES),
        lambda: Scaler.from_moments(moments_df),
    )
    return Featurizer(NUMERIC_FEATURES, encoder, scaler)
