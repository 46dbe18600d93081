"""Standalone jobs for each preparation step from typed exports to model inputs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.book.model_inputs import (
    ModelInputs,
    split_accounts,
    materialize_wide_rows,
)
from loanrisk.book.summaries import summarize_loans
from loanrisk.book.wide_rows import WIDE_TABLE_COLUMNS, build_wide_rows
from loanrisk.functions.draws import DEFAULT_SEED
from loanrisk.operators.features import OneHotEncoder
from loanrisk.operators.splitting import split_by_class
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORICAL_FEATURES,
    DELAY,
    JOINED_EXPORTS,
    LABEL,
    NUMERIC_FEATURES,
    PERSON_KEY,
    RELATIONS,
    ROW_ID,
    ROW_ORD,
    SPLIT,
    TEST_FRACTION,
    WIDE_VALUE_COLUMNS,
    ExportSpec,
)
from loanrisk.session import in_parallel
from loanrisk.sources.stored import StoredOutput, store
from loanrisk.sources.workspace import materialize, resolve_output_folder


def delinquency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked account row with its label and its delay rescaled to 0-210."""
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS, ACCOUNTS)).prepared()
    scaled_delay_col = scaled_delay(book.delay_range)
    return book.linked(ACCOUNTS).select(
        ROW_ORD,
        ACCOUNT_KEY,
        PERSON_KEY,
        scaled_delay_col.alias("scaled_delay"),
        delinquency_label(scaled_delay_col).alias(LABEL),
    )


def clean_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accounts, deposits, payments and persons, keeping only linked rows and model columns.

    The delay is rescaled and missing values are not imputed. Returns the union of the four stored
    tables, with a ``source`` column identifying each row's table.
    """
    book = LoanBook.from_tables(spark, data_dir).prepared()
    output = resolve_output_folder(spark, output)

    def clean_and_store(export: ExportSpec) -> DataFrame:
        linked_df = book.linked(export).select(ROW_ORD, ACCOUNT_KEY, *export.values)
        if DELAY in export.values:
            linked_df = linked_df.withColumn(DELAY, scaled_delay(book.delay_range))
        return store(linked_df, output, f"clean_{export.name}").withColumn(
            "source", F.lit(export.name)
        )

    tables = in_parallel(
        spark, *(partial(clean_and_store, export) for export in JOINED_EXPORTS)
    )
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return union_df.select("source", ROW_ORD, ACCOUNT_KEY, *WIDE_VALUE_COLUMNS)


def wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every combination of each linked loan's account, deposit, payment and person rows."""
    wide_df = build_wide_rows(LoanBook.from_tables(spark, data_dir)).select(
        *WIDE_TABLE_COLUMNS
    )
    return store(wide_df, resolve_output_folder(spark, output), "wide_table")


def one_hot_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the wide table with gender and marital status one-hot encoded.

    Returns each stored row's indicators as one string of digits per categorical feature.
    """
    book = LoanBook.from_tables(spark, data_dir)
    wide_df = build_wide_rows(book).select(*WIDE_TABLE_COLUMNS)
    encoder = OneHotEncoder.fit(
        summarize_loans(book, by=CATEGORICAL_FEATURES), CATEGORICAL_FEATURES
    )
    encoded_df = store(
        encoder.transform(wide_df),
        resolve_output_folder(spark, output),
        "encoded_table",
    )
    indicators = (
        encoder.digits(feature).alias(f"{feature}_indicators")
        for feature in CATEGORICAL_FEATURES
    )
    return encoded_df.select(ROW_ID, *indicators)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the wide rows into training and test sets with exact sizes and class proportions."""
    labels_df = build_wide_rows(LoanBook.from_tables(spark, data_dir)).select(
        ROW_ID, ACCOUNT_KEY, LABEL
    )
    return split_by_class(
        materialize(labels_df, "labels"), test_share=test_share, seed=seed
    )


def account_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split by loan, stratified by its maximum label, so no loan is in both train and test."""
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS, ACCOUNTS))
    label = delinquency_label(scaled_delay(book.delay_range))
    account_labels = book[ACCOUNTS].groupBy(ACCOUNT_KEY).agg(F.max(label).alias(LABEL))
    return split_accounts(
        account_labels.join(book.link, ACCOUNT_KEY, "left_semi"), seed, test_share
    )


def model_inputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write encoded and standardized training and test sets, with one column per feature.

    Returns the stored rows with their one-hot indicators concatenated into one string of digits.
    """
    wide_df = materialize_wide_rows(LoanBook.from_tables(spark, data_dir))
    with StoredOutput(
        spark, resolve_output_folder(spark, output), "model_inputs"
    ).publish() as folder:
        ModelInputs.split_rows(wide_df, seed, test_share).save(folder)
    saved_inputs = ModelInputs.load(spark, folder)
    indicators = saved_inputs.featurizer.encoder.digits(*CATEGORICAL_FEATURES).alias(
        "indicators"
    )
    return saved_inputs.rows.select(
        ROW_ID, ACCOUNT_KEY, SPLIT, LABEL, indicators, *NUMERIC_FEATURES
    )
