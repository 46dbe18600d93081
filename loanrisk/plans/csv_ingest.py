"""Jobs that ingest raw CSV exports.

Jobs that take ``csv_dir`` read a directory containing either the five exports or one subdirectory
of exports per delivery. Jobs that take ``data_dir`` do the same for deliveries archived in the
``csv_lines`` table, which they first restore to files.

Unless ``multiline`` is set, each line is one record and lines with unbalanced quotes are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.functions.draws import DEFAULT_SEED
from loanrisk.models.plain_forest import MAX_TRAINING_ROWS
from loanrisk.plans.comparison import compare_models
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    EXPORTS,
    JOINED_EXPORTS,
    PERSON_KEY,
    PERSONS,
    WIDE_VALUE_COLUMNS,
    ExportSpec,
    file_names,
)
from loanrisk.session import in_parallel
from loanrisk.sources.csv_exports import (
    QUARANTINE,
    RECORD_KEY_COLUMNS,
    TypedRecords,
    infer_column_types,
    load_exports,
    read_inferred,
    parse_records,
)
from loanrisk.sources.csv_files import open_csv_files
from loanrisk.sources.line_archive import restore_files
from loanrisk.sources.stored import store
from loanrisk.sources.tables import read_csv_lines
from loanrisk.sources.workspace import (
    materialize,
    resolve_output_folder,
    new_scratch_path,
)

# Optional free-text columns that an export may have in addition to its required columns.
FREE_TEXT_COLUMNS = ("remark", "memo")


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write the five exports as typed tables, including free-text columns, plus a quarantine table.

    Returns every record: accepted ones with their values, rejected ones with only the ``reason``.
    """
    output = resolve_output_folder(spark, output)
    exports = [replace(export, optional_texts=FREE_TEXT_COLUMNS) for export in EXPORTS]
    records = load_exports(spark, csv_dir, exports, multiline)
    tables = {
        QUARANTINE: records.rejected(),
        **{e.name: records.accepted(e) for e in exports},
    }
    stored_dfs = in_parallel(
        spark, *(partial(store, tables[name], output, name) for name in tables)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stored_dfs
    )
    return union_df.select(
        *RECORD_KEY_COLUMNS,
        "reason",
        PERSON_KEY,
        ACCOUNT_KEY,
        *WIDE_VALUE_COLUMNS,
        *FREE_TEXT_COLUMNS,
    )


def validate_csv_folder(
    spark: SparkSession, csv_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid records to a quarantine table, each with its rejection reason."""
    with open_csv_files(spark, csv_dir, file_names(EXPORTS)) as csv_files:
        rejected_df = TypedRecords(parse_records(csv_files, EXPORTS)).rejected()
        return store(rejected_df, resolve_output_folder(spark, output), QUARANTINE)


def describe_csv_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Infer each column's type from all of its values, for exports that have no schema."""
    with open_csv_files(spark, csv_dir) as csv_files:
        return materialize(infer_column_types(csv_files), "column-types")


def link_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write typed accounts, deposits, payments and persons tables, filtered to linked records.

    Returns the source location, person key and account key of each written record.
    """
    output = resolve_output_folder(spark, output)
    book = LoanBook.from_csv(spark, csv_dir, output, multiline)
    key_cols = (*RECORD_KEY_COLUMNS, PERSON_KEY, ACCOUNT_KEY)
    write_tasks = (
        partial(
            store,
            book.linked(e).select(*key_cols, *e.values),
            output,
            f"linked_{e.name}",
        )
        for e in JOINED_EXPORTS
    )
    tables = in_parallel(spark, *write_tasks)
    return reduce(DataFrame.unionByName, (table.select(*key_cols) for table in tables))


def build_wide_table_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Join the five exports into one wide table with no missing values, and write it."""
    output = resolve_output_folder(spark, output)
    wide_df = build_wide_rows(LoanBook.from_csv(spark, csv_dir, output, multiline))
    return store(wide_df.select(ACCOUNT_KEY, *WIDE_VALUE_COLUMNS), output, "wide_table")


def compare_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
    multiline: bool = False,
) -> DataFrame:
    """Run the full pipeline on the five exports and report non-private and private accuracy."""
    output = resolve_output_folder(spark, output)
    book = LoanBook.from_csv(spark, csv_dir, output, multiline)
    return compare_models(book, output, seed, max_training_rows)


def _restore_archived_files(
    spark: SparkSession, data_dir: str, exports: Sequence[ExportSpec] | None = EXPORTS
) -> str:
    """Restore archived ``exports`` (all files if None) to a scratch directory and return its path."""
    lines_df = read_csv_lines(spark, data_dir)
    if exports is not None:
        lines_df = lines_df.filter(F.col("file_name").isin(file_names(exports)))
    csv_dir = new_scratch_path(spark, "csv-files")
    restore_files(lines_df, csv_dir)
    return csv_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid archived account records as typed rows, numbered in file order."""
    records = load_exports(
        spark, _restore_archived_files(spark, data_dir, [ACCOUNTS]), [ACCOUNTS]
    )
    return records.accepted(ACCOUNTS).select("folder", "record_no", *ACCOUNTS.needed)


def csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid archived records, each with its rejection reason."""
    return validate_csv_folder(spark, _restore_archived_files(spark, data_dir), output)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the archived files."""
    return describe_csv_folder(spark, _restore_archived_files(spark, data_dir, None))


def csv_inferred_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the archived person files using schema inference."""
    return read_inferred(
        spark, _restore_archived_files(spark, data_dir, [PERSONS]), PERSONS.file_name
    )


def csv_load_and_link(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived exports and write their linked records to four typed tables."""
    return link_csv_folder(spark, _restore_archived_files(spark, data_dir), output)


def csv_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the archived exports into one wide table and write it."""
    return build_wide_table_from_csv(
        spark, _restore_archived_files(spark, data_dir), output
    )


def csv_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare the non-private and private forests on the archived exports."""
    return compare_csv_folder(
        spark, _restore_archived_files(spark, data_dir), output, seed, max_training_rows
    )
