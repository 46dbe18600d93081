"""Typed input tables: one Parquet file or folder, ``<name>.parquet``, per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.numbers import finite
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ROW_ORD,
    ExportSpec,
)
from loanrisk.sources import files
from loanrisk.sources.stored import read_stored

REQUEST_ID = "request_id"
FOREST_TREES = "forest_trees"


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read a full table and validate that it has the required columns."""
    df = spark.read.parquet(files.join(data_dir, f"{name}.parquet"))
    actual_columns = df.columns
    missing = [column for column in required_columns if column not in actual_columns]
    if missing:
        raise MissingColumnError(
            f"table '{name}' in {data_dir} lacks {', '.join(missing)}; it has {', '.join(actual_columns)}"
        )
    return df


def _read_columns(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    numeric_columns: Sequence[str],
) -> DataFrame:
    """Read ``columns``, casting numeric ones to double and replacing NaN and infinity with null."""
    return read_table(spark, data_dir, name, columns).select(
        *(
            finite(F.col(c).cast("double")).alias(c) if c in numeric_columns else c
            for c in columns
        )
    )


def read_export(spark: SparkSession, data_dir: str, export: ExportSpec) -> DataFrame:
    """Read ``row_ord`` and the required columns of an export."""
    return _read_columns(
        spark, data_dir, export.name, (ROW_ORD, *export.needed), export.numbers
    )


def read_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed, where each row is a loan's full updated state or its closure."""
    columns = ("update_id", ACCOUNT_KEY, "changed_at", "is_closed", *ACCOUNTS.numbers)
    updates = _read_columns(
        spark, data_dir, "account_updates", columns, ACCOUNTS.numbers
    )
    return updates.withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unlabelled scoring requests. Rows that share a ``request_id`` are retries."""
    columns = (
        REQUEST_ID,
        "requested_at",
        ACCOUNT_KEY,
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )
    return _read_columns(spark, data_dir, "score_requests", columns, NUMERIC_FEATURES)


def read_forest_trees(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Read trained forests, one row per tree, from ``models_dir`` or else the input table."""
    if models_dir is not None:
        return read_stored(spark, models_dir, FOREST_TREES)
    return read_table(spark, data_dir, FOREST_TREES, ("tree_id", "model_name", "nodes"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV deliveries archived as one row per line."""
    return read_table(
        spark, data_dir, "csv_lines", ("line_id", "folder", "file_name", "line_text")
    )
