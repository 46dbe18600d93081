"""Parse CSV exports into typed columns by header name and quarantine invalid records."""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.csv_cells import (
    parse_decimal,
    has_unbalanced_quotes,
    parse_integer,
    present,
    split_cells,
    unquote,
)
from loanrisk.schema import ROW_ORD, ExportSpec, file_names
from loanrisk.session import collect_bounded
from loanrisk.sources.csv_files import CsvFiles, open_csv_files
from loanrisk.sources.csv_multiline import MultilineFiles, open_multiline_files
from loanrisk.sources.workspace import materialize

RECORD_KEY_COLUMNS = ("folder", "file_name", "record_no")
QUARANTINE = "quarantine"
MAX_COLUMNS = 10_000

# Sentinel for a cell that is present but not numeric. Valid cells never parse to NaN.
_MALFORMED_NUMBER = math.nan

ColumnSelector = Callable[[ExportSpec], Sequence[str]]


@dataclass(frozen=True)
class TypedRecords:
    """Parsed records from multiple exports in one table. Rejected records have a ``reason``."""

    records: DataFrame

    def accepted(self, export: ExportSpec) -> DataFrame:
        is_accepted = (F.col("file_name") == export.file_name) & ~F.col("is_rejected")
        return self.records.filter(is_accepted).select(
            *RECORD_KEY_COLUMNS, ROW_ORD, *export.columns
        )

    def rejected(self) -> DataFrame:
        return self.records.filter("is_rejected").select(
            *RECORD_KEY_COLUMNS, "reason", "line_text"
        )


def load_exports(
    spark: SparkSession,
    csv_dir: str,
    exports: Sequence[ExportSpec],
    multiline: bool = False,
) -> TypedRecords:
    """Parse the export files under ``csv_dir`` once and materialize them for downstream steps.

    The table is partitioned, so a step scans only its own export's accepted or rejected records.
    ``multiline`` allows quoted cells to span lines, at the cost of shuffling the text. An export
    missing from every delivery is treated as empty and triggers a warning.
    """
    open_files = open_multiline_files if multiline else open_csv_files
    with open_files(spark, csv_dir, file_names(exports)) as csv_files:
        for name in sorted(set(file_names(exports)) - set(csv_files.found_names)):
            warnings.warn(f"found no {name} with a header in {csv_dir}", stacklevel=2)
        typed_df = parse_records(csv_files, exports)
        return TypedRecords(
            materialize(typed_df, "csv-records", ("file_name", "is_rejected"))
        )


def parse_records(
    csv_files: CsvFiles | MultilineFiles, exports: Sequence[ExportSpec]
) -> DataFrame:
    """Parse and validate the export files, returning one row of typed columns per record.

    ``reason`` is the first failed check: ``missing_column`` (the header lacks a required column),
    ``unbalanced_quotes``, ``too_many_cells`` or ``bad_number``. Only rejected records keep their
    ``line_text``. Absent trailing cells and missing-value tokens are valid and become null.
    """
    header_metadata = {
        "needed_at": _header_positions(exports, lambda export: export.needed),
        "texts_at": _header_positions(exports, _text_columns),
        "numbers_at": _header_positions(exports, lambda export: export.numbers),
        "header_cells": F.size("header"),
    }
    records = csv_files.numbered_lines(header_metadata).filter(
        (F.col("record_no") > 0) & F.isnotnull("needed_at")
    )
    # Using arrays keeps the query plan size independent of the number of export columns.
    parsed_df = records.withColumn(
        "cells", split_cells(F.col("line_text"))
    ).withColumns(
        {
            "texts": _extract_cells("texts_at"),
            "numbers": F.transform(_extract_cells("numbers_at"), _parse_number),
        }
    )
    reason = (
        F.when(F.array_min("needed_at") < 0, "missing_column")
        .when(has_unbalanced_quotes(F.col("line_text")), "unbalanced_quotes")
        .when(F.size("cells") > F.col("header_cells"), "too_many_cells")
        .when(F.array_contains("numbers", _MALFORMED_NUMBER), "bad_number")
    )
    return parsed_df.withColumn("reason", reason).select(
        *RECORD_KEY_COLUMNS,
        ROW_ORD,
        "reason",
        F.isnotnull("reason").alias("is_rejected"),
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        *_array_to_columns("texts", exports, _text_columns),
        *_array_to_columns("numbers", exports, lambda export: export.numbers),
    )


def _text_columns(export: ExportSpec) -> tuple[str, ...]:
    return tuple(name for name in export.columns if name not in export.numbers)


def _header_positions(
    exports: Sequence[ExportSpec], select_columns: ColumnSelector
) -> Column:
    """Return the zero-based header index of each selected export column, or -1 if it is absent."""
    entries = (
        item
        for export in exports
        for item in (export.file_name, list(select_columns(export)))
    )
    columns_by_file = F.create_map(*map(F.lit, entries)).cast(
        "map<string, array<string>>"
    )
    return F.transform(
        F.try_element_at(columns_by_file, "file_name"),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )


def _extract_cells(positions_column: str) -> Column:
    cells = F.transform(positions_column, lambda position: F.get("cells", position))
    return F.transform(F.transform(cells, unquote), present)


def _parse_number(text: Column) -> Column:
    return F.when(
        text.isNotNull(), F.coalesce(parse_decimal(text), F.lit(_MALFORMED_NUMBER))
    )


def _array_to_columns(
    array_column: str, exports: Sequence[ExportSpec], select_columns: ColumnSelector
) -> list[Column]:
    """Expand an array into the selected columns, using each export's own column order."""
    indices_by_column = defaultdict(list)
    for export in exports:
        for index, name in enumerate(select_columns(export)):
            indices_by_column[name].append(
                F.when(F.col("file_name") == export.file_name, index)
            )
    return [
        F.get(array_column, F.coalesce(*indices)).alias(name)
        for name, indices in indices_by_column.items()
    ]


def infer_column_types(csv_files: CsvFiles) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits every cell of each column.

    A missing cell rules out bigint. Records with more cells than their header are skipped.
    """
    lines = csv_files.numbered_lines().withColumn(
        "cells", split_cells(F.col("line_text"))
    )
    # Keep header lines without counting them, so a header-only file still reports its columns.
    is_record = (F.col("record_no") > 0).alias("is_record")
    cells = (
        lines.filter(F.size("cells") <= F.size("header"))
        .select("file_name", is_record, F.inline(F.arrays_zip("header", "cells")))
        .withColumn("text", F.when(F.col("is_record"), unquote(F.col("cells"))))
        .withColumn("text", present(F.col("text")))
    )
    counts = cells.groupBy("file_name", F.col("header").alias("column_name")).agg(
        F.count_if("is_record").alias("cells"),
        F.count("text").alias("texts"),
        F.count(parse_integer(F.col("text"))).alias("integers"),
        F.count(parse_decimal(F.col("text"))).alias("decimals"),
    )
    inferred_type = (
        F.when((F.col("cells") > 0) & (F.col("integers") == F.col("cells")), "bigint")
        .when(F.col("decimals") == F.col("texts"), "double")
        .otherwise("string")
    )
    return counts.select(
        "file_name",
        "column_name",
        "cells",
        (F.col("cells") - F.col("texts")).alias("missing_cells"),
        inferred_type.alias("inferred_type"),
    )


def read_inferred(spark: SparkSession, csv_dir: str, file_name: str) -> DataFrame:
    """Read all files named ``file_name``, inferring the schema for an export that declares none.

    The result has ``folder`` and ``record_no``, followed by the columns of all headers, sorted by
    name and cast to their inferred types. Records with more cells than their header are skipped.
    """
    with open_csv_files(spark, csv_dir, [file_name]) as csv_files:
        types_df = infer_column_types(csv_files).filter(F.col("file_name") == file_name)
        names_and_types = types_df.select("column_name", "inferred_type")
        types = dict(sorted(collect_bounded(names_and_types, MAX_COLUMNS, "columns")))
        export = ExportSpec(file_name, file_name, keys=(), optional_texts=tuple(types))
        lines = csv_files.numbered_lines(
            {"texts_at": _header_positions([export], _text_columns)}
        )
        records = (
            lines.filter((F.col("file_name") == file_name) & (F.col("record_no") > 0))
            .withColumn("cells", split_cells(F.col("line_text")))
            .filter(F.size("cells") <= F.size("header"))
            .select("folder", "record_no", _extract_cells("texts_at").alias("texts"))
        )
        records = materialize(records, "csv-records")
    typed_columns = (
        F.get("texts", i).cast(types[name]).alias(name) for i, name in enumerate(types)
    )
    return records.select("folder", "record_no", *typed_columns)
