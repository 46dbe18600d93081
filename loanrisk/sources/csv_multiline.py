"""Read CSV files with multiline quoted cells in parallel.

A line feed is inside a cell if and only if an odd number of quotes precedes it in the file. The
first pass computes each block's quote parity to determine which blocks start inside a cell. The
second pass tracks the parity line by line and assigns record numbers. Spark's built-in reader would
have to read each file in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.csv_cells import has_unbalanced_quotes
from loanrisk.functions.numbers import flag, total
from loanrisk.sources import files
from loanrisk.sources.csv_files import (
    BLOCK_KEY_COLUMNS,
    broadcast_if_small,
    parse_header,
    file_order_window,
    collect_matching_file_names,
    read_raw_lines,
    pin_file_splits,
    strip_carriage_return,
    with_file_names,
)
from loanrisk.sources.workspace import materialize

# Larger records raise an error: they are assumed to be an unclosed quote running to end of file.
MAX_RECORD_BYTES = 64 * 2**20

_FILE_KEY_COLUMNS = ["folder", "file_name"]
_RECORD_KEY_COLUMNS = [*_FILE_KEY_COLUMNS, "record_no"]


@dataclass(frozen=True)
class MultilineFiles:
    """Assembled CSV records, one header per file, and the requested file names that were found."""

    records: DataFrame
    headers: DataFrame
    found_names: Sequence[str]

    def numbered_lines(
        self, header_metadata: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return rows like ``CsvFiles.numbered_lines``, with a full record in ``line_text``."""
        headers = _materialize_for_broadcast(
            self.headers.withColumns(dict(header_metadata or {})), "csv-headers"
        )
        row_ord = F.col("records_before") + F.col("record_no")
        return self.records.join(headers, _FILE_KEY_COLUMNS).withColumn(
            "row_ord", row_ord
        )


@contextmanager
def open_multiline_files(
    spark: SparkSession, root: str, wanted: Sequence[str] = ()
) -> Iterator[MultilineFiles]:
    """Open the files under ``root``. A file with unbalanced quotes ends in one malformed record."""
    with pin_file_splits(spark):
        lines = read_raw_lines(spark.read, root, wanted)
        lines = _with_record_numbers(lines, files.depth(spark, root))
    records = materialize(_assemble_records(lines), "csv-text")
    export_window = Window.partitionBy("file_name").orderBy("folder")
    file_summaries = records.groupBy(_FILE_KEY_COLUMNS).agg(
        F.count("*").alias("records"),
        F.max(F.when(F.col("record_no") == 0, F.col("line_text"))).alias("header"),
    )
    headers = file_summaries.select(
        *_FILE_KEY_COLUMNS,
        parse_header(F.col("header")).alias("header"),
        (F.sum("records").over(export_window) - F.col("records")).alias(
            "records_before"
        ),
    )
    headers = materialize(headers, "csv-headers")
    yield MultilineFiles(
        records, headers, *headers.agg(collect_matching_file_names(wanted)).first()
    )


def _materialize_for_broadcast(df: DataFrame, prefix: str) -> DataFrame:
    df = materialize(df, prefix)
    (size_bytes,) = df.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()
    return broadcast_if_small(df, size_bytes)


def _with_record_numbers(lines: DataFrame, root_depth: int) -> DataFrame:
    """Add ``record_no`` and ``is_whole`` (single-line record); drop blank lines outside records."""

    def with_prefix_sum(df: DataFrame, column: str, *extra_columns: str) -> DataFrame:
        """Add ``before``, the sum of ``column`` over the preceding blocks of the same file."""
        blocks = with_file_names(
            df.groupBy(BLOCK_KEY_COLUMNS).agg(F.sum(column).alias(column)), root_depth
        )
        prefix_sum = (F.sum(column).over(file_order_window()) - F.col(column)).alias(
            "before"
        )
        block_key = F.xxhash64(*BLOCK_KEY_COLUMNS).alias("block_key")
        block_index = _materialize_for_broadcast(
            blocks.select(block_key, prefix_sum, *extra_columns), "csv-blocks"
        )
        return (
            df.select("*", block_key).join(block_index, "block_key").drop("block_key")
        )

    text = F.col("line_text")
    lines = lines.withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "toggles": flag(has_unbalanced_quotes(text)),
        }
    )
    running_window = (
        Window.partitionBy(BLOCK_KEY_COLUMNS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_quotes = (
        F.col("before") + F.sum("toggles").over(running_window) - F.col("toggles")
    ) % 2 == 1
    flagged_lines = (
        with_prefix_sum(lines, "toggles")
        .withColumn("starts", flag(~in_quotes))
        .filter((F.col("starts") == 0) | (F.ltrim(strip_carriage_return(text)) != ""))
        .withColumn("started", F.sum("starts").over(running_window))
    )
    flagged_lines = materialize(flagged_lines.drop("before"), "csv-lines")
    return with_prefix_sum(flagged_lines, "starts", *_FILE_KEY_COLUMNS).withColumns(
        {
            "record_no": F.col("before") + F.col("started") - 1,
            "is_whole": F.col("starts") > F.col("toggles"),
        }
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per record. Only multiline records are shuffled."""
    by_record = lines.filter(~F.col("is_whole")).groupBy(_RECORD_KEY_COLUMNS)
    record_sizes = by_record.agg(F.sum(F.octet_length("line_text") + 1).alias("bytes"))
    for record in record_sizes.filter(F.col("bytes") > MAX_RECORD_BYTES).take(1):
        path = files.join(record.folder, record.file_name)
        raise ValueError(
            f"record {record.record_no} of {path} opens a quote that does not end"
        )
    # Sort by path length first because part numbers can exceed their zero padding.
    sortable_line = F.struct(
        F.length("path"), *BLOCK_KEY_COLUMNS, "position", "line_text"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(sortable_line))["line_text"], "\n"
    )
    records = (
        lines.filter("is_whole")
        .select(*_RECORD_KEY_COLUMNS, "line_text")
        .union(by_record.agg(record_text))
    )
    return records.withColumn("line_text", strip_carriage_return(F.col("line_text")))
