"""Read folders of CSV files in parallel, preserving each file's header and record numbers.

Spark's CSV reader applies one schema to all files by position and does not expose row numbers.
Column order varies between deliveries, and file order determines which relation takes precedence,
so the files are scanned as text. The first pass counts the lines in each block (input split) to
derive its header and starting record number. The second pass numbers the lines from that offset.
No file has to fit in a single task, and the lines themselves are not shuffled.

A file is either a plain ``<folder>/<name>.csv``, or a folder of that name whose ``part-*.txt``
files hold its lines in order. Each line is one record; see ``csv_multiline`` for multiline cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from loanrisk.functions.csv_cells import split_cells, unquote
from loanrisk.functions.numbers import total
from loanrisk.session import cached, default_setting
from loanrisk.sources import files
from loanrisk.sources.line_archive import decode_partition_names, percent_decode

# Index tables above this size use a shuffle join instead of a broadcast. At about 80 bytes per
# 128 MB block, reaching the limit takes 400 TB of text.
MAX_BROADCAST_INDEX_BYTES = 256 * 2**20
BLOCK_KEY_COLUMNS = ["path", "block_start"]

_FILE_PATTERN = "{*.csv,part-*.txt}"
_INDEX_ROW_BYTES = 64


def read_raw_lines(
    reader: DataFrameReader | DataStreamReader, root: str, wanted: Sequence[str] = ()
) -> DataFrame:
    """Read the files under ``root`` as LF-delimited lines, each with its path and block offset.

    If ``wanted`` lists file names, paths containing none of them are pruned from the scan.
    """
    text_df = reader.text(
        root, lineSep="\n", pathGlobFilter=_FILE_PATTERN, recursiveFileLookup=True
    )
    lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
    # Paths are URL-encoded, so pruning is only safe if none of the names need escaping.
    if wanted and all(re.fullmatch(r"[\w.-]+", name, re.ASCII) for name in wanted):
        lines = lines.filter(
            reduce(or_, (F.col("path").contains(name) for name in wanted))
        )
    return lines


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, root: str, wanted: Sequence[str] = ()
) -> DataFrame:
    """Return the non-blank lines from ``read_raw_lines`` with line endings stripped."""
    lines = read_raw_lines(reader, root, wanted).withColumn(
        "line_text", strip_carriage_return(F.col("line_text"))
    )
    return lines.filter(F.ltrim("line_text") != "")


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_INDEX_BYTES else df


@dataclass(frozen=True)
class CsvFiles:
    """The lines of open CSV files, with a per-block index and its estimated sizes.

    ``found_names`` lists the requested names that match at least one file with a header.
    """

    lines: DataFrame
    blocks: DataFrame
    offset_bytes: int
    layout_bytes: int
    found_names: Sequence[str]

    def numbered_lines(
        self, header_metadata: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each line with its ``folder``, ``file_name``, ``header`` and row numbers.

        ``record_no`` is 0 for the header and numbers each file's records from 1. ``row_ord`` orders
        lines across files of the same name, folder by folder. ``header_metadata`` adds columns
        derived from ``file_name`` and ``header``, evaluated once per layout rather than per line.

        A layout is a distinct file name and header pair. Layouts are much larger than block entries
        and far fewer, so blocks reference them by hash and they are joined separately.
        """
        block_key = F.xxhash64(*BLOCK_KEY_COLUMNS).alias("block_key")
        offset_columns = (
            "line_count",
            "first_position",
            "lines_before_in_file",
            "lines_before_in_export",
        )
        offsets = self.blocks.select(block_key, "folder", "layout", *offset_columns)
        layouts = self.blocks.select("layout", "file_name", "header").distinct()
        layouts = layouts.withColumns(dict(header_metadata or {}))
        line_index = F.col("position") - F.col("first_position")
        validated_index = F.when(
            line_index.between(0, F.col("line_count") - 1), line_index
        ).otherwise(
            F.raise_error(
                F.concat(F.col("path"), F.lit(" changed while it was being read"))
            )
        )
        return (
            self.lines.select("*", block_key)
            .join(broadcast_if_small(offsets, self.offset_bytes), "block_key", "left")
            .join(broadcast_if_small(layouts, self.layout_bytes), "layout", "left")
            .withColumn("in_block", validated_index)
            .select(
                "folder",
                "file_name",
                (F.col("lines_before_in_file") + F.col("in_block")).alias("record_no"),
                (F.col("lines_before_in_export") + F.col("in_block")).alias("row_ord"),
                "header",
                "line_text",
                *(header_metadata or {}),
            )
        )


@contextmanager
def open_csv_files(
    spark: SparkSession, root: str, wanted: Sequence[str] = ()
) -> Iterator[CsvFiles]:
    """Open the files under ``root``. Derived DataFrames must be evaluated inside the context."""
    with pin_file_splits(spark):
        with index_lines(
            read_text_lines(spark.read, root, wanted), root, wanted
        ) as csv_files:
            yield csv_files


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits stable across passes; Spark otherwise sizes them by the available cores."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_setting(spark, "spark.sql.files.minPartitionNum", parallelism)


@contextmanager
def index_lines(
    lines: DataFrame, root: str, wanted: Sequence[str] = ()
) -> Iterator[CsvFiles]:
    """Index the ``read_text_lines`` output of complete files, such as a streaming micro-batch."""
    lines = lines.withColumn("position", F.monotonically_increasing_id())
    with cached(
        _build_block_index(lines, files.depth(lines.sparkSession, root))
    ) as blocks:
        # Metadata derived from a header has no more entries than the header itself.
        header_bytes = F.octet_length(F.to_json("header")) + _INDEX_ROW_BYTES * F.size(
            "header"
        )
        sizes_by_layout = blocks.groupBy("layout", "file_name").agg(
            F.sum(F.octet_length("folder") + _INDEX_ROW_BYTES).alias("offset_bytes"),
            F.max(header_bytes).alias("layout_bytes"),
        )
        stats = sizes_by_layout.agg(
            total("offset_bytes"),
            total("layout_bytes"),
            collect_matching_file_names(wanted),
        )
        yield CsvFiles(lines, blocks, *stats.first())


def collect_matching_file_names(wanted: Sequence[str]) -> Column:
    """Return an aggregate expression collecting the distinct file names that match ``wanted``."""
    return F.collect_set(F.when(F.col("file_name").isin(*wanted), F.col("file_name")))


def file_order_window() -> WindowSpec:
    """Return a window over each file's blocks in file order.

    Path length sorts first because part numbers can exceed their zero padding.
    """
    return Window.partitionBy("file_name", "folder").orderBy(
        F.length("path"), *BLOCK_KEY_COLUMNS
    )


def _build_block_index(lines: DataFrame, root_depth: int) -> DataFrame:
    blocks = lines.groupBy(BLOCK_KEY_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.min("position").alias("first_position"),
        F.min_by("line_text", "position").alias("first_line"),
    )
    export_window = Window.partitionBy("file_name").orderBy(
        "folder", F.length("path"), *BLOCK_KEY_COLUMNS
    )
    file_window = file_order_window()
    line_count = F.col("line_count")
    return (
        with_file_names(blocks, root_depth)
        .select(
            *BLOCK_KEY_COLUMNS,
            "folder",
            "file_name",
            "line_count",
            "first_position",
            (F.sum(line_count).over(file_window) - line_count).alias(
                "lines_before_in_file"
            ),
            (F.sum(line_count).over(export_window) - line_count).alias(
                "lines_before_in_export"
            ),
            F.first("first_line").over(file_window).alias("header"),
        )
        .withColumns(
            {
                "layout": F.xxhash64("file_name", "header"),
                "header": parse_header(F.col("header")),
            }
        )
    )


def parse_header(line: Column) -> Column:
    return F.transform(split_cells(line), unquote)


def with_file_names(blocks: DataFrame, root_depth: int) -> DataFrame:
    """Derive ``folder``, relative to the root, and ``file_name`` from each block's URI."""
    absolute_segments = F.split(
        F.regexp_replace("path", r"^[^:/]+:(//[^/]*)?/", ""), "/"
    )
    segments = F.col("names")
    parents = F.slice(segments, 1, F.size(segments) - 1)
    is_part_file = (F.size(segments) > 1) & F.element_at(segments, -1).endswith(".txt")
    return (
        blocks.withColumn(
            "names",
            F.slice(absolute_segments, root_depth + 1, F.size(absolute_segments)),
        )
        .withColumn("names", F.when(is_part_file, parents).otherwise(segments))
        .withColumn("names", F.transform(segments, percent_decode))
        .withColumn("names", decode_partition_names(segments))
        .withColumns(
            {
                "folder": F.array_join(parents, "/"),
                "file_name": F.element_at(segments, -1),
            }
        )
    )
