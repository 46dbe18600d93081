"""Restore CSV deliveries that were archived as a table with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERY = "delivery"

# Spark's partition folder prefix and its placeholder for null or empty partition values.
_PARTITION_PREFIX = "^(folder|file_name)="
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def restore_files(
    lines: DataFrame, target: str, delivery: Column | None = None
) -> None:
    """Write the lines to ``folder=<folder>/file_name=<name>/part-*`` under ``target``.

    Files are range-partitioned by ``line_id``, so large files are written in parallel. Names are
    URL-encoded to be valid on any file system. ``delivery`` adds a top-level partition column.
    """
    partition_columns = {
        name: _encode_partition_value(name) for name in ("folder", "file_name")
    }
    if delivery is not None:
        partition_columns = {DELIVERY: delivery, **partition_columns}
    (
        lines.withColumns(partition_columns)
        .repartitionByRange(*partition_columns, "line_id")
        .sortWithinPartitions(*partition_columns, "line_id")
        .select(*partition_columns, _pad_line(F.col("line_text")))
        .write.partitionBy(*partition_columns)
        .text(target, lineSep="\n")
    )


def _pad_line(line: Column) -> Column:
    """Pad a line so a leading byte order mark or trailing carriage return is preserved on read."""
    leading_newline = F.when(line.startswith("\N{BYTE ORDER MARK}"), "\n")
    return F.concat_ws("", leading_newline, line, F.when(line.endswith("\r"), "\r"))


def _encode_partition_value(column: str) -> Column:
    """URL-encode a value, escaping a leading ``_`` to avoid colliding with ``_EMPTY_PARTITION``."""
    return F.regexp_replace(F.url_encode(column), "^_", "%5F")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, leaving plus signs unchanged."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def decode_partition_names(segments: Column) -> Column:
    """Recover the original names from a ``restore_files`` path, leaving other names unchanged."""

    def decode_segment(segment: Column) -> Column:
        value = F.regexp_replace(
            segment, f"{_PARTITION_PREFIX}({_EMPTY_PARTITION}$)?", ""
        )
        decoded = F.url_decode(percent_decode(value))
        return F.when(segment.rlike(_PARTITION_PREFIX), decoded).otherwise(segment)

    is_restored = F.exists(segments, lambda segment: segment.startswith("file_name="))
    source_segments = F.filter(
        segments, lambda segment: ~(is_restored & segment.startswith(f"{DELIVERY}="))
    )
    return F.transform(source_segments, decode_segment)
