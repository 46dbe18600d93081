"""Split historical data into deliveries for replay through an incremental job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.numbers import flag
from loanrisk.sources import files
from loanrisk.sources.line_archive import DELIVERY, restore_files
from loanrisk.sources.workspace import new_scratch_path

NUM_DELIVERIES = 3


def stage_deliveries(
    df: DataFrame, id_column: str, count: int = NUM_DELIVERIES
) -> list[str]:
    """Hash-partition a scanned table into unordered Parquet folders of roughly equal size.

    The hash includes each row's scan position, so duplicates often land in different deliveries.
    """
    staging_dir = new_scratch_path(df.sparkSession, "deliveries")
    row_hash = F.xxhash64(id_column, F.monotonically_increasing_id())
    assigned_df = df.withColumn(DELIVERY, F.pmod(row_hash, F.lit(count)))
    assigned_df.write.partitionBy(DELIVERY).parquet(staging_dir)
    return _list_staged_deliveries(
        df.sparkSession, staging_dir
    ) or _stage_empty_delivery(df.write.parquet, staging_dir)


def stage_csv_deliveries(lines: DataFrame, count: int = NUM_DELIVERIES) -> list[str]:
    """Restore archived CSV files into deliveries, keeping each source folder's files together."""
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    restore_files(lines, staging_dir, delivery=_assign_folder_groups(lines, count))

    def write_blank_file(folder: str) -> None:
        files.write_text(spark, files.join(folder, "blank.csv"), "\n")

    return _list_staged_deliveries(spark, staging_dir) or _stage_empty_delivery(
        write_blank_file, staging_dir
    )


def _assign_folder_groups(lines: DataFrame, count: int) -> Column:
    """Assign folders to ``count`` groups by hash quantile, which balances even a few folders."""
    folder_hash = F.hash("folder")
    quantiles = F.percentile_approx(
        folder_hash, [(i + 1) / count for i in range(count)]
    )
    (upper_bounds,) = lines.select("folder").distinct().agg(quantiles).first()
    return sum((flag(folder_hash > bound) for bound in upper_bounds or ()), F.lit(0))


def _list_staged_deliveries(spark: SparkSession, staging_dir: str) -> list[str]:
    names = files.list_names(spark, staging_dir)
    return [
        files.join(staging_dir, name) for name in names if name.startswith(DELIVERY)
    ]


def _stage_empty_delivery(write: Callable[[str], None], staging_dir: str) -> list[str]:
    """Stage one delivery for an empty input, so the job still writes its empty result."""
    folder = files.join(staging_dir, f"{DELIVERY}=0")
    write(folder)
    return [folder]
