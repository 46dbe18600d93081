"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Results that several steps read are written there rather than cached: a written table survives the
loss of executors, and each reader scans only the columns that it needs.
"""

from __future__ import annotations

import logging
import tempfile
import threading
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loanrisk.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_setup = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if unset.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            temp_folder = ManagedFolder(
                spark, f"file:{tempfile.gettempdir()}", "loanrisk"
            )
            temp_folder.remove_at_exit()
            folder = temp_folder.path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path under the shared folder."""
    if not output_dir:
        output_dir = ManagedFolder(
            spark, get_shared_folder(spark), "loanrisk-output"
        ).path
        _log.warning("no output folder was given, so the results go to %s", output_dir)
    return output_dir


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> ManagedFolder:
    root = ManagedFolder(spark, shared, "loanrisk-scratch")
    root.remove_at_exit()
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data, which is deleted when the application exits."""
    return ManagedFolder(
        spark, _get_scratch_root(spark, get_shared_folder(spark)).path, prefix
    ).path


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this session's intermediate data, for use between jobs in a long-lived application.

    Stored outputs are kept, but DataFrames returned by earlier jobs may no longer be readable.
    """
    _get_scratch_root(spark, get_shared_folder(spark)).remove()


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet and reading it back."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(folder)
