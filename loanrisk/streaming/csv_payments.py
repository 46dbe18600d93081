"""Incrementally ingest payment CSV files as deliveries arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.schema import PAYMENTS, ROW_ORD, ExportSpec
from loanrisk.session import cached
from loanrisk.sources.csv_exports import QUARANTINE, TypedRecords, parse_records
from loanrisk.sources.csv_files import index_lines, read_text_lines
from loanrisk.sources.deliveries import stage_csv_deliveries
from loanrisk.sources.stored import StoredTable
from loanrisk.sources.tables import read_csv_lines
from loanrisk.streaming.job import (
    StreamJob,
    process_deliveries,
    create_inbox,
    run_fresh_replay,
)

PAYMENTS_WITH_MEMO = replace(PAYMENTS, optional_texts=("memo",))


class CsvIngest(StreamJob):
    """Appends each CSV record of an export to a typed table or the quarantine table exactly once.

    A delivery must be moved into ``inbox`` atomically, by renaming its directory, so that each file
    is processed in a single micro-batch.
    """

    def __init__(
        self, spark: SparkSession, output: str, inbox: str, export: ExportSpec
    ):
        super().__init__(spark, output)
        self._inbox = inbox
        self._export = export
        self.accepted = StoredTable(spark, output, export.name)
        self.quarantine = StoredTable(spark, output, QUARANTINE)

    def arriving_lines(self) -> DataFrame:
        """Return the input stream of CSV lines to pass to ``start``."""
        return read_text_lines(
            self.spark.readStream, self._inbox, [self._export.file_name]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        with (
            index_lines(lines, self._inbox) as csv_files,
            cached(parse_records(csv_files, [self._export])) as parsed,
        ):
            records = TypedRecords(parsed)
            if not self.accepted.has_batch(batch_id):
                accepted = records.accepted(self._export).drop("file_name", ROW_ORD)
                self.accepted.append(accepted, batch_id=batch_id)
            if not self.quarantine.has_batch(batch_id):
                self.quarantine.append(records.rejected(), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.accepted.read()


def stream_csv_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archived payment files into a typed table, one delivery at a time."""
    lines = read_csv_lines(spark, data_dir).filter(
        F.col("file_name") == PAYMENTS.file_name
    )
    inbox = create_inbox(spark)

    def run_replay(replay_dir: str) -> DataFrame:
        job = CsvIngest(spark, replay_dir, inbox, PAYMENTS_WITH_MEMO)
        return process_deliveries(
            job, job.arriving_lines(), inbox, stage_csv_deliveries(lines)
        )

    return run_fresh_replay(spark, output, PAYMENTS.name, run_replay)
