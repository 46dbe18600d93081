"""Base class and helpers for streaming jobs: checkpoint recovery and replay of historical data."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanrisk.book.loan_book import LoanBook
from loanrisk.operators.linking import two_pass_link
from loanrisk.schema import ACCOUNT_KEY, RELATIONS
from loanrisk.session import default_setting, get_shuffle_partitions
from loanrisk.sources import files
from loanrisk.sources.deliveries import stage_deliveries
from loanrisk.sources.stored import BucketedTable, StoredOutput, store
from loanrisk.sources.workspace import resolve_output_folder, new_scratch_path

# Use RocksDB to keep unbounded streaming state on disk instead of on the executor heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that store their results and checkpoint under ``output``.

    A job restarted with the same directory resumes from its checkpoint without losing or
    duplicating rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = files.join(self.output, "checkpoints", type(self).__name__)
        writer = (
            self.writer(stream)
            .trigger(**trigger)
            .option("checkpointLocation", checkpoint)
        )
        with default_setting(self.spark, _STATE_STORE_SETTING, _DISK_STATE_STORE):
            return writer.start()

    def bucketed(self, name: str, key: str) -> BucketedTable:
        """Return a state table bucketed by ``key``, so a batch only accesses the affected buckets.

        As with Spark's state store, the bucket count is the first run's shuffle partition count.
        """
        layout = StoredOutput(self.spark, self.output, "layout")
        if layout.latest() is None:
            layout.commit([], buckets=get_shuffle_partitions(self.spark))
        return BucketedTable(
            self.spark, self.output, name, key, layout.current().notes["buckets"]
        )

    def linked_accounts(self, book: LoanBook) -> BucketedTable:
        """Return the first run's snapshot of linked account keys, which is reused on restart.

        Filter a batch by inner joining it with this table. Unlike a semi join, an inner join lets
        Spark broadcast a small batch instead of shuffling the accounts.
        """
        accounts = self.bucketed("linked_account_keys", ACCOUNT_KEY)
        if accounts.latest() is None:
            accounts.write(two_pass_link(book[RELATIONS]).select(ACCOUNT_KEY))
        return accounts


def run_fresh_replay(
    spark: SparkSession,
    output: str | None,
    table_name: str,
    run_replay: Callable[[str], DataFrame],
) -> DataFrame:
    """Run a replay in a new directory so that it cannot resume from an earlier checkpoint.

    The directory is published as the stored output ``replay``. If ``output`` is given, the final
    result is also written there as ``table_name``.
    """
    with StoredOutput(
        spark, resolve_output_folder(spark, output), "replay"
    ).publish() as replay_dir:
        result = run_replay(replay_dir)
    return store(result, output, table_name) if output else result


def create_inbox(spark: SparkSession) -> str:
    inbox = new_scratch_path(spark, "inbox")
    files.make_folder(spark, inbox)
    return inbox


def process_deliveries(
    job: StreamJob, stream: DataFrame, inbox: str, deliveries: Sequence[str]
) -> DataFrame:
    """Move staged deliveries into the stream's inbox one at a time, restarting the job for each."""
    for delivery in deliveries:
        files.rename(
            job.spark, delivery, files.join(inbox, posixpath.basename(delivery))
        )
        job.start(stream).awaitTermination()
    return job.read()


def replay(job: StreamJob, df: DataFrame, id_column: str) -> DataFrame:
    """Stream a static DataFrame through a job in several micro-batches and return its result."""
    inbox = create_inbox(job.spark)
    stream = job.spark.readStream.schema(df.schema).parquet(
        inbox, recursiveFileLookup=True
    )
    return process_deliveries(job, stream, inbox, stage_deliveries(df, id_column))
