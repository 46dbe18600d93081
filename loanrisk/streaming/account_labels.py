"""Incrementally update the labels of linked loans from the account change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.book.account_states import initial_account_states, state_ordering
from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.functions.numbers import Range, finite
from loanrisk.operators.dedup import keep_last
from loanrisk.operators.upsert import KeyedTable
from loanrisk.schema import ACCOUNT_KEY, ACCOUNTS, DELAY, LABEL, RELATIONS
from loanrisk.session import cached
from loanrisk.sources.tables import read_account_updates
from loanrisk.streaming.job import StreamJob, replay, run_fresh_replay

_STATE_COLUMNS = (ACCOUNT_KEY, "changed_at", "update_id", "is_closed", DELAY)

# One [bucket, min delay, max delay] entry per bucket that has an open loan with a non-null delay.
_Extremes = list[list]


class AccountLabelStream(StreamJob):
    """Upserts each micro-batch of account updates into the label table of linked loans.

    Labels depend on the delay range across all open loans, which is derived from per-bucket min/max
    statistics. If a batch leaves that range unchanged, only the affected buckets are read and only
    the updated loans are written. If the range changes, all labels are recomputed.
    """

    def __init__(self, spark: SparkSession, output: str, book: LoanBook):
        super().__init__(spark, output)
        self._accounts = self.linked_accounts(book)
        self._labels = KeyedTable(
            self.bucketed("labels", ACCOUNT_KEY), ACCOUNT_KEY, state_ordering()
        )
        if self._labels.stored.latest() is None:
            initial_states = initial_account_states(book[ACCOUNTS]).select(
                *_STATE_COLUMNS
            )
            states = initial_states.join(self._accounts.read(), ACCOUNT_KEY)
            extremes = self._extremes(states)
            self._labels.replace(_with_labels(states, extremes), extremes=extremes)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*_STATE_COLUMNS).writeStream.foreachBatch(self.apply)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        if self._labels.stored.has_batch(batch_id):
            return
        old_extremes = self._labels.stored.current().notes["extremes"]
        buckets = self._accounts.buckets_of(updates)
        latest_updates = keep_last(
            updates.withColumn(DELAY, finite(DELAY)), ACCOUNT_KEY, state_ordering()
        )
        linked_updates = latest_updates.join(
            self._accounts.read_buckets(buckets), ACCOUNT_KEY
        )
        with cached(_with_labels(linked_updates, old_extremes)) as changes:
            # Materialize the cache so Spark knows its size and can avoid shuffling the label table.
            changes.count()
            new_extremes = [entry for entry in old_extremes if entry[0] not in buckets]
            new_extremes += self._extremes(self._labels.read(buckets, pending=changes))
            if _compute_delay_range(new_extremes) == _compute_delay_range(old_extremes):
                self._labels.merge(changes, batch_id=batch_id, extremes=new_extremes)
            else:
                relabelled = _with_labels(
                    self._labels.read(pending=changes), new_extremes
                )
                self._labels.replace(
                    relabelled, batch_id=batch_id, extremes=new_extremes
                )

    def _extremes(self, states: DataFrame) -> _Extremes:
        open_with_delay = states.filter(~F.col("is_closed") & F.isnotnull(DELAY))
        bucket_stats = open_with_delay.groupBy(self._accounts.bucket).agg(
            F.min(DELAY), F.max(DELAY)
        )
        return list(map(list, bucket_stats.collect()))

    def read(self) -> DataFrame:
        open_loans = self._labels.read().filter(~F.col("is_closed"))
        return open_loans.select(ACCOUNT_KEY, DELAY, "scaled_delay", LABEL)


def _compute_delay_range(extremes: _Extremes) -> Range:
    delays = [delay for _, *bounds in extremes for delay in bounds]
    return Range(min(delays, default=None), max(delays, default=None))


def _with_labels(states: DataFrame, extremes: _Extremes) -> DataFrame:
    scaled = scaled_delay(_compute_delay_range(extremes))
    return states.withColumns(
        {"scaled_delay": scaled, LABEL: delinquency_label(scaled)}
    )


def stream_account_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the change feed and return the stored delay and label of each open linked loan."""
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS, ACCOUNTS))
    updates = read_account_updates(spark, data_dir)

    def run_replay(replay_dir: str) -> DataFrame:
        return replay(AccountLabelStream(spark, replay_dir, book), updates, "update_id")

    return run_fresh_replay(spark, output, "labels", run_replay)
