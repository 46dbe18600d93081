"""Incrementally update the stored wide table from the payment stream."""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.book.loan_book import LoanBook, build_export_join_side
from loanrisk.book.wide_rows import (
    WIDE_TABLE_COLUMNS,
    finalize_wide_rows,
    build_loan_join_side,
)
from loanrisk.functions.numbers import Range, double_literal
from loanrisk.operators.skew import TARGET_ROWS_PER_CELL, JoinSide, collect_large_keys
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DEPOSITS,
    PAYMENTS,
    PERSONS,
    RELATIONS,
    ROW_ID,
    ROW_ORD,
)
from loanrisk.session import in_parallel
from loanrisk.sources.tables import read_export
from loanrisk.streaming.job import StreamJob, replay, run_fresh_replay


class WideTableStream(StreamJob):
    """Merges each micro-batch of payments into the wide table, treating other exports as static.

    Rows with a payment are immutable, so they are append-only. Rows for loans without a payment
    are bucketed, and a batch rewrites only the buckets containing its loans. Both changes are
    published in a single commit.
    """

    def __init__(self, spark: SparkSession, output: str, book: LoanBook):
        super().__init__(spark, output)
        self._loans = self.bucketed("loan_rows", ACCOUNT_KEY)
        self._wide = self.bucketed("wide_table", ACCOUNT_KEY)
        if self._loans.latest() is None:
            loan_side = build_loan_join_side(book)
            metadata = {
                "identity": loan_side.identity,
                "delay_range": asdict(book.delay_range),
            }
            self._loans.write(loan_side.rows, **metadata)
        if self._wide.latest() is None:
            null_payment_columns = dict.fromkeys(
                (PAYMENTS.position, *PAYMENTS.numbers), double_literal(None)
            )
            self._wide.write(
                self._finished(self._loans.read().withColumns(null_payment_columns))
            )

    @cached_property
    def _notes(self):
        return self._loans.current().notes

    def _finished(self, joined: DataFrame) -> DataFrame:
        return finalize_wide_rows(joined, Range(**self._notes["delay_range"])).select(
            *WIDE_TABLE_COLUMNS
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, payments: DataFrame, batch_id: int) -> None:
        if self._wide.has_batch(batch_id):
            return
        buckets = self._loans.buckets_of(payments)
        loan_rows = self._loans.read_buckets(buckets)
        loan_counts, payment_counts = _find_skewed_loans(loan_rows, payments)
        loan_side = JoinSide(loan_rows, tuple(self._notes["identity"]), loan_counts)
        payment_side = build_export_join_side(PAYMENTS, payments, payment_counts)
        paid_rows = self._finished(
            loan_side.join(payment_side, ACCOUNT_KEY, "inner").rows
        )

        unpaid_side = JoinSide(self._wide.read_buckets(buckets), (ROW_ID,), loan_counts)
        paid_keys_side = JoinSide(payments.select(ACCOUNT_KEY).distinct())
        unpaid_rows = unpaid_side.join(paid_keys_side, ACCOUNT_KEY, "left_anti").rows

        existing_paid_parts = self._wide.parts_outside(None)
        unchanged_parts = [
            part
            for part in self._wide.parts_outside(buckets)
            if part not in existing_paid_parts
        ]
        (paid_parts, appends), unpaid_parts = in_parallel(
            self.spark,
            lambda: self._wide.grown(existing_paid_parts, paid_rows),
            lambda: self._wide.new_parts(unpaid_rows),
        )
        metadata = {
            **self._wide.current().notes,
            "appends": appends,
            "batch_id": batch_id,
        }
        self._wide.commit([*paid_parts, *unchanged_parts, *unpaid_parts], **metadata)

    def read(self) -> DataFrame:
        return self._wide.read()


def _find_skewed_loans(loan_rows: DataFrame, payments: DataFrame) -> tuple[dict, dict]:
    """Return the loan row counts and new payment counts of accounts with a large join fan-out."""
    tagged_keys = loan_rows.select(ACCOUNT_KEY, F.lit(False).alias("is_new")).union(
        payments.select(ACCOUNT_KEY, F.lit(True))
    )
    loan_count = F.count_if(~F.col("is_new"))
    payment_count = F.count_if("is_new")
    join_size = F.greatest(loan_count, F.lit(1.0)) * F.greatest(
        payment_count, F.lit(1.0)
    )
    key_counts = tagged_keys.groupBy(ACCOUNT_KEY).agg(
        loan_count, payment_count, join_size.alias("product")
    )
    skewed_keys = collect_large_keys(key_counts, "product", TARGET_ROWS_PER_CELL)
    return tuple(
        {row[0]: row[side] for row in skewed_keys if row[side]} for side in (1, 2)
    )


def stream_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the payments into a stored wide table. The final result matches the batch job's."""
    book = LoanBook.from_tables(
        spark, data_dir, (RELATIONS, ACCOUNTS, DEPOSITS, PERSONS)
    )
    payments = read_export(spark, data_dir, PAYMENTS)

    def run_replay(replay_dir: str) -> DataFrame:
        return replay(WideTableStream(spark, replay_dir, book), payments, ROW_ORD)

    return run_fresh_replay(spark, output, "wide_table", run_replay)
