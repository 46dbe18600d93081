"""Incrementally aggregate the moments of linked payment amounts without rereading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.book.loan_book import LoanBook
from loanrisk.functions.numbers import finite, finite_or_zero
from loanrisk.operators.moments import (
    unpivot_moments,
    moments_agg,
    empty_moments,
    pool_moments,
    with_stddev,
)
from loanrisk.schema import ACCOUNT_KEY, PAYMENTS, RELATIONS, ROW_ORD
from loanrisk.sources.stored import StoredTable
from loanrisk.sources.tables import read_export
from loanrisk.streaming.job import StreamJob, replay, run_fresh_replay


class PaymentMomentStream(StreamJob):
    """Merges each micro-batch's moments into a three-row state table, one row per amount column.

    Payments are pre-aggregated by account before joining the link, so a hot key becomes one row.
    """

    def __init__(self, spark: SparkSession, output: str, book: LoanBook):
        super().__init__(spark, output)
        self._accounts = self.linked_accounts(book)
        self._moments = StoredTable(spark, output, "payment_moments")
        if self._moments.latest() is None:
            initial_moments = empty_moments(spark, PAYMENTS.numbers)
            self._moments.write(
                initial_moments.withColumn("filled_rows", F.col("row_count"))
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*PAYMENTS.needed).writeStream.foreachBatch(self.apply)

    def apply(self, payments: DataFrame, batch_id: int) -> None:
        if self._moments.has_batch(batch_id):
            return
        account_moments = payments.groupBy(ACCOUNT_KEY).agg(
            F.count("*").alias("row_count"),
            *(
                moments_agg(finite_or_zero(name))
                .withField("filled_rows", F.count_if(F.isnull(finite(name))))
                .alias(name)
                for name in PAYMENTS.numbers
            ),
        )
        accounts = self._accounts.read_buckets(self._accounts.buckets_of(payments))
        linked_moments = account_moments.join(accounts, ACCOUNT_KEY)
        partial_moments = self._moments.read().unionByName(
            unpivot_moments(linked_moments, PAYMENTS.numbers)
        )
        pooled_moments = pool_moments(partial_moments, sums=["filled_rows"])
        self._moments.write(pooled_moments, batch_id=batch_id)

    def read(self) -> DataFrame:
        return with_stddev(self._moments.read()).select(
            "feature",
            F.col("row_count").alias("payment_rows"),
            "filled_rows",
            "mean_value",
            "std_value",
            "min_value",
            "max_value",
        )


def stream_payment_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the payments and return each amount column's min, max, mean and standard deviation."""
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS,))
    payments = read_export(spark, data_dir, PAYMENTS)

    def run_replay(replay_dir: str) -> DataFrame:
        return replay(PaymentMomentStream(spark, replay_dir, book), payments, ROW_ORD)

    return run_fresh_replay(spark, output, "payment_moments", run_replay)
