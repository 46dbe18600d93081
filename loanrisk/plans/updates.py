"""Apply the change feed to the exported accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.account_states import initial_account_states, state_ordering
from loanrisk.book.loan_book import delinquency_label, scaled_delay
from loanrisk.operators.dedup import keep_last
from loanrisk.operators.linking import two_pass_link
from loanrisk.operators.moments import column_ranges
from loanrisk.operators.upsert import KeyedTable
from loanrisk.schema import ACCOUNT_KEY, ACCOUNTS, DELAY, RELATIONS
from loanrisk.session import get_shuffle_partitions
from loanrisk.sources.deliveries import stage_deliveries
from loanrisk.sources.stored import BucketedTable
from loanrisk.sources.tables import read_account_updates, read_export
from loanrisk.sources.workspace import materialize, resolve_output_folder


def account_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exported accounts to a table and upsert the change feed into it in batches.

    Returns the table's open loans, each with the ID of its latest update.
    """
    updates = read_account_updates(spark, data_dir).filter(F.isnotnull(ACCOUNT_KEY))
    output = resolve_output_folder(spark, output)
    state_table = BucketedTable(
        spark, output, "account_states", ACCOUNT_KEY, get_shuffle_partitions(spark)
    )
    accounts = KeyedTable(state_table, ACCOUNT_KEY, state_ordering())
    accounts.replace(initial_account_states(read_export(spark, data_dir, ACCOUNTS)))
    for batch_path in stage_deliveries(updates, "update_id"):
        accounts.merge(spark.read.schema(updates.schema).parquet(batch_path))
    open_loans = accounts.read().filter(~F.col("is_closed"))
    return open_loans.select(ACCOUNT_KEY, "update_id", *ACCOUNTS.numbers)


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked loans whose label changes after applying the updates, with the cause.

    The label is relative to the range of all delays, so it can change even if the loan itself does
    not; the ``cause`` is then ``range_moved``.
    """
    link = two_pass_link(read_export(spark, data_dir, RELATIONS))
    initial_states = initial_account_states(
        read_export(spark, data_dir, ACCOUNTS)
    ).select(
        ACCOUNT_KEY, F.col(DELAY).alias("old_delay"), F.lit(True).alias("was_open")
    )
    updates = read_account_updates(spark, data_dir)
    updates = updates.select(ACCOUNT_KEY, "changed_at", "update_id", "is_closed", DELAY)
    latest_updates = keep_last(updates, ACCOUNT_KEY, state_ordering())

    has_no_update = F.isnull("is_closed")
    is_open_update = ~F.col("is_closed")
    new_delay = F.when(has_no_update, F.col("old_delay")).when(
        is_open_update, F.col(DELAY)
    )
    loans = initial_states.join(latest_updates, ACCOUNT_KEY, "full").join(
        link, ACCOUNT_KEY, "left_semi"
    )
    loans = materialize(
        loans.select(
            ACCOUNT_KEY,
            "old_delay",
            "was_open",
            new_delay.alias("new_delay"),
            (has_no_update | is_open_update).alias("is_open"),
        ),
        "delays",
    )

    old_range, new_range = column_ranges(loans, "old_delay", "new_delay")
    old_label = F.when(
        F.col("was_open"), delinquency_label(scaled_delay(old_range, "old_delay"))
    )
    new_label = F.when(
        F.col("is_open"), delinquency_label(scaled_delay(new_range, "new_delay"))
    )
    cause = (
        F.when(F.isnull("old_label"), "opened")
        .when(F.isnull("new_label"), "closed")
        .when(F.equal_null("old_delay", "new_delay"), "range_moved")
        .otherwise("delay_changed")
    )
    return (
        loans.withColumns({"old_label": old_label, "new_label": new_label})
        .filter(~F.equal_null("old_label", "new_label"))
        .select(ACCOUNT_KEY, "old_label", "new_label", cause.alias("cause"))
    )
