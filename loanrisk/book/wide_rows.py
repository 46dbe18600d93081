"""Build wide rows: every combination of a linked loan's account, deposit, payment and person rows.

Nothing is aggregated, so a loan with two deposits and three payments produces six rows. A table
with no match for the loan contributes one row of nulls. Payments, by far the largest table, are
joined last and shuffled once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.functions.numbers import Range
from loanrisk.operators.features import fill_missing_values
from loanrisk.operators.skew import JoinSide, KeyRowCounts
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORY_DEFAULTS,
    DELAY,
    DEPOSITS,
    JOINED_EXPORTS,
    LABEL,
    PAYMENTS,
    PERSON_KEY,
    PERSONS,
    ROW_ID,
    WIDE_NUMERIC_COLUMNS,
    WIDE_VALUE_COLUMNS,
)

# Columns of the persisted wide table.
WIDE_TABLE_COLUMNS = (ROW_ID, ACCOUNT_KEY, *WIDE_VALUE_COLUMNS)


def build_wide_rows(book: LoanBook) -> DataFrame:
    """Build imputed wide rows with ``row_id``, both join keys, the rescaled delay and the label."""
    joined = build_loan_join_side(book).join(book.side(PAYMENTS), ACCOUNT_KEY, "left")
    return finalize_wide_rows(joined.rows, book.delay_range)


def build_loan_join_side(book: LoanBook) -> JoinSide:
    """Join persons, deposits and accounts into a ``JoinSide`` keyed by account."""
    holders = (
        JoinSide(book.prepared(for_wide_rows=True).link)
        .join(book.side(PERSONS), PERSON_KEY, "left")
        .join(book.side(DEPOSITS), PERSON_KEY, "left")
    )
    by_account = JoinSide(
        holders.rows, holders.identity, _get_skewed_accounts(book, holders.heavy)
    )
    return by_account.join(book.side(ACCOUNTS), ACCOUNT_KEY, "inner")


def _get_skewed_accounts(book: LoanBook, hot_key_counts: KeyRowCounts) -> KeyRowCounts:
    """Map the row counts of hot person keys to their linked accounts, which inherit the skew."""
    person_keys = [key for key in hot_key_counts if key is not None]
    if not person_keys:
        return {}
    hot_keys_df = F.broadcast(
        book.spark.createDataFrame(pa.table({PERSON_KEY: person_keys}))
    )
    pairs = book.link.join(hot_keys_df, PERSON_KEY, "left_semi").collect()
    return {pair[ACCOUNT_KEY]: hot_key_counts[pair[PERSON_KEY]] for pair in pairs}


def finalize_wide_rows(joined_df: DataFrame, delay_range: Range) -> DataFrame:
    """Add ``row_id`` and the label, rescale the delay and fill missing values.

    ``row_id`` joins the positions of the four source rows with ':', using an empty string where a
    table has no match. It distinguishes rows whose values are otherwise identical.
    """
    positions = (F.col(export.position).cast("string") for export in JOINED_EXPORTS)
    rescaled_delay = scaled_delay(delay_range)
    wide_df = joined_df.withColumns(
        {
            ROW_ID: F.concat_ws(
                ":", *(F.coalesce(position, F.lit("")) for position in positions)
            ),
            DELAY: rescaled_delay,
            LABEL: delinquency_label(rescaled_delay),
        }
    ).select(ROW_ID, ACCOUNT_KEY, PERSON_KEY, *WIDE_VALUE_COLUMNS, LABEL)
    return fill_missing_values(wide_df, WIDE_NUMERIC_COLUMNS, CATEGORY_DEFAULTS)
