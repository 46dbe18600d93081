"""Reduction of a many-to-many relation to a one-to-one mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.dedup import keep_first
from loanrisk.operators.skew import JoinSide, estimate_hot_keys
from loanrisk.schema import ACCOUNT_KEY, PERSON_KEY, ROW_ORD


def two_pass_link(
    relations: DataFrame, first: str = ACCOUNT_KEY, second: str = PERSON_KEY
) -> DataFrame:
    """Deduplicate by the ``first`` key and then by the ``second``, keeping the earliest row.

    Rows with a null key take part in both passes, where they can displace complete rows, and are
    dropped at the end. A discarded pair is not restored even if both its keys end up unmatched.
    """
    pairs = relations.select(first, second, ROW_ORD)
    return keep_first(keep_first(pairs, first), second).dropna(subset=[first, second])


def classify_link_outcomes(relations: DataFrame) -> DataFrame:
    """Label each relation with its two-pass link outcome (``fate``) and any row that displaced it."""
    pairs = relations.select(ROW_ORD, PERSON_KEY, ACCOUNT_KEY)
    hot_accounts, hot_persons = estimate_hot_keys(
        (pairs, ACCOUNT_KEY), (pairs, PERSON_KEY)
    )

    first_by_account = keep_first(pairs, ACCOUNT_KEY).withColumnRenamed(
        ROW_ORD, "account_winner"
    )
    first_by_person = first_by_account.groupBy(PERSON_KEY).agg(
        F.min("account_winner").alias("person_winner")
    )
    winners = JoinSide(first_by_account, ("account_winner",), hot_persons).join(
        JoinSide(first_by_person), PERSON_KEY, "inner", null_matches=True
    )
    joined = JoinSide(pairs, (ROW_ORD,), hot_accounts).join(
        JoinSide(winners.rows.drop(PERSON_KEY)), ACCOUNT_KEY, "inner", null_matches=True
    )

    account_taken = F.col("account_winner") != F.col(ROW_ORD)
    person_taken = F.col("person_winner") != F.col(ROW_ORD)
    outcome = (
        F.when(account_taken, "account_taken")
        .when(person_taken, "person_taken")
        .when(F.isnull(ACCOUNT_KEY) | F.isnull(PERSON_KEY), "null_key")
        .otherwise("kept")
    )
    winner = F.when(account_taken, F.col("account_winner")).when(
        person_taken, F.col("person_winner")
    )
    return joined.rows.select(
        *pairs.columns, outcome.alias("fate"), winner.alias("winner_row_ord")
    )
