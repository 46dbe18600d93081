"""Account states from the export snapshot or the change feed, and their ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.dedup import keep_first
from loanrisk.schema import ACCOUNT_KEY, ROW_ORD


def state_ordering() -> Column:
    """Return a sort key that orders states by effective time, then by change log order."""
    return F.struct("changed_at", "update_id")


def initial_account_states(accounts_df: DataFrame) -> DataFrame:
    """Convert each loan's first exported row to an update that sorts before any real update."""
    initial_df = keep_first(
        accounts_df.filter(F.isnotnull(ACCOUNT_KEY)), ACCOUNT_KEY
    ).drop(ROW_ORD)
    return initial_df.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "is_closed": F.lit(False),
        }
    )
