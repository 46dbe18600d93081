"""DuckDB reference queries for the change feed jobs."""

from loanrisk.book.sql import (
    ACCOUNT_STATE_CTES,
    DELINQUENCY_LABEL_EXPR,
    LINK_CTES,
    SCALED_DELAY,
)

ACCOUNT_UPSERT = f"WITH {ACCOUNT_STATE_CTES} SELECT * FROM updated"

# Query template that labels the linked loans in table ``{0}``.
LINKED_LABELS = f"""
SELECT *, {DELINQUENCY_LABEL_EXPR} AS target_variable
FROM (
    SELECT account_key, delay_days, {SCALED_DELAY} AS scaled_delay
    FROM {{0}} SEMI JOIN link USING (account_key)
)"""

LABEL_CHANGES = f"""
WITH {LINK_CTES}, {ACCOUNT_STATE_CTES},
earlier AS ({LINKED_LABELS.format("exported")}),
later AS ({LINKED_LABELS.format("updated")})
SELECT account_key, earlier.target_variable AS old_label, later.target_variable AS new_label,
       CASE WHEN old_label IS NULL THEN 'opened'
            WHEN new_label IS NULL THEN 'closed'
            WHEN earlier.delay_days IS NOT DISTINCT FROM later.delay_days THEN 'range_moved'
            ELSE 'delay_changed' END AS cause
FROM earlier FULL JOIN later USING (account_key)
WHERE old_label IS DISTINCT FROM new_label
"""
