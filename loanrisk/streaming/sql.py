"""DuckDB reference queries for the streaming jobs' results after all input has been processed.

The link and wide table converge to their batch jobs' results, so they reuse the batch queries.
"""

from loanrisk.book.sql import (
    ACCOUNT_STATE_CTES,
    LINK_CTES,
    REQUEST_CTES,
    format_columns,
)
from loanrisk.models.stored_forests_sql import TREE_TRAVERSAL_CTES
from loanrisk.plans.csv_ingest_sql import CELL_TEMPLATE, EXPORT_CTES
from loanrisk.plans.updates_sql import LINKED_LABELS
from loanrisk.schema import PAYMENTS

CSV_PAYMENTS = f"""
WITH {EXPORT_CTES}
SELECT folder, record_no, {format_columns("{0}", PAYMENTS.needed)}, {CELL_TEMPLATE.format("memo")} AS memo
FROM payments
"""

ACCOUNT_LABELS = (
    f"WITH {LINK_CTES}, {ACCOUNT_STATE_CTES} {LINKED_LABELS.format('updated')}"
)

_AMOUNT_MOMENTS = """
SELECT '{0}' AS feature, count(*) AS payment_rows,
       count(*) FILTER (isfinite({0}) IS NOT TRUE) AS filled_rows,
       avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT {0}, CASE WHEN isfinite({0}) THEN {0} ELSE 0 END AS x
    FROM payments SEMI JOIN link USING (account_key)
)"""

PAYMENT_MOMENTS = f"WITH {LINK_CTES} {format_columns(_AMOUNT_MOMENTS, PAYMENTS.numbers, ' UNION ALL ')}"

_SCORED_REQUESTS = f"""
WITH RECURSIVE {REQUEST_CTES},
inputs AS MATERIALIZED (SELECT request_id AS id, * FROM requests),
{TREE_TRAVERSAL_CTES}"""

REQUEST_SCORES = f"""{_SCORED_REQUESTS}
SELECT request_id, model_name, account_key, score, prediction FROM scored
"""

DAILY_FLAG_RATE = f"""{_SCORED_REQUESTS},
flags AS (
    SELECT requested_at::DATE AS request_day,
           id IN (SELECT id FROM scored WHERE model_name = 'plain' AND prediction = 1) AS plain,
           id IN (SELECT id FROM scored WHERE model_name = 'private' AND prediction = 1) AS private
    FROM inputs
)
SELECT request_day, count(*) AS request_count,
       count(*) FILTER (plain) AS plain_flagged, count(*) FILTER (private) AS private_flagged,
       count(*) FILTER (plain <> private) AS disagreements,
       plain_flagged / request_count AS plain_rate, private_flagged / request_count AS private_rate
FROM flags GROUP BY request_day
"""
