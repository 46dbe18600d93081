"""DuckDB reference queries for the request backtesting and feature attribution jobs."""

from loanrisk.book.sql import (
    FEATURE_LIST,
    LABEL_CTES,
    REQUEST_CTES,
    WIDE_CTES,
    format_columns,
)
from loanrisk.models.stored_forests_sql import TREE_TRAVERSAL_CTES
from loanrisk.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

REQUEST_BACKTEST = f"""
WITH RECURSIVE {LABEL_CTES}, {REQUEST_CTES},
inputs AS MATERIALIZED (SELECT request_id AS id, * FROM requests),
{TREE_TRAVERSAL_CTES},
outcomes AS (
    SELECT request_id, is_closed,
           CASE WHEN NOT is_closed THEN coalesce(
               isfinite(delay_days) AND (delay_days - (SELECT min(delay_days) FROM linked_accounts))
                   / (SELECT nullif(max(delay_days) - min(delay_days), 0) FROM linked_accounts)
                   * 210 > 180, false)::INT END AS label
    FROM requests JOIN account_updates USING (account_key) WHERE changed_at > requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, update_id DESC) = 1
)
SELECT model_name, date_trunc('month', requested_at)::DATE AS request_month,
       count(*) FILTER (is_closed IS NULL) AS pending_requests,
       count(*) FILTER (is_closed) AS closed_requests,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives,
       avg((label = prediction)::INT) AS accuracy
FROM scored LEFT JOIN outcomes USING (request_id)
GROUP BY model_name, request_month
"""

_INPUT_COLUMNS = f"{FEATURE_LIST}, {format_columns('{0}', CATEGORICAL_FEATURES)}"
_CONTRIBUTION_TEMPLATE = "coalesce(sum(credit) FILTER (decided_by = '{0}'), 0) / count(DISTINCT tree_id) AS {0}"

REQUEST_SCORE_REASONS = f"""
WITH RECURSIVE {WIDE_CTES}, {REQUEST_CTES},
inputs AS MATERIALIZED (
    SELECT row_id AS id, NULL::BIGINT AS request_id, {_INPUT_COLUMNS} FROM wide
    UNION ALL
    SELECT request_id::VARCHAR, request_id, {_INPUT_COLUMNS} FROM requests
),
{TREE_TRAVERSAL_CTES},
means AS MATERIALIZED (
    SELECT tree_id, walk.node_no, avg(leaf_value) AS mean
    FROM walk JOIN reached USING (id, tree_id) JOIN inputs USING (id)
    WHERE request_id IS NULL GROUP BY ALL
),
valued AS MATERIALIZED (
    SELECT *, coalesce(leaf_value, mean) AS own FROM nodes LEFT JOIN means USING (tree_id, node_no)
),
worths AS (
    SELECT *, coalesce(own, 0) AS worth, NULL::VARCHAR AS decided_by, 0::DOUBLE AS credit
    FROM valued WHERE node_no = 0
    UNION ALL
    SELECT child.*, coalesce(child.own, parent.worth), parent.feature,
           coalesce(child.own, parent.worth) - parent.worth
    FROM worths parent JOIN valued child
      ON child.tree_id = parent.tree_id AND child.node_no IN (parent.left_node, parent.right_node)
)
SELECT request_id, model_name, avg(leaf_value) AS score,
       avg(worth) FILTER (node_no = 0) AS base_score,
       {format_columns(_CONTRIBUTION_TEMPLATE, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))}
FROM walk JOIN worths USING (tree_id, node_no) JOIN (SELECT id, request_id FROM inputs) USING (id)
WHERE request_id IS NOT NULL GROUP BY request_id, model_name
"""
