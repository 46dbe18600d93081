"""DuckDB reference queries for scoring and evaluating the stored forests on the wide rows."""

from loanrisk.book.sql import WIDE_CTES
from loanrisk.models.stored_forests_sql import TREE_TRAVERSAL_CTES

_SCORED_WIDE_ROWS = f"""
WITH RECURSIVE {WIDE_CTES},
inputs AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM wide),
{TREE_TRAVERSAL_CTES}"""

STORED_FOREST_SCORES = f"""{_SCORED_WIDE_ROWS}
SELECT row_id, account_key, score AS probability, prediction FROM scored WHERE model_name = 'plain'
"""

STORED_PRIVATE_VOTES = f"""{_SCORED_WIDE_ROWS}
SELECT row_id, account_key, votes, prediction FROM scored WHERE model_name = 'private'
"""

STORED_MODEL_ACCURACY = f"""{_SCORED_WIDE_ROWS}
SELECT model_name,
       count(*) FILTER (target_variable = 1 AND prediction = 1) AS true_positives,
       count(*) FILTER (target_variable = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (target_variable = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (target_variable = 0 AND prediction = 0) AS true_negatives,
       (20000 * (true_positives + true_negatives) + count(*)) // (2 * count(*)) / 10000 AS accuracy,
       (20000 * greatest(true_positives + false_negatives, false_positives + true_negatives)
        + count(*)) // (2 * count(*)) / 10000 AS majority_share
FROM scored GROUP BY model_name
"""

STORED_ACCURACY_BY_GROUP = f"""{_SCORED_WIDE_ROWS}
SELECT model_name, column_name, level, count(*) AS wide_rows,
       count(*) FILTER (target_variable = 1) AS positive_rows,
       count(*) FILTER (prediction = 1) AS flagged_rows,
       count(*) FILTER (prediction = target_variable) AS correct_rows,
       correct_rows / wide_rows AS accuracy
FROM (UNPIVOT scored ON gender, marital_status INTO NAME column_name VALUE level)
GROUP BY model_name, column_name, level
"""

STORED_ACCOUNT_VERDICTS = f"""{_SCORED_WIDE_ROWS},
flags AS (
    SELECT id, bool_or(model_name = 'plain') AS plain, bool_or(model_name = 'private') AS private
    FROM scored WHERE prediction = 1 GROUP BY id
)
SELECT account_key, count(*) AS wide_rows, max(target_variable) AS target_variable,
       count(*) FILTER (plain) AS plain_flagged, count(*) FILTER (private) AS private_flagged,
       (plain_flagged > wide_rows / 2)::INT AS plain_verdict,
       (private_flagged > wide_rows / 2)::INT AS private_verdict,
       plain_verdict = private_verdict AS models_agree
FROM inputs LEFT JOIN flags USING (id) GROUP BY account_key
"""

STORED_MODEL_ROC = f"""{_SCORED_WIDE_ROWS},
cutoffs AS (
    SELECT model_name, unnest(range(101))::INT AS cutoff_percent
    FROM (SELECT DISTINCT model_name FROM forest_trees)
),
decisions AS (
    SELECT model_name, cutoff_percent, target_variable, score > cutoff_percent / 100 AS flagged
    FROM cutoffs LEFT JOIN scored USING (model_name)
)
SELECT model_name, cutoff_percent,
       count(*) FILTER (flagged AND target_variable = 1) AS true_positives,
       count(*) FILTER (flagged AND target_variable = 0) AS false_positives,
       avg(flagged::INT) FILTER (target_variable = 1) AS recall,
       avg(flagged::INT) FILTER (target_variable = 0) AS false_positive_rate,
       avg((flagged::INT = target_variable)::INT) AS accuracy
FROM decisions GROUP BY model_name, cutoff_percent
"""

LEAF_CLASS_COUNTS = f"""{_SCORED_WIDE_ROWS},
arrivals AS (SELECT tree_id, node_no, target_variable FROM reached JOIN inputs USING (id))
SELECT tree_id, node_no, leaf_value,
       count(*) FILTER (target_variable = 0) AS negative_rows,
       count(*) FILTER (target_variable = 1) AS positive_rows
FROM nodes LEFT JOIN arrivals USING (tree_id, node_no)
WHERE feature IS NULL GROUP BY tree_id, node_no, leaf_value
"""
