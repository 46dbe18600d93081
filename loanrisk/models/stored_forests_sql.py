"""Reusable DuckDB SQL for traversing the stored trees."""

from __future__ import annotations

from loanrisk.book.sql import format_columns
from loanrisk.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# CTEs for a recursive query. Requires an ``inputs`` table with an ``id`` column and no missing
# values. ``reached`` holds each row's leaf per tree, and ``scored`` its score per model.
TREE_TRAVERSAL_CTES = f"""
nodes AS (
    SELECT tree_id, model_name, (generate_subscripts(nodes, 1) - 1)::INT AS node_no,
           unnest(nodes, recursive := true)
    FROM forest_trees
),
walk AS (
    SELECT id, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node_no FROM inputs
    UNION ALL
    SELECT id, tree_id,
           CASE WHEN CASE feature
                    {format_columns("WHEN '{0}' THEN {0}", NUMERIC_FEATURES, " ")}
                    {format_columns("WHEN '{0}' THEN ({0} = category)::INT", CATEGORICAL_FEATURES, " ")}
                END <= threshold
           THEN left_node ELSE right_node END
    FROM walk JOIN nodes USING (tree_id, node_no) JOIN inputs USING (id)
    WHERE feature IS NOT NULL
),
reached AS (
    SELECT id, model_name, tree_id, node_no, leaf_value
    FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL
),
scores AS (
    SELECT id, model_name, sum(leaf_value) / count(*) AS score,
           (count(*) FILTER (leaf_value = 1))::INT AS votes
    FROM reached GROUP BY id, model_name
),
scored AS (SELECT *, (score > 0.5)::INT AS prediction FROM scores JOIN inputs USING (id))"""
