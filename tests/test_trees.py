"""Test stored tree scoring against a reference node-by-node traversal."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loanrisk.models.stored_forests import StoredForests
from loanrisk.models.trees import Trees
from loanrisk.schema import NUMERIC_FEATURES
from tests.books import GENDERS, SCHEMAS, make_random_tree


def make_forest_df(spark, trees):
    rows = [
        {"tree_id": -n, "model_name": "plain", "nodes": nodes}
        for n, nodes in enumerate(trees)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS["forest_trees"]))
    )


def leaf_value(nodes: list[dict], row: dict) -> float:
    node = nodes[0]
    while "feature" in node:
        value = row[node["feature"]]
        encoded_value = value == node["category"] if "category" in node else value
        node = nodes[
            node["left_node" if encoded_value <= node["threshold"] else "right_node"]
        ]
    return node["leaf_value"]


def test_scores_match_reference_across_tree_depths_and_batches(spark, session_settings):
    session_settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    trees = [make_random_tree(rng, "plain", depth) for depth in (0, 1, 12, 3)]
    rows = [
        {"gender": rng.choice(GENDERS[1:])}
        | {c: rng.randrange(30) / 2 for c in NUMERIC_FEATURES}
        for _ in range(300)
    ]
    scored = StoredForests.load(make_forest_df(spark, trees)).transform(
        spark.createDataFrame(rows)
    )
    results = scored.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.score == sum(
            leaf_value(nodes, row.asDict()) for nodes in trees
        ) / len(trees)
        assert row.prediction == (row.score > 0.5)


def test_load_raises_instead_of_truncating_above_max_nodes(spark, monkeypatch):
    for module in ("trees", "stored_forests"):
        monkeypatch.setattr(f"loanrisk.models.{module}.MAX_NODES", 2)
    with pytest.raises(ValueError, match="too large"):
        StoredForests.load(make_forest_df(spark, [[{"leaf_value": 1.0}]] * 5))


def test_from_nodes_rejects_cycles():
    zeros = np.zeros(3, dtype=int)
    with pytest.raises(ValueError, match="do not form trees"):
        Trees.from_nodes(
            zeros, zeros, zeros, np.array([1, 0, -1]), np.array([2, 2, -1])
        )
